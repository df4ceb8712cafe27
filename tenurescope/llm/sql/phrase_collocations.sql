WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
),
runs AS (
    SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, range(1, 4) AS widths(width)
),
counted AS MATERIALIZED (
    SELECT lang, run, count(*) AS f FROM runs GROUP BY lang, run
),
totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counted WHERE len(run) = 1 GROUP BY lang
),
candidates AS (
    FROM counted WHERE len(run) > 1 AND f >= 10
),
inner_pairs AS (
    SELECT lang, unnest([run[1:2], run[2:3]]) AS run, f FROM candidates WHERE len(run) = 3
),
cuts AS (
    SELECT lang, run, f AS a, unnest(range(1, len(run))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (
        FROM inner_pairs AS longer
        WHERE longer.lang = own.lang AND longer.run = own.run AND 100 * longer.f >= 50 * own.f)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.run, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           CAST(1000000 * CAST(a AS HUGEINT) * a // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts
    JOIN counted AS head ON head.lang = cuts.lang AND head.run = cuts.run[1:k]
    JOIN counted AS tail ON tail.lang = cuts.lang AND tail.run = cuts.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.run ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
