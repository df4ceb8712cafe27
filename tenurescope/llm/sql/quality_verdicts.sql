WITH stop AS (
    SELECT unnest(flatten([[w, upper(w[1]) || w[2:], upper(w)] FOR w IN [
        'a', 'al', 'als', 'an', 'and', 'are', 'as', 'at', 'au', 'auf', 'avec', 'be', 'by', 'ce',
        'con', 'dans', 'das', 'de', 'del', 'dem', 'den', 'der', 'des', 'die', 'du', 'ein', 'eine',
        'el', 'en', 'es', 'est', 'et', 'for', 'from', 'für', 'have', 'il', 'im', 'in', 'is', 'ist',
        'it', 'la', 'las', 'le', 'les', 'lo', 'los', 'mit', 'ne', 'nicht', 'no', 'not', 'of', 'on',
        'or', 'par', 'para', 'pas', 'por', 'pour', 'que', 'qui', 'se', 'sich', 'su', 'sur', 'that',
        'the', 'this', 'to', 'un', 'una', 'und', 'une', 'von', 'was', 'with', 'y', 'zu'
    ]])) AS spelling
),
split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place + 4 <= n_words
),
tallies AS (
    SELECT doc_id, count(*) FILTER (word IN (FROM stop)) AS stops,
           count(*) FILTER (word = previous) AS stutters
    FROM (SELECT *, lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS previous FROM placed)
    GROUP BY doc_id
),
repeats AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM repeats, range(5) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           coalesce(stops, 0) AS n_stop_words, coalesce(stutters, 0) AS n_stutters,
           len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN tallies USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_words' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END,
        CASE WHEN 5 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN n_words >= 50 AND 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 2 * n_stutters > n_words THEN 'stutter' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN n_lines >= 5 AND 10 * n_bullets > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_lines >= 5 AND 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_lines' END
    ) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
