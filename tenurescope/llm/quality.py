"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import (
    WORD_PATTERN,
    let,
    unpack_row,
    pack_row,
    extract_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# The commonest function words of English, French, German and Spanish, a line for each.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive limits on a measure, or on its ratio to the measure `per`.

    A ratio says little about a tiny text, so the rule applies only where `per` is at least
    `applies_from`.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    applies_from: int = 1

    def is_broken(self) -> Column:
        """Whether a row of measures breaks the rule, worked out in whole numbers."""
        base = F.col(self.per) if self.per else F.lit(1)
        broken = F.lit(False)
        for limit, sign in ((self.at_least, -1), (self.at_most, 1)):
            if limit is not None:
                top, bottom = Fraction(limit).limit_denominator().as_integer_ratio()
                broken |= (F.col(self.measure) * bottom - base * top) * sign > 0
        return broken & (base >= self.applies_from)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.2),
    QualityRule(
        "stop_words", "n_stop_words", "n_words", at_least=0.02, applies_from=50
    ),
    QualityRule("stutter", "n_stutters", "n_words", at_most=0.5),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, applies_from=5
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, applies_from=5
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_measures` of each `text`, its `failed_rules`, and `kept` if there are none.

    Every row is judged alone and whole, with no shuffle, so repeated rows get equal verdicts and
    an empty table stays empty. A null text measures like an empty one. Other columns pass
    through, nulls included, except that an added column replaces one of the same name.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Coming from a generator, the measures are not copied into a later filter on the verdict.
    measured = docs.select(
        pack_row(), F.inline(F.array(compute_text_metrics(text, stop_words)))
    )
    broken = F.array(*[F.when(rule.is_broken(), rule.name) for rule in rules])
    failed = F.array_compact(broken.cast("array<string>"))
    judged = measured.withColumns({"failed_rules": failed, "kept": F.size(failed) == 0})
    return unpack_row(judged, *judged.columns[1:])


def compute_text_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of the counts that rules can refer to.

    Lines are those with a word. A duplicate line equals an earlier one, a stutter is a word equal
    to the one before it, and repeat words lie in a run of five that the text has more than once.
    """
    spellings = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": let(_word_ngrams(words), _count_repeated_ngram_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"(\.{3}|…)\s*$"))
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(worded_lines, lambda rows: measures(words, rows)),
    )


def _word_ngrams(words: Column) -> Column:
    firsts = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    )
    return F.transform(
        firsts, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_NGRAM_SIZE))
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Sorting brings equal windows together, so a text of n words costs n log n."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                F.get(ranked, i - 1).words, F.get(ranked, i + 1).words
            )

        return F.sort_array(F.filter(ranked, has_twin).start)

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    placed = F.transform(
        windows, lambda words, i: F.struct(words.alias("words"), i.alias("start"))
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )
