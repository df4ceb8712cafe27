"""Licence scans by the Dice coefficient over word bigrams, in built-in functions only."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import (
    nested_literal,
    let,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tenurescope.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenceTemplate,
)

# Normal form: lower case, one spelling, and only runs of letters or numbers such as 2.1. So that
# "Version 2.0", "v. 2" and "GPLv2" agree, a final ".0" and the words for "version" are left out.
_TOKEN_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+){0,2}"
_SPELLING_REPLACEMENTS = {"licence": "license", "gplv": "gpl "}
_TRAILING_ZERO_PATTERN = r"\.0(?!\.?[0-9])"
_FILLER_WORDS = ("version", "v")

# An operand of an SPDX expression that another follows, which is given a tag of its own.
_SPDX_OPERAND_PATTERN = r"((?:spdx-license-identifier:|\G(?!\A))[ (]*[\w.+-]+(?: with [\w.-]+)?\)*) (?:and|or) "

# What ends a paragraph, a line and a sentence.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")

_COMPILED_TEMPLATES_SCHEMA = """array<struct<
    licence: string, number: int, bigrams: array<string>, marks: array<string>, cues: array<string>,
    n_words: int, fewest: int, most: int, runs_on: boolean, quoted_by: array<int>>>"""

# Only a template of so many words can account for matches of others within it.
_MIN_QUOTING_WORDS = 20


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the licences that each `text` states.

    The whole text and each of its paragraphs, lines and sentences is normalised and compared
    with the templates whose marks it has, so an unknown version never passes for a known one. A
    passage matches the one with the highest Dice coefficient, if that reaches `threshold`; ties go
    to the longer template and then to the first identifier. A wording that runs on into other text
    is found too: it is also compared with every run of its own length that begins with one of its
    bigrams. Of overlapping runs only the better counts, and it is reported in normal form. What
    the text of a matched licence itself says of other licences does not count.

    Added are the sorted `licences` of all matches, and the best match's `licence`, `dice` and
    `passage`, which are null if there is none. The best is a grant rather than a reservation of
    rights, then that with the most bigrams in common, and then a passage rather than a run.

    Three bounds save work and lose no match. A text is cut up only if it has one of the bigrams
    that no match can do without. A template is tried only if the text has enough of its bigrams,
    and only on passages whose number of bigrams allows the threshold.

    Every row is scanned alone and whole, with no shuffle, so repeated rows get equal results and
    an empty table stays empty. Null, empty and one-word texts match nothing. Other columns pass
    through, nulls included, except that an added column replaces one of the same name.
    """
    compiled = _compile_templates(templates, Fraction(threshold).limit_denominator())
    cues = nested_literal(
        sorted({cue for one in compiled for cue in one["cues"]}), "array<string>"
    )
    text = text_or_empty()
    passages = F.concat(
        F.array(text), *[F.split(text, end) for end in _PASSAGE_DELIMITERS]
    )

    def findings(words: Column, bigrams: Column) -> Column:
        def compare(table: Column) -> Column:
            cut = F.transform(
                F.array_distinct(passages),
                lambda one: _best_passage_match(one, table, threshold),
            )
            found = F.concat(
                F.array_compact(cut), _match_windows(words, bigrams, table, threshold)
            )
            return F.when(F.size(table) > 0, let(found, _drop_quoted_mentions))

        reachable = _candidate_templates(
            bigrams, cues, nested_literal(compiled, _COMPILED_TEMPLATES_SCHEMA)
        )
        return F.when(F.arrays_overlap(bigrams, cues), let(reachable, compare))

    found = let(
        _normalised_words(text),
        lambda words: let(_bigrams(words), partial(findings, words)),
    )
    ranked = F.coalesce(F.sort_array(found), F.array())
    # Coming from a generator, the matches are not computed again for a later filter.
    scanned = docs.select(pack_row(), F.explode(F.array(ranked)).alias("matches"))
    best = F.get("matches", 0)
    added = {
        "licence": best.fit.licence,
        "dice": -best.fit.minus_dice,
        "passage": best.passage,
        "licences": F.sort_array(F.array_distinct("matches.fit.licence")),
    }
    return unpack_row(scanned.withColumns(added), *added)


def _compile_templates(
    templates: Sequence[LicenceTemplate], threshold: Fraction
) -> list[dict]:
    """Each template's bigrams and size bounds, and its cues: bigrams of which any match has one.

    Any bigram of a mark is a cue. Else, with t the threshold, a match shares at least t / (2 - t)
    of the bigrams, so it holds one of any more than the rest. The longest are taken as the rarest.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = threshold / (2 - threshold)
    forms = [_normalise_text(template.text) for template in templates]
    # Wordings with the same marks, such as a whole text and its title, stand for each other.
    numbers = {(one.licence, one.marks): number for number, one in enumerate(templates)}
    long_ones = [
        (
            numbers[one.licence, one.marks],
            one.licence,
            form,
            set(_sort_bigrams_by_length([form])),
        )
        for one, form in zip(templates, forms)
        if len(form.split()) >= _MIN_QUOTING_WORDS
    ]
    compiled = []
    for template, form in zip(templates, forms):
        phrases = [_normalise_text(mark) for mark in template.marks]
        bigrams, marks = _sort_bigrams_by_length([form]), _sort_bigrams_by_length(
            phrases
        )
        if not bigrams:
            raise ValueError(
                f"A template of {template.licence} has fewer than two words."
            )
        fewest = math.ceil(len(bigrams) * ratio)
        quoting = [
            other
            for other, licence, wording, theirs in long_ones
            if licence != template.licence and len(theirs) > len(bigrams)
            if all(phrase in wording for phrase in phrases)
            if len(theirs.intersection(bigrams)) >= fewest
        ]
        compiled.append(
            {
                "licence": template.licence,
                "number": numbers[template.licence, template.marks],
                "bigrams": bigrams,
                "marks": marks,
                "cues": marks[-1:] or bigrams[fewest - 1 :],
                "n_words": len(form.split()),
                "fewest": fewest,
                "most": math.floor(len(bigrams) / ratio),
                "runs_on": template.runs_on,
                "quoted_by": quoting,
            }
        )
    return compiled


def _normalise_text(text: str) -> str:
    """What `_words` makes of a template's text, with a space on both sides of every word."""
    text = text.lower()
    for variant, spelling in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, spelling)
    words = regex.findall(_TOKEN_PATTERN, regex.sub(_TRAILING_ZERO_PATTERN, " ", text))
    return f" {' '.join(word for word in words if word not in _FILLER_WORDS)} "


def _sort_bigrams_by_length(forms: Sequence[str]) -> list[str]:
    distinct = {" ".join(pair) for form in forms for pair in pairwise(form.split())}
    return sorted(distinct, key=lambda bigram: (len(bigram), bigram))


def _normalised_words(text: Column) -> Column:
    """The words of the text in normal form."""
    text = F.lower(text)
    for variant, spelling in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))

    def tag_operands(spelt: Column) -> Column:
        tagged = F.regexp_replace(
            spelt, _SPDX_OPERAND_PATTERN, "$1 spdx-license-identifier: "
        )
        return F.when(spelt.contains("spdx-"), tagged).otherwise(spelt)

    plain = F.regexp_replace(let(text, tag_operands), _TRAILING_ZERO_PATTERN, " ")
    return reduce(
        F.array_remove,
        _FILLER_WORDS,
        F.regexp_extract_all(plain, F.lit(_TOKEN_PATTERN), 0),
    )


def _bigrams(words: Column) -> Column:
    """Every two adjacent words, repeats included."""
    seconds = F.slice(words, 2, F.size(words))
    return F.transform(seconds, lambda second, i: F.concat_ws(" ", words[i], second))


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(template.marks, lambda mark: F.array_contains(bigrams, mark))


def _candidate_templates(bigrams: Column, cues: Column, templates: Column) -> Column:
    """The templates of which a text has a cue, all marks and enough bigrams."""

    def is_reached(present: Column, one: Column) -> Column:
        has_enough = F.size(F.array_intersect(bigrams, one.bigrams)) >= one.fewest
        return (
            F.arrays_overlap(one.cues, present)
            & _has_required_bigrams(bigrams, one)
            & has_enough
        )

    present = F.array_intersect(bigrams, cues)
    return let(
        present, lambda own: F.filter(templates, lambda one: is_reached(own, one))
    )


def _fit(bigrams: Column, template: Column) -> Column:
    """How well distinct bigrams fit a template, as a struct that sorts better fits first."""

    def described(common: Column) -> Column:
        return F.struct(
            (-2 * common / (F.size(bigrams) + F.size(template.bigrams))).alias(
                "minus_dice"
            ),
            (-F.size(template.bigrams)).alias("minus_size"),
            *[
                template[name].alias(name)
                for name in ("licence", "number", "quoted_by")
            ],
            common.alias("common"),
        )

    common = F.size(F.array_intersect(bigrams, template.bigrams))
    return let(
        F.when(_has_required_bigrams(bigrams, template), common).otherwise(0), described
    )


def _match_struct(fit: Column, passage: Column, is_run: bool) -> Column:
    """A match, as a struct that sorts the best of a text first."""
    return F.struct(
        (fit.licence == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-fit.common).alias("minus_common"),
        fit.alias("fit"),
        F.lit(is_run).alias("is_run"),
        passage.alias("passage"),
    )


def _drop_quoted_mentions(findings: Column) -> Column:
    """The findings but for the mentions that a matched text of another licence accounts for."""
    return let(
        F.array_distinct(findings.fit.number),
        lambda found: F.filter(
            findings, lambda one: ~F.arrays_overlap(one.fit.quoted_by, found)
        ),
    )


def _best_passage_match(passage: Column, templates: Column, threshold: float) -> Column:
    """The passage's best match, or null."""

    def best(bigrams: Column) -> Column:
        fitting = F.filter(
            templates, lambda one: F.size(bigrams).between(one.fewest, one.most)
        )
        fits = F.sort_array(F.transform(fitting, lambda one: _fit(bigrams, one)))
        enough = F.filter(F.slice(fits, 1, 1), lambda fit: -fit.minus_dice >= threshold)
        return F.get(
            F.transform(enough, lambda fit: _match_struct(fit, passage, False)), 0
        )

    return let(F.array_distinct(let(_normalised_words(passage), _bigrams)), best)


def _match_windows(
    words: Column, bigrams: Column, templates: Column, threshold: float
) -> Column:
    """The matches among the runs of words, wherever lines and sentences end."""

    def quoted(run: Column) -> Column:
        passage = F.array_join(F.slice(words, run.start + 1, run.n_words), " ")
        return _match_struct(run.fit, passage, True)

    return F.transform(
        let(
            _similar_windows(bigrams, templates, threshold),
            _suppress_overlapping_windows,
        ),
        quoted,
    )


def _similar_windows(bigrams: Column, templates: Column, threshold: float) -> Column:
    """The `start`, `n_words` and `fit` of every run that reaches the threshold, in text order."""

    def runs_like(template: Column) -> Column:
        width = template.n_words - 1

        def run(start: Column) -> Column:
            own = F.array_distinct(F.slice(bigrams, start + 1, width))
            fit = let(own, lambda distinct: _fit(distinct, template)).alias("fit")
            return F.struct(
                start.alias("start"), template.n_words.alias("n_words"), fit
            )

        firsts = F.slice(bigrams, 1, F.greatest(F.size(bigrams) - width + 1, F.lit(0)))
        starts = F.transform(
            firsts, lambda b, i: F.when(F.array_contains(template.bigrams, b), i)
        )
        runs = F.transform(F.array_compact(starts), run)
        return F.filter(runs, lambda one: -one.fit.minus_dice >= threshold)

    candidates = F.filter(templates, lambda one: one.runs_on)
    return F.sort_array(F.flatten(F.transform(candidates, runs_like)))


def _suppress_overlapping_windows(runs: Column) -> Column:
    """One pass over the runs, in which each replaces a worse one that it overlaps, or gives way.

    The run in hand comes first. Of those behind it, only each licence's best is carried along.
    """

    def take(kept: Column, run: Column) -> Column:
        def is_best(one: Column) -> Column:
            rivals = F.filter(kept, lambda other: other.fit.licence == one.fit.licence)
            ranks = F.transform(
                rivals, lambda r: F.struct(-r.fit.common, r.fit, r.alias("run"))
            )
            return F.array_min(ranks).run == one

        held = kept[0]
        behind = F.slice(kept, 2, F.size(kept))
        is_beyond = run.start >= held.start + held.n_words
        return (
            F.when(is_beyond, F.concat(F.array(run), F.filter(kept, is_best)))
            .when(run.fit < held.fit, F.concat(F.array(run), behind))
            .otherwise(kept)
        )

    return F.aggregate(runs, F.slice(runs, 1, 1), take)
