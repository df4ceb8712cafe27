"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalised text."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import filterfalse, product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import ROW_COLUMN, unpack_row, pack_row

# Maps Cyrillic and Greek letters to their Latin look-alikes.
HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјкморстухԁһ", "ABESIJKMHOPCTYXaesijkmopctyxdh")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux")),
}
# The soft hyphen and zero-width characters, which can be inserted to obfuscate a word.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Maps leetspeak digits and symbols to letters. A capital I is a wildcard for i or l.
SUBSTITUTIONS = dict(zip("0134578@$!", "oIeastbasI"))

# Default lexicon of common English insults. Terms that also have benign uses get lower weights.
SEED_WEIGHTS = {
    **dict.fromkeys(
        ["asshole*", "dumbass*", "idiot*", "imbecile*", "kill yourself"], 60.0
    ),
    **dict.fromkeys(["moron*", "piece of shit", "scumbag*"], 60.0),
    **dict.fromkeys(["bastard", "jerk", "loser", "scum", "shut up", "stupid"], 30.0),
}
# Allowlist of benign phrases that contain an insult.
EXCEPTIONS = (
    "clown fish",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash can",
)

_LOOKALIKE_MAP = HOMOGLYPHS | dict.fromkeys(INVISIBLE_CHARS, "")
_LOOKALIKE_PATTERN = re.compile(f"[{''.join(_LOOKALIKE_MAP)}]")
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_LEET_CHARS = "0123456789@$!"
# Matches letters and digits, allowing @ and $ anywhere and ! only inside the word.
_WORD_PATTERN = re.compile(r"(?<![@$])[@$]*+\w[\w@$]*+(?:!++[\w@$]++)*")

# Smoothing term added to the word count, so one word cannot dominate a very short text's score.
_LENGTH_PRIOR = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry ending in `*` is matched as a prefix.

    Hits contained in one of the `exceptions` are ignored. `bias` is the log odds that a
    text without hits is toxic.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.0


def tokenize_variants(text: str) -> list[list[str]]:
    """Return the candidate tokenizations of a text, lowercased and with look-alikes replaced.

    A digit or symbol inside a word is decoded as a letter. A leading or trailing one is ambiguous:
    it is a letter in `$tupid` but not in `@idiot`. The first variant decodes affixes of one or two
    characters, and the other variants cover the alternatives.
    Accents are preserved because they distinguish words. Standalone numbers are also preserved.
    """
    text = unicodedata.normalize("NFKC", text)
    text = _LOOKALIKE_PATTERN.sub(lambda match: _LOOKALIKE_MAP[match[0]], text)
    words = _WORD_PATTERN.findall(text.lower().replace("_", " "))
    non_alpha_words = list(set(filterfalse(str.isalpha, words)))
    variants = dict.fromkeys(zip(*map(_spelling_variants, non_alpha_words)))
    return [
        list(map(dict(zip(non_alpha_words, variant)).get, words, words))
        for variant in variants
    ] or [words]


def normalise_words(text: str) -> list[str]:
    """Return the first variant from `tokenize_variants`, with the i/l wildcard resolved to i."""
    return list(map(str.lower, tokenize_variants(text)[0]))


def length_scale(n_words: int) -> float:
    """Return the length normaliser for hits. The square root limits score dilution by padding."""
    return math.sqrt(n_words + _LENGTH_PRIOR)


class LexiconMatcher:
    """Matches all lexicon entries and exceptions in a single pass over each variant of a text.

    The automaton treats i and l as the same letter, so an ambiguous symbol matches both. Candidate
    matches are then verified against the unambiguous letters.
    """

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for entry in lexicon.weights:
            self._add(entry, entry)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)
        self._automaton.make_automaton()

    def hits(self, *variants: Sequence[str]) -> Counter:
        """Count each entry's distinct match positions across variants, excluding exceptions."""
        counts, exception_end = Counter(), -1
        for _, is_hit, end, entry in sorted(
            {span for words in variants for span in self._spans(words)}
        ):
            if not is_hit:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[entry] += 1
        return counts

    def _spans(
        self, words: Sequence[str]
    ) -> Iterator[tuple[int, bool, int, str | None]]:
        """Yield `(start, is_hit, end, entry)` per match, as word indices with `end` exclusive."""
        text = f" {' '.join(words)} "
        n_words = 0
        prev_end = 0
        for end, patterns in (
            self._automaton.iter(_fold_ambiguous_letters(text))
            if len(self._automaton)
            else ()
        ):
            n_words = n_words + text.count(" ", prev_end, end)
            prev_end = end
            for pattern, entry in patterns:
                candidate = text[end + 1 - len(pattern) : end + 1]
                if candidate == pattern or all(
                    a in (b, "I") for a, b in zip(candidate, pattern)
                ):
                    yield n_words - len(
                        pattern.split()
                    ), entry is not None, n_words, entry

    def _add(self, phrase: str, entry: str | None) -> None:
        # Spaces anchor the pattern to word boundaries.
        if words := normalise_words(phrase):
            pattern = f" {' '.join(words)}" + ("" if phrase.endswith("*") else " ")
            existing_patterns = self._automaton.get(
                _fold_ambiguous_letters(pattern), []
            )
            self._automaton.add_word(
                _fold_ambiguous_letters(pattern), [*existing_patterns, (pattern, entry)]
            )


def toxicity_struct(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct column of the text's `score` (0 to 1), `n_words` and `hits` per entry."""
    fields = {
        "score": pa.float64(),
        "n_words": pa.int64(),
        "hits": pa.map_(pa.utf8(), pa.int64()),
    }

    def score_text(matcher: LexiconMatcher, text_bytes: bytes | None) -> tuple:
        words, *other_variants = tokenize_variants(
            (text_bytes or b"").decode(errors="replace")
        )
        hits = sorted(matcher.hits(words, *other_variants).items())
        weighted_hits = sum(lexicon.weights[entry] * count for entry, count in hits)
        log_odds = lexicon.bias + weighted_hits / length_scale(len(words))
        return (1 + math.tanh(log_odds / 2)) / 2, len(words), hits

    @F.arrow_udf("score double, n_words long, hits map<string, long>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [score_text(matcher, value.as_py()) for value in texts],
                pa.struct(fields),
            )

    return score_batches(text.cast("string").cast("binary"))


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity `score` (0 to 1), `n_words` and the contributing `hits` for each `text`.

    The score is `sigmoid(bias + weighted hits / length_scale)`. It depends only on the text, which
    is never truncated, so duplicate rows get equal scores. A null or empty text is scored from the
    bias alone, and an empty input gives an empty output. Other columns pass through, including
    nulls, unless an added column of the same name overwrites them. No shuffle is required.
    """
    scored_df = docs_df.select(
        pack_row(), toxicity_struct(F.col("text"), lexicon).alias("verdict")
    )
    return unpack_row(
        scored_df.select(ROW_COLUMN, "verdict.*"), "score", "n_words", "hits"
    )


def _fold_ambiguous_letters(text: str) -> str:
    return text.replace("l", "i").replace("I", "i")


def _spelling_variants(word: str) -> list[str]:
    """Return nine decodings of a leetspeak word: three for its prefix times three for its suffix."""
    core = word.strip(_LEET_CHARS)
    if not core:
        return [word.strip("@$!")] * 9
    prefix, _, suffix = word.partition(core)

    def decode_affix(affix: str, adjacent_char: str) -> tuple[str, str, str]:
        decoded = affix.translate(_SUBSTITUTION_TABLE)
        if len(affix) > 2:
            return affix, decoded, ""
        return decoded, adjacent_char.translate(_SUBSTITUTION_TABLE), ""

    combinations = product(
        decode_affix(prefix, prefix[-1:]),
        [core.translate(_SUBSTITUTION_TABLE)],
        decode_affix(suffix, suffix[:1]),
    )
    return list(map("".join, combinations))
