"""Tests for text normalisation, lexicon matching and fitting. The insults and obfuscations are synthetic."""

import math
import random
import zlib
from collections import Counter
from unittest import mock

import pytest

from tenurescope.llm import lexicon_fitting, queries
from tenurescope.llm.lexicon_fitting import fit_lexicon
from tenurescope.llm.queries import read_table, toxicity_scores
from tenurescope.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    normalise_words,
    tokenize_variants,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "idio7",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "idiot!",
    ],
)
def test_normalises_obfuscated_words(disguised):
    assert normalise_words(f"an {disguised} $$$") == ["an", "idiot"]


def test_normalisation_preserves_numbers_and_accents():
    assert normalise_words("455 cafés, $5, flight2024") == [
        "455",
        "cafés",
        "5",
        "flight2024",
    ]


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("1oser", {"loser": 1}),
        ("assho1e, a$$ho!e", {"asshole*": 2}),
        ("ki11 yourse1f or k111 yourself", {"kill yourself": 2}),
        ("@idiot 1diot idiot", {"idiot*": 3}),
        ("@1oser $tupid1 jerk123", {"loser": 1, "stupid": 1, "jerk": 1}),
        ("ioser ldlot closer", {}),
        ("@idiot proof", {}),
    ],
)
def test_ambiguous_symbols_match_either_variant_and_letters_match_literally(text, hits):
    assert LexiconMatcher(Lexicon()).hits(*tokenize_variants(text)) == hits


def test_automaton_matches_brute_force_scan():
    entries = ["a", "ab", "ab*", "a b", "b a*", "b b b"]
    allowed_phrase = ["a", "b", "b"]
    matcher = LexiconMatcher(
        Lexicon(dict.fromkeys(entries, 1.0), [" ".join(allowed_phrase)])
    )
    rng = random.Random(1)
    for _ in range(500):
        words = rng.choices(["a", "b", "ab", "abb", "ba"], k=rng.randrange(20))
        expected = Counter()
        allowed_spans = [
            range(n, n + 3)
            for n in range(len(words))
            if words[n : n + 3] == allowed_phrase
        ]
        for entry in entries:
            size = len(entry.split())
            for n in range(len(words) - size + 1):
                ngram = " ".join(words[n : n + size])
                if (
                    ngram.startswith(entry[:-1])
                    if entry.endswith("*")
                    else ngram == entry
                ):
                    expected[entry] += not any(
                        n in span and n + size - 1 in span for span in allowed_spans
                    )
        assert matcher.hits(words) == expected


def test_hits_are_weighted_and_normalised_by_length(spark):
    texts = ["scum " + "x " * 4, "scum scum " + "x " * 78, "pond scum", "scumble"]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)), Lexicon({"scum": 20.0}, bias=-1.0)
    )
    expected = [
        1 / (1 + math.exp(-logit)) for logit in (-1 + 20 / 5, -1 + 40 / 10, -1, -1)
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    long_text = text_of(generate_words(1, 150_000), ["morons"] * 100)
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2])
    )
    scored_rows = score_toxicity(docs_df).collect()
    assert [row.hits for row in scored_rows if row.score > 0.9] == [{"moron*": 100}] * 2
    assert sum(row.score < 0.1 and row.verdict == "mine" for row in scored_rows) == len(
        EDGE_CASE_TEXTS
    )
    assert score_toxicity(docs_df, Lexicon({}, [])).filter(
        "size(hits) = 0"
    ).count() == len(scored_rows)
    assert collect_tuples(score_toxicity(documents(spark, []))) == []


def test_fitted_stem_matches_unseen_suffixes(spark):
    texts = [
        text_of(generate_words(n, 60), [f"blarg{'aeiou'[n % 5]}"] * 2 * (n < 20))
        for n in range(100)
    ]
    labels = [
        *((n, int(n < 20)) for n in range(100)),
        (0, 1),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, enumerate(texts)), documents(spark, labels, LABELS_SCHEMA)
    )
    unseen_texts = [
        text_of(generate_words(200, 60), extra)
        for extra in (["bl4rgish", "Blargs"], [])
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(unseen_texts)), lexicon
    ).orderBy("doc_id")
    assert [row.score >= 0.7 for row in scored_df.collect()] == [True, False]


def test_fit_considers_all_label_correlated_entries_with_edge_case_rows(spark):
    toxic_terms = [chr(0x4E00 + n) for n in range(900)]
    texts = [text_of(toxic_terms, generate_words(n, 5)) for n in range(3)]
    texts += [
        *EDGE_CASE_TEXTS,
        text_of(generate_words(9, 30_000)),
        *(text_of(generate_words(n, 9)) for n in range(10, 30)),
    ]
    labels_df = documents(
        spark, [(n, int(n < 3)) for n in range(len(texts))], LABELS_SCHEMA
    )
    docs_df = add_conflicting_columns(documents(spark, enumerate(texts)))
    with mock.patch.object(
        lexicon_fitting, "_weigh", wraps=lexicon_fitting._weigh
    ) as weigh_spy:
        lexicon = fit_lexicon(docs_df, add_conflicting_columns(labels_df))
    assert set(toxic_terms) <= set(weigh_spy.call_args[0][0].weights) and set(
        toxic_terms
    ) & set(lexicon.weights)


def test_toxicity_scores_match_python_reference(spark, tmp_path):
    rng = random.Random(2)
    lexicon = Lexicon({"bad": 9.0, "vile*": 4.0}, [], bias=-2.0)
    texts = [
        rng.choices(["bad", "badge", "vilest", "fine"], k=n % 30) for n in range(90)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=list(enumerate(map(text_of, texts)))
    )
    with mock.patch.object(queries, "fit_lexicon", return_value=lexicon):
        scored_rows = collect_sorted_rows(toxicity_scores(spark, corpus_dir))
    raw_scores = [
        (9 * t.count("bad") + 4 * t.count("vilest")) / math.sqrt(len(t) + 20)
        for t in texts
    ]
    expected_scores = [1 / (1 + math.exp(2 - raw_score)) for raw_score in raw_scores]
    assert [row[2:] for row in scored_rows] == [
        (pytest.approx(score), score >= 0.7) for score in expected_scores
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, None)]])
def test_fit_returns_default_lexicon_without_both_classes(spark, labels):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    assert fit_lexicon(docs_df, documents(spark, labels, LABELS_SCHEMA)) == Lexicon()


def test_held_out_recall_and_precision_meet_targets(spark, sample):
    scores_df = toxicity_scores(spark, sample(0.1)).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample(0.1), "labels"), "doc_id")
    confusion_matrix = Counter(collect_tuples(labelled_df.select("toxic", "predicted")))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    docs, labels = (
        collect_tuples(read_table(spark, sample(0.01), name))
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (doc_id, quality, toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in labels
    ]
    scores = collect_sorted_rows(toxicity_scores(spark, sample(0.01)))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[row[:2] for row in docs], labels=flipped_labels
    )
    assert collect_sorted_rows(toxicity_scores(spark, corpus_dir)) == scores
