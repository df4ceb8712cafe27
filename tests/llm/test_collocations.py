"""Tests for collocation mining and its tries, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenurescope.llm.collocations import (
    PhraseRules,
    top_collocations,
    cohesion_score,
    mine_collocations,
)
from tenurescope.llm.tries import DoubleArrayTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, collect_tuples

TEXTS_SCHEMA = "text string, lang string"


def brute_force_collocations(rows, rules):
    ngram_counts, word_totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = tuple(re.findall("[^ \t]+", clause))
            word_totals[lang] += len(words)
            for n in range(1, rules.most_words + 1):
                ngram_counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    frequent = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= rules.least_count
    }
    subsumed = {
        (lang, ngram[i : i + n])
        for (lang, ngram), count in frequent.items()
        for n in range(2, len(ngram))
        for i in range(len(ngram) - n + 1)
        if 100 * count >= rules.absorbed_percent * ngram_counts[lang, ngram[i : i + n]]
    }
    for lang, ngram in frequent.keys() - subsumed:
        count = ngram_counts[lang, ngram]
        splits = [
            (ngram_counts[lang, ngram[:k]], ngram_counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left_count, right_count = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        yield lang, " ".join(ngram), count, left_count, right_count, word_totals[
            lang
        ], 10**6 * count * count // (left_count * right_count)


def generate_random_texts(seed, n_texts):
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "of",
        "new york",
        "a b c d",
        ".",
        ",",
        "\n",
        "É",
        "é",
        *generate_words(1, 80),
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    langs = ["en", "en", "en", "pt BR", "", None, "und"]
    texts = (
        text_of(rng.choices(vocabulary, weights, k=rng.randrange(90)))
        for _ in range(n_texts)
    )
    return [(text, rng.choice(langs)) for text in texts]


@given(
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=4), min_size=1, max_size=30
    ),
    st.lists(st.integers(-1, 5), max_size=80),
)
def test_trie_counts_match_linear_scan(phrases, codes):
    trie = DoubleArrayTrie.build(
        pa.array([[str(code) for code in phrase] for phrase in phrases])
    )
    counts = trie.count(
        pa.array([str(code) for code in range(6)]), np.array(codes, np.int32)
    )
    expected = [
        sum(codes[i : i + len(phrase)] == phrase for i in range(len(codes)))
        for phrase in phrases
    ]
    assert counts.tolist() == expected


def test_trie_stays_compact_with_high_fanout_node_and_large_alphabet():
    codes = np.random.default_rng(1).integers(1, 40_000, 90_000)
    codes[::3] = 0
    bigram_counts = Counter(zip(codes.tolist(), codes[1:].tolist()))
    trie = DoubleArrayTrie.build(pa.array([[str(a), str(b)] for a, b in bigram_counts]))
    assert trie.count(pa.array(map(str, range(40_000))), codes).tolist() == list(
        bigram_counts.values()
    )
    assert trie.base.nbytes + trie.check.nbytes < 64 * len(bigram_counts)


@pytest.mark.parametrize(
    ("rules", "broadcast_bytes"),
    [(PhraseRules(), 1 << 20), (PhraseRules(), 0), (PhraseRules(4, 3, 80), 1 << 20)],
)
def test_collocations_match_brute_force_with_and_without_broadcast(
    spark, rules, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr("tenurescope.llm.collocations._TRIE_BYTES", 20_000)
    rows = generate_random_texts(1, 600)
    collocations_df = mine_collocations(
        documents(spark, rows, TEXTS_SCHEMA), rules, 5000, broadcast_bytes
    )
    assert (
        collect_sorted_rows(collocations_df)
        == sorted(brute_force_collocations(rows, rules))
        != []
    )


def test_hash_collisions_do_not_change_counts(spark, monkeypatch):
    monkeypatch.setattr("tenurescope.llm.collocations.SCATTER", np.uint64(1 << 60))
    rows = generate_random_texts(2, 200)
    collocations_df = mine_collocations(documents(spark, rows, TEXTS_SCHEMA))
    assert collect_sorted_rows(collocations_df) == sorted(
        brute_force_collocations(rows, PhraseRules())
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    rows = [(text, lang) for text in EDGE_CASE_TEXTS * 10 for lang in ("en", None)]
    rows += [("la " * 60_000, "long"), (text_of(generate_words(1, 60_000)), "long")]
    rows += [("just enough. too", "en")] * 10 + [("too few", "en")] * 9
    rows += [("half gone now; half gone", "en")] * 10
    rows += [("barely kept now; barely kept", "en")] * 10 + [("barely\tkept", "en")]
    actual = collect_sorted_rows(
        mine_collocations(add_conflicting_columns(documents(spark, rows, TEXTS_SCHEMA)))
    )
    assert actual == sorted(brute_force_collocations(rows, PhraseRules()))
    assert [phrase for lang, phrase, *_ in actual if lang == "en"] == [
        "barely kept",
        "barely kept now",
        "half gone now",
        "just enough",
        "🙂 É\0x",
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    rows = [
        (10**15 - 1, 10**15, 10**15 - 1),
        (3 * 10**12, 9 * 10**12, 10**15),
        (10, 10, 10),
    ]
    scores_df = create_df(spark, "a long, l long, r long", rows).select(
        cohesion_score("a", "l", "r")
    )
    assert collect_tuples(scores_df) == [(999_999,), (1000,), (1_000_000,)]


def test_top_collocations_rank_by_score_then_count_then_byte_order(spark):
    rng = random.Random(3)
    phrases = [f"{prefix} {i}" for prefix in ("z", "～", "🙂") for i in range(200)]
    rows = [
        (rng.choice("aab"), phrase, rng.randrange(2), rng.randrange(3))
        for phrase in phrases
    ]
    scored_df = documents(spark, rows, "lang string, phrase string, a long, score long")
    rows.sort(key=lambda row: (-row[3], -row[2], row[1].encode()))
    assert collect_sorted_rows(top_collocations(scored_df, 50)) == [
        (lang, rank, *row[1:])
        for lang in "ab"
        for rank, row in enumerate([row for row in rows if row[0] == lang][:50], 1)
    ]
