"""Tests for substring deduplication, using a brute-force index of all word windows as the reference."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tenurescope.llm.parcels import ShuffleRouter
from tenurescope.llm.substrings import CountMin, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, collect_tuples


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, [
            word for n, word in enumerate(words) if n not in removed_positions
        ], len(words), len(removed_positions)


def assert_matches_brute_force(docs_df, rows, window, **options):
    deduped_rows = collect_tuples(remove_repeated_passages(docs_df, window, **options))
    actual = [
        (doc_id, text.encode().split(), n_words, n_removed)
        for doc_id, text, n_words, n_removed, _ in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


def test_keeps_passage_in_first_document_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\ty a  b\nc z\n\nend"),
        (3, "a b C"),
        (4, "b c z"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), window=3)
    ) == [
        (1, "a b c a b c", 6, 0, []),
        (2, "x\ty z\n\nend", 7, 3, [[2, 5]]),
        (3, "a b C", 3, 0, []),
        (4, "", 3, 3, [[0, 3]]),
    ]


def test_default_window_removes_50_shared_words_but_not_49(spark):
    passage = generate_words(0, 50)
    rows = [
        (1, text_of(passage)),
        (2, text_of(generate_words(1, 9), passage)),
        (3, text_of(passage[1:])),
    ]
    removed_counts_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(removed_counts_df) == [(1, 0), (2, 50), (3, 0)]


@pytest.mark.parametrize("sketch", [None, CountMin(shards=1, line_bits=0)])
def test_undersized_sketch_does_not_change_results(spark, sketch):
    rng = random.Random(2)
    rows = [
        (n - 99, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(400)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, 9, sketch=sketch, block_bytes=500
    )


def test_passage_in_every_block_does_not_skew_shards_across_multiple_shuffles(spark):
    passage = generate_words(0, 9)
    original_deliver = ShuffleRouter.deliver
    shard_loads = []
    rows = [
        (n, text_of(passage, generate_words(n % 250 + 1, 9 * (n % 9 == 0))))
        for n in range(600)
    ]

    def count_records(packets):
        return pa.table(
            {
                "n": [
                    sum(
                        len(payload) // 16 for payload in packets["records"].to_pylist()
                    )
                ]
            }
        )

    def spy_deliver(router, *args):
        grouped = original_deliver(router, *args)
        if not shard_loads:
            shard_loads.extend(
                n
                for (n,) in collect_tuples(
                    grouped.applyInArrow(count_records, "n long")
                )
            )
        return grouped

    with mock.patch.object(ShuffleRouter, "deliver", spy_deliver):
        options = {"block_bytes": 200, "sketch": CountMin(256, 2), "fan_out": 16}
        assert_matches_brute_force(documents(spark, rows), rows, 9, **options)
    assert sum(shard_loads) > 600 and max(shard_loads) < 200


def test_handles_edge_case_rows(spark):
    long_text = text_of(generate_words(3, 120_000))
    shared_text = text_of(generate_words(4, 8))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"x {long_text}"),
        (22, "la " * 50_000),
    ]
    rows += [
        (None, shared_text),
        (30, shared_text),
        (30, shared_text),
        (30, f"y {shared_text}"),
        *[(31, shared_text)] * 2,
    ]
    assert_matches_brute_force(add_conflicting_columns(documents(spark, rows)), rows, 2)
    assert_matches_brute_force(documents(spark, []), [], 2)


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(5).integers(0, 2**64, 60_000, dtype=np.uint64)
    hashes = np.concatenate([hashes, hashes[:2000], hashes[:500]])
    sketch = CountMin.sized_for(len(hashes), least_shards=1)
    estimates = sketch.estimates(sketch.addresses(hashes).astype(np.uint32))
    counts = Counter(hashes.tolist())
    exact_counts = np.array([counts[value] for value in hashes.tolist()])
    assert (estimates >= exact_counts).all() and (
        estimates[exact_counts == 1] > 1
    ).mean() < 0.02


def test_sketch_shard_size_does_not_grow_with_corpus():
    small, large = (
        CountMin.sized_for(num_windows, 8) for num_windows in (10**9, 10**13)
    )
    assert small.line_bits == large.line_bits and large.shards > 9000 * small.shards
