"""Tests for near-duplicate groups and connected components, checked against all-pairs comparison and DFS."""

import random
from itertools import combinations, product
from unittest import mock

import numpy as np
import pytest

from tenurescope.llm import open_buckets
from tenurescope.llm.components import connected_components
from tenurescope.llm.minhash import MinHashConfig, sketch_documents
from tenurescope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tenurescope.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    documents,
    find_connected_components,
    generate_words,
    text_of,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, collect_tuples


def brute_force_duplicate_groups(texts, shingle_size=5):
    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return words


def generate_templated_pages(n_pages, n_values):
    """Generate pages from a 200-word template whose eight fields each take one of `n_values` values."""
    rng = random.Random(n_values)
    template = generate_words(1, 200)
    return [
        [
            f"v{rng.randrange(n_values)}" if i % 25 == 12 else word
            for i, word in enumerate(template)
        ]
        for _ in range(n_pages)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(5000, leaf) for leaf in range(4000, 6000)]]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(500)]
    degenerate_edges = [(None, 7000), (7001, 7001), *edges[:50]]
    components_df = connected_components(
        documents(spark, edges + degenerate_edges, "a long, b long")
    )
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    words = generate_words(1, 1000)
    config = MinHashConfig(shingle_words=2, bands=400)
    docs_df = documents(spark, [(1, text_of(words[:800])), (2, text_of(words[200:]))])
    (_, signature_a), (_, signature_b) = collect_tuples(
        sketch_documents(docs_df, config, ["signature"])
    )
    assert np.equal(signature_a, signature_b).mean() == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("tile_shingles", [150_000, 3000])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(
    spark, tile_shingles
):
    rng = random.Random(2)
    base_words = generate_words(1, 120)
    boilerplate = generate_words(2, 100)
    texts = [apply_random_edits(base_words, rng.randrange(6), rng) for _ in range(250)]
    texts += [
        boilerplate + generate_words(seed, rng.randrange(5, 60))
        for seed in range(100, 250)
    ]
    chain_words = generate_words(3, 100)
    for _ in range(60):
        texts.append(chain_words := apply_random_edits(chain_words, 2, rng))
    rng.shuffle(texts)
    docs_df = documents(spark, enumerate(map(text_of, texts)))
    groups_df = find_near_duplicate_groups(docs_df, tile_shingles=tile_shingles)
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts)


def test_large_clusters_outliers_and_boilerplate_skip_tiled_comparison(spark):
    rng = random.Random(3)
    base_words = generate_words(1, 200)
    boilerplate = generate_words(2, 100)
    texts = [apply_random_edits(base_words, 1, rng) for _ in range(1000)] + [
        generate_words(4, 50)
    ] * 1000
    texts += [boilerplate + generate_words(seed, 40) for seed in range(100, 1100)]
    texts += [base_words[:170] + generate_words(seed, 30) for seed in range(2000, 2100)]
    with mock.patch.object(open_buckets, "_cheapest_seats", side_effect=AssertionError):
        groups_df = find_near_duplicate_groups(
            documents(spark, enumerate(map(text_of, texts)))
        )
    assert groups_df.filter("kept").count() == 1102


def test_query_matches_brute_force_on_all_short_texts_over_three_word_vocabulary(
    spark, tmp_path
):
    texts = [
        list(words) for length in range(7) for words in product("abc", repeat=length)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=list(enumerate(map(text_of, texts)))
    )
    assert collect_sorted_rows(
        near_duplicate_components(spark, corpus_dir)
    ) == brute_force_duplicate_groups(texts, 4)


def test_templated_pages_match_brute_force_and_shuffle_size_scales_linearly(spark):
    original_by_tile = open_buckets.by_tile
    shuffled_row_counts = []

    def spy_by_tile(df):
        shuffled_row_counts[-1] += df.count()
        return original_by_tile(df)

    for n_pages in (4000, 1000):
        shuffled_row_counts.append(0)
        texts = generate_templated_pages(n_pages, 40)
        with mock.patch.object(open_buckets, "by_tile", spy_by_tile):
            docs_df = documents(spark, enumerate(map(text_of, texts)))
            groups_df = find_near_duplicate_groups(
                docs_df, MinHashConfig(shingle_words=4)
            )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 4)
    assert 100 < groups_df.filter("NOT kept").count() < 900
    assert 0 < shuffled_row_counts[0] <= 4.5 * shuffled_row_counts[1]


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    texts = [words_a, words_a[:84], words_b, words_b[:83]]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(map(text_of, texts)))
    )
    assert [row[1:3] for row in collect_sorted_rows(groups_df)] == [
        (100, 0),
        (80, 0),
        (100, 2),
        (79, 3),
    ]


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "words two"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, text_of(long_doc_words)),
        (10, text_of(long_doc_words[5000:])),
        (None, "é"),
    ]
    rows += [
        (11, "twice"),
        (11, "twice"),
        (12, "one text"),
        (12, "another"),
        (13, "another"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    groups_df = find_near_duplicate_groups(docs_df)
    assert groups_df.count() == len(rows)
    assert collect_sorted_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [
        (5, 4),
        (10, 9),
        (13, 12),
    ]
    assert collect_sorted_rows(groups_df)[:2] == [
        (None, 1, None, True),
        (1, 0, 1, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        12,
        12,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, []))) == []
