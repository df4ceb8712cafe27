"""Tests for embedding grouping and the multi-index, using all-pairs cosine similarity as the reference."""

import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tenurescope.llm import similar_vectors
from tenurescope.llm.crowds import find_cluster_centres
from tenurescope.llm.multi_index import MultiIndex, sample_neighbours_at_cosine
from tenurescope.llm.queries import embedding_components
from tenurescope.llm.similar_vectors import (
    VectorSearchConfig,
    find_similar_vector_groups,
)
from tests.llm.corpora import (
    documents,
    find_connected_components,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def to_vector_rows(points, labels):
    return list(zip(range(len(points)), points.tolist(), labels.tolist()))


def brute_force_similarity_groups(points, labels):
    adjacency = (normalize_vectors(points) @ normalize_vectors(points).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(is_neighbour.sum()), component_ids[n], component_ids[n] == n)
        for n, is_neighbour in enumerate(adjacency)
    ]


def test_traversal_visits_exactly_the_cells_in_range_nearest_first():
    rng = np.random.default_rng(1)
    points = normalize_vectors(rng.normal(size=(300, 9)))
    index = replace(MultiIndex.train(points, 7, rng), reach=0.4)
    cells = np.array(
        [[*left, *right] for left in index.codebooks[0] for right in index.codebooks[1]]
    )
    distances = ((points[:, None] - cells) ** 2).sum(axis=2)
    rows, visited = map(np.concatenate, zip(*index.traverse(points)))
    for row, cell_distances in enumerate(distances):
        expected_cells = [
            cell
            for cell in cell_distances.argsort()
            if cell_distances[cell] <= cell_distances.min() + 0.4
        ]
        assert visited[rows == row].tolist() == expected_cells
    assert len(rows) > 3 * len(points)


def test_query_meets_recall_target_for_pairs_just_above_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    bases = normalize_vectors(rng.normal(size=(1500, 64)))
    above_threshold, below_threshold = (
        sample_neighbours_at_cosine(bases, cosine, rng) for cosine in (0.9801, 0.9799)
    )
    points = (
        np.vstack([bases, 3 * above_threshold, below_threshold])
        .astype(np.float32)
        .astype(float)
    )
    labels = np.tile(rng.integers(0, 2, len(bases)), 3)
    corpus_dir = write_corpus(
        spark, tmp_path, embeddings=to_vector_rows(points, labels)
    )
    actual = collect_sorted_rows(embedding_components(spark, corpus_dir))
    expected = brute_force_similarity_groups(points, labels)
    assert all(
        row[1] <= expected_row[1] and row[2] >= expected_row[2]
        for row, expected_row in zip(actual, expected)
    )
    recall = sum(row[1] for row in actual) / sum(row[1] for row in expected)
    assert len(actual) == len(expected) and recall >= 0.96
    assert actual[0][4] == pytest.approx(recall, abs=0.03)


def test_counts_each_edge_once_across_tiles_dense_cores_and_duplicates(spark):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(3, 6)))
    clusters = [
        centre + rng.normal(0, std, (300, 6))
        for centre, std in zip(centres, (0.01, 0.04, 0.08))
    ]
    points = np.vstack([*clusters, rng.normal(size=(300, 6))])
    points = rng.permutation(np.vstack([points, points[::7], points[::21]]))
    labels = (rng.random(len(points)) < 0.1).astype(int)
    original_fit = similar_vectors._fit

    def fit_exhaustive_index(*args):
        return replace(original_fit(*args), reach=5.0)

    with mock.patch.object(similar_vectors, "_fit", fit_exhaustive_index):
        vectors_df = documents(spark, to_vector_rows(points, labels), VECTORS_SCHEMA)
        result_df = find_similar_vector_groups(
            vectors_df, VectorSearchConfig(cell_rows=80, strip_rows=60)
        )
    assert collect_sorted_rows(
        result_df.drop("recall")
    ) == brute_force_similarity_groups(points, labels)


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    original_by_tile = similar_vectors.by_tile
    tile_sizes = []

    def spy_by_tile(assignments_df):
        tile_sizes.append(
            [row[-1] for row in original_by_tile(assignments_df).count().collect()]
        )
        return original_by_tile(assignments_df)

    for size in (1000, 4000):
        points = np.vstack(
            [rng.normal(1, 0.01, (size, 16)), rng.normal(size=(2 * size, 16))]
        )
        vectors_df = documents(
            spark, to_vector_rows(points, np.zeros(3 * size, int)), VECTORS_SCHEMA
        )
        with mock.patch.object(similar_vectors, "by_tile", spy_by_tile):
            result_df = find_similar_vector_groups(
                vectors_df, VectorSearchConfig(strip_rows=100)
            )
        assert {row[1:3] for row in collect_sorted_rows(result_df)[:size]} == {
            (size - 1, 0)
        }
    assert max(tile_sizes[1]) < 300 and sum(tile_sizes[1]) < 8 * sum(tile_sizes[0])


def test_multiple_large_clusters_in_one_cell_scale_linearly(spark):
    rng = np.random.default_rng(5)
    original_by_tile = similar_vectors.by_tile
    assignment_counts = []

    def spy_by_tile(assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_by_tile(assignments_df)

    size, outliers = 1500, rng.normal(size=(60, 16))
    clusters = [centre + rng.normal(0, 0.005, (size, 16)) for centre in np.eye(16)[:3]]
    points = np.vstack([*clusters, outliers])
    vectors_df = documents(
        spark, to_vector_rows(points, np.zeros(len(points), int)), VECTORS_SCHEMA
    )
    with mock.patch.object(similar_vectors, "by_tile", spy_by_tile):
        result_df = find_similar_vector_groups(
            vectors_df, VectorSearchConfig(cell_rows=10**6, strip_rows=100)
        )
    expected = [(size - 1, n - n % size) for n in range(3 * size)]
    assert [row[1:3] for row in collect_sorted_rows(result_df)[: 3 * size]] == expected
    assert assignment_counts[0] < 3 * len(points)


def test_finds_each_edge_once_across_clusters_within_a_cell(spark):
    rng = np.random.default_rng(6)
    centres = [
        [math.cos(angle), math.sin(angle), 0, 0] for angle in (0, 0.24, 0.55, 0.8, 1.5)
    ]
    clusters = [centre + rng.normal(0, 0.04, (160, 4)) for centre in np.array(centres)]
    points = np.vstack([*clusters, rng.normal(size=(100, 4))])
    points = rng.permutation(np.vstack([points, points[::9]]))
    labels = np.zeros(len(points), int)
    assert len(find_cluster_centres(normalize_vectors(points), 0.98, 50)) >= 3
    vectors_df = documents(spark, to_vector_rows(points, labels), VECTORS_SCHEMA)
    result_df = find_similar_vector_groups(
        vectors_df, VectorSearchConfig(cell_rows=10**6, strip_rows=50)
    )
    assert collect_sorted_rows(
        result_df.drop("recall")
    ) == brute_force_similarity_groups(points, labels)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(1, [3.0, 4.0], 1), (2, [3e300, 4e300], 1), (3, [3e-300, 4e-300], 1)]
    rows += [(4, [3.0, 4.0], 2), (5, [3.0, 4.0], None), (6, [3.0, 4.0], None)]
    rows += [
        (7, [3.0, 4.0, 0.0], 1),
        (None, [3.0, 4.0], 1),
        *[(8, [-3.0, -4.0], 1)] * 2,
    ]
    rows += [
        (9, [1.0] * 5000, 1),
        (10, [2.0] * 5000, 1),
        (11, [5.0], 1),
        (12, [7.0], 1),
    ]
    result_df = find_similar_vector_groups(
        add_conflicting_columns(documents(spark, rows, VECTORS_SCHEMA))
    )
    assert collect_sorted_rows(result_df.drop("recall")) == [
        (None, 0, None, True),
        *[(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *[(n, 0, n, True) for n in (4, 5, 6, 7)],
        *[(8, 1, 8, True)] * 2,
        *[(9, 1, 9, True), (10, 1, 9, False), (11, 1, 11, True), (12, 1, 11, False)],
        *[(n, 0, n, True) for n in range(100, 114)],
    ]
