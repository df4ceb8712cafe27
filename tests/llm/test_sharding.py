"""Tests for weighted hash tree sharding: row distribution, rebalancing and slot assignment."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tenurescope.llm.queries import shard_placement
from tenurescope.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    find_shard_moves,
    shard_for_key,
    add_region,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import (
    configured,
    get_query_plan,
    collect_sorted_rows,
    collect_tuples,
)

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees):
    return collect_tuples(
        spark.range(NUM_KEYS).select(
            [shard_for_key(F.col("id"), tree) for tree in trees]
        )
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [Shard(0, "n", "a", 1), Shard(1, "n", "a", 3), Shard(2, "n", "b", 2)]
    tree += [Shard(7, "s", "a", 4), Shard(9, "w", "c", 0)]
    counts = Counter(shard for (shard,) in collect_shard_assignments(spark, tree))
    shares = {shard: count / NUM_KEYS for shard, count in counts.items()}
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 7: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = [
        new
        for old, new in collect_shard_assignments(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        )
        if old != new
    ]
    assert set(moves) == {8} and len(moves) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    tree = build_uniform_tree(8)
    reweighted_tree = [
        replace(tree[0], weight=0.5),
        replace(tree[1], weight=1.5),
        *tree[2:],
    ]
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(spark, tree, reweighted_tree[::-1])
        if old != new
    }
    assert moves == {(0, 1)}


def test_rows_move_only_to_subtree_with_increased_weight(spark):
    tree = build_uniform_tree(8)
    for old, new in set(
        collect_shard_assignments(spark, tree, [replace(tree[0], weight=3), *tree[1:]])
    ):
        diverging_subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert diverging_subtree_size is None or new // diverging_subtree_size == 0


def test_find_shard_moves_returns_reassigned_rows(spark):
    trees = build_uniform_tree(8), build_uniform_tree(10)
    moves_df = find_shard_moves(
        add_conflicting_columns(spark.range(NUM_KEYS)), *trees, key="id"
    )
    assignments = enumerate(collect_shard_assignments(spark, *trees))
    expected = [
        (key, old, new, "mine") for key, (old, new) in assignments if old != new
    ]
    assert (
        collect_sorted_rows(moves_df.select("id", "from_shard", "to_shard", "row"))
        == expected
    )
    assert "Exchange" not in get_query_plan(moves_df)
    assert collect_tuples(find_shard_moves(documents(spark, []), *trees)) == []


def test_shard_files_are_sorted_by_slot(spark, target):
    rows = [(None if n % 3 == 0 else n, f"text {n}") for n in range(3000)]
    sharded_df = assign_shards(documents(spark, rows), build_uniform_tree(2))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, target)
    for shard in range(2):
        paths = sorted(Path(target, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(paths) > 1 and slots == list(range(len(slots)))
    with pytest.raises(Exception, match="already exists"):
        write_shards(sharded_df, target)
    assert collect_sorted_rows(
        spark.read.parquet(target).drop("slot")
    ) == collect_sorted_rows(sharded_df.drop("slot"))


def test_slot_assignment_is_parallel_and_independent_of_partition_count(spark):
    def collect_slots(num_partitions):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with configured(spark, conf):
            sharded_df = assign_shards(
                spark.range(20_000), build_uniform_tree(1), key="id"
            )
            assert_contiguous_slots(sharded_df)
            return collect_sorted_rows(
                sharded_df.withColumn("task", F.spark_partition_id())
            )

    few_partition_rows = collect_slots("2")
    many_partition_rows = collect_slots("32")
    assert [row[:3] for row in few_partition_rows] == [
        row[:3] for row in many_partition_rows
    ]
    assert max(Counter(row[3] for row in many_partition_rows).values()) < 2000


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "x")] * 3, *[(50, "y" * 500_000)] * 3]
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, rows)), build_uniform_tree(8)
    )
    assert_contiguous_slots(sharded_df)
    assert collect_tuples(sharded_df.select("row", "draw", "key", "_slice")) == [
        ("mine",) * 4
    ] * len(rows)
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 2
    )
    assert (
        collect_tuples(assign_shards(documents(spark, []), build_uniform_tree(8))) == []
    )


def test_shard_placement_computes_size_and_checksum_without_python_udfs(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(1, None), (2, "123456789"), (3, "é")]
    )
    placement_df = shard_placement(spark, corpus_dir)
    assert "Python" not in get_query_plan(placement_df)
    assert [row[:4] for row in collect_sorted_rows(placement_df)] == [
        (1, 1, 0, "key"),
        (2, 10, 0xCBF43926, "key"),
        (3, 3, 235179326, "key"),
    ]


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "n", "a", -1)], [Shard(0, "n", "a")] * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)


@pytest.mark.parametrize("shards", [1, 6, 7])
def test_add_region_moves_rows_only_to_new_shard_for_any_tree_size(spark, shards):
    tree = build_uniform_tree(shards)
    assignments = collect_shard_assignments(spark, tree, add_region(tree))
    assert {after for before, after in assignments if before != after} == {shards}


def test_shard_placement_matches_python_reference(spark, tmp_path):
    def xxhash64(*values):
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state

    def select_shard(key, tree):
        key_hash = xxhash64((42).to_bytes(4, "little"), str(key).encode()).to_bytes(
            8, "little"
        )
        paths = [(shard.region, shard.rack, str(shard.number)) for shard in tree]
        for depth in (1, 2, 3):
            weights = Counter(path[:depth] for path in paths)
            uniform_hashes = {
                node: xxhash64(key_hash, "/".join(node).encode()) / 2**64
                for node in weights
            }
            selected_node = min(
                weights,
                key=lambda node: -math.log(uniform_hashes[node]) / weights[node],
            )
            paths = [path for path in paths if path[:depth] == selected_node]
        return int(paths[0][2])

    rows = list(enumerate(EDGE_CASE_TEXTS * 40, -9))
    placement_df = shard_placement(spark, write_corpus(spark, tmp_path, documents=rows))
    encoded = [(key, (text or "").encode()) for key, text in rows]
    assert collect_sorted_rows(placement_df.drop("law", "slot")) == [
        (
            key,
            len(text) + 1,
            zlib.crc32(text),
            *[select_shard(key, build_uniform_tree(n)) for n in (8, 9)],
        )
        for key, text in encoded
    ]
