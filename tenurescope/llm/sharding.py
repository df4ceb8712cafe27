"""Sharding by a weighted hash tree of regions, racks and shards, in built-in functions only.

At each level the children of a node race: each draws a waiting time from a hash of the key and
its own path, shorter the more it weighs, and the first wins. A child wins in proportion to its
weight, and its draw does not depend on its siblings (the straw buckets of CRUSH, Weil et al.,
2006). So at the level where a key changes course, it enters or leaves a subtree whose weight
changed. A shard that opens a new region takes rows only into itself.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.llm.frames import (
    nested_literal,
    add_cumulative_offsets,
    unpack_row,
    pack_row,
)
from tenurescope.settings import SEED
from tenurescope.sources.scratch import materialize, short_lived_scratch

_CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<path: string, weight: double, node: int>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks and regions weigh as much as their shards; weight 0 drains one."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Equal shards numbered from 0, which fill one rack and one region after another."""
    racks = [number // shards_per_rack for number in range(shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def add_region(tree: Sequence[Shard]) -> list[Shard]:
    """The tree and one more shard, in a region of its own, so that rows move only into that one."""
    regions = {shard.region for shard in tree}
    racks = {shard.rack for shard in tree}
    region = next(
        name for n in count(len(regions)) if (name := f"region-{n}") not in regions
    )
    return [
        *tree,
        Shard(max(shard.number for shard in tree) + 1, region, f"rack-{len(racks)}"),
    ]


def tiebreaker_hash(*identity: str) -> Column:
    """A hash of the columns that differs even between rows equal in them, for use as a tie.

    It costs a shuffle, in which each set of equal rows is numbered by one task.
    """
    same = F.xxhash64(*identity)
    return F.xxhash64(
        same, F.row_number().over(Window.partitionBy(same).orderBy(F.lit(0)))
    )


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = SEED) -> Column:
    """The number of the shard that a key descends to. Only the key, tree and seed decide."""
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))

    def arrival(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child.path), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / child.weight).alias("wait"), child.node.alias("node")
        )

    node = F.lit(0)
    for level in _build_tree_levels(tree):
        node = F.array_min(
            F.transform(
                nested_literal(level, _CHILDREN_BY_PARENT_SCHEMA)[node], arrival
            )
        ).node
    return node


def assign_shards(
    rows: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add each row's `shard`, and its `slot` there: gapless from 0, in a seeded random order.

    No row is lost and no text is read. Rows with the same key, null being one, share a shard and
    take different slots. The `ties` columns scatter them; rows equal in these too are neighbours
    in no set order. An empty table stays empty. Other columns pass through, except any named
    like the added ones. A shard is numbered by many tasks, however large it is.
    """
    placed = rows.select(
        pack_row(),
        shard_for_key(F.col(key), tree, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key, *ties).alias("draw"),
        F.col(key).alias("key"),
    )
    slotted = add_cumulative_offsets(
        placed, ["shard"], ["draw", "key"], F.lit(1), "slot"
    )
    return unpack_row(slotted, "shard", "slot")


def find_shard_moves(
    rows: DataFrame,
    before: Sequence[Shard],
    after: Sequence[Shard],
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """The rows that a change of the tree moves, with their `from_shard` and `to_shard`.

    Nothing is shuffled. Rows with the same key, null being one, move together, and an empty table
    stays empty. Other columns pass through, except any named like the added ones.
    """
    placed = rows.select(
        pack_row(),
        shard_for_key(F.col(key), before, seed).alias("from_shard"),
        shard_for_key(F.col(key), after, seed).alias("to_shard"),
    )
    return unpack_row(placed.filter("from_shard != to_shard"), "from_shard", "to_shard")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of `assign_shards` as Parquet, in a subfolder `shard=<number>` for each.

    A shard is written by many tasks, and its files in the order of their names hold its slots in
    order. A shard without rows gets no subfolder. The folder must not exist yet.
    """
    with short_lived_scratch(placed.sparkSession):
        # Once stored, tied rows cannot swap their slots when a task is run again.
        ranges = materialize(placed).repartitionByRange("shard", "slot")
        ranges.sortWithinPartitions("shard", "slot").write.parquet(
            folder, partitionBy="shard"
        )


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """For each level, the children of every node of the level above, by that node's number."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Two shards have the same number.")
    if any(shard.weight < 0 for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError("Weights may not be negative, and one must be positive.")
    levels, parents = [], [()]
    for depth in (1, 2, 3):
        below = defaultdict(list)
        for shard in tree:
            if shard.weight:
                below[(shard.region, shard.rack, shard.number)[:depth]].append(
                    shard.weight
                )
        children = {parent: [] for parent in parents}
        for place, (path, weights) in enumerate(below.items()):
            node = path[-1] if depth == 3 else place
            name = "/".join(map(str, path))
            children[path[:-1]].append(
                {"path": name, "weight": math.fsum(weights), "node": node}
            )
        levels.append(list(children.values()))
        parents = list(below)
    return levels
