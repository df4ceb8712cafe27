"""Pairwise comparison within groups of any size, using bounded tiles instead of explicit pairs.

A small group is a single tile. A large group is partitioned into strips that each hold one kind
of row, and a tile consists of one or two strips. Kinds that need no comparison never share such a
tile, which avoids comparing most rows of a large duplicate group with each other.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tenurescope.llm.frames import nested_literal
from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import materialize


def assign_tiles(
    df: DataFrame, weight: Column, comparable_kinds: Sequence[Sequence[int]]
) -> DataFrame:
    """Replicate each row once per tile it belongs to, adding its `strip` and the tile's `strips`.

    Each row needs a `group`, a `key` unique within that group, and a zero-based `kind`. `weight`
    is the fraction of a strip that the row occupies. Two rows of a group share exactly one tile
    if each row's kind is listed in the other's `comparable_kinds[kind]`.
    """
    kind = F.col("kind")
    n_kinds = len(comparable_kinds)
    capped_weight = F.least(weight, F.lit(1))
    kind_weights = [
        F.sum(F.when(kind == kind_id, capped_weight).otherwise(0))
        for kind_id in range(n_kinds)
    ]
    group_sizes_df = df.groupBy("group").agg(
        F.array(*[F.ceil(total).cast("int") for total in kind_weights]).alias(
            "n_strips"
        ),
        (F.sum(capped_weight) > 2).alias("is_cut"),
    )
    n_strips = F.col("n_strips")
    is_split = F.col("is_cut")

    def get_strip_ids(kind_id: Column) -> Column:
        return F.transform(
            F.array_repeat(kind_id, n_strips[kind_id]),
            lambda _, i: i * n_kinds + kind_id,
        )

    strip_id = F.pmod(F.xxhash64("key"), n_strips[kind]).cast("int") * n_kinds + kind
    paired_strip_ids = F.flatten(
        F.transform(
            nested_literal(comparable_kinds, "array<array<int>>")[kind], get_strip_ids
        )
    )
    return (
        lookup_join(df, materialize(group_sizes_df.filter(is_split)), "group", "left")
        .withColumn("strip", F.when(is_split, strip_id).otherwise(0))
        .withColumn(
            "faced", F.explode(F.when(is_split, paired_strip_ids).otherwise(F.lit([0])))
        )
        .withColumn("strips", F.sort_array(F.array("strip", "faced")))
        .drop("n_strips", "is_cut", "faced")
    )


def by_tile(dealt: DataFrame) -> GroupedData:
    """Group the output of `assign_tiles` by tile."""
    return dealt.groupBy("group", "strips")


def split_tile_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of each of a tile's two strips, identical for a self-paired strip."""
    strip_ids = tile["strip"].to_numpy()
    return [
        np.flatnonzero(strip_ids == strip_id) for strip_id in tile["strips"][0].as_py()
    ]
