"""Skew handling for a vector index: split oversized cells into one subcell per dense cluster.

A vector whose home is the cell is assigned to the subcell with the nearest centre. A vector can
match one in another subcell only if the hyperplane bisecting the two centres is within the match
distance of it, so well-separated clusters are never compared. Centres are estimated from a sample,
but only affect the number of comparisons: every matching pair in the cell is found exactly once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.multi_index import slice_batches, normalise_vectors
from tenurescope.operators.ranking import top_per_group
from tenurescope.sources.scratch import materialize

CELL_KEYS = ["scope", "cell"]

_SAMPLE_ROWS, _MOST_PARTS = 512, 16
# Much larger than the rounding error of a cosine, so the bounds below stay conservative.
_EPSILON = 1e-12


def split_skewed_cells(
    assignments: DataFrame, threshold: float, group_rows: int
) -> DataFrame:
    """Expand each cell assignment to one row per subcell (`part`), with an `is_core` flag.

    An assignment has a `scope`, `cell`, `key` and `vector`, and `is_home` marks the vector's home
    cell. A home vector keeps `is_home` only in its own subcell and is a replica in the others.
    Cells with more than twice `group_rows` home vectors get a subcell for each dense cluster of
    about `group_rows` or more; other cells are a single subcell with no core. Core vectors lie
    within half the threshold angle of their centre, so they all match each other.
    """
    centres = materialize(
        _compute_cell_centres(assignments.filter("is_home"), threshold, group_rows)
    )
    passthrough_cols = assignments.drop("is_home").columns
    unsplit = assignments.join(centres, CELL_KEYS, "anti").select(
        *passthrough_cols,
        "is_home",
        F.lit(0).cast("long").alias("part"),
        F.lit(False).alias("is_core")
    )

    def split_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            cell_ids = batch["crowd"].to_numpy()
            for cell_id in np.unique(cell_ids):
                yield _assign_subcells(
                    batch.filter(cell_ids == cell_id), passthrough_cols, threshold
                )

    return unsplit.union(
        materialize(
            assignments.join(centres, CELL_KEYS).mapInArrow(split_cells, unsplit.schema)
        )
    )


def find_cluster_centres(
    unit_vectors: np.ndarray, threshold: float, min_cluster_size: float
) -> np.ndarray:
    """Greedily select the centres of the largest clusters, returning at least one.

    Centres are more than the threshold angle apart, so no bisecting hyperplane intersects a core.
    """
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) | np.eye(
        len(unit_vectors), dtype=bool
    )
    centres = np.empty((0, unit_vectors.shape[1]))
    while adjacency.any() and len(centres) < _MOST_PARTS:
        members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        if len(centres) and len(members) < min_cluster_size:
            break
        centre = unit_vectors[members].sum(axis=0)
        centre /= np.linalg.norm(centre)
        if (centres @ centre < threshold).all():
            centres = np.vstack([centres, centre])
        adjacency[members] = adjacency[:, members] = False
    return centres


def _compute_cell_centres(
    home_rows: DataFrame, threshold: float, group_rows: int
) -> DataFrame:
    """Return each skewed cell with a unique id, `crowd`, and its `centres` as a flattened array."""
    skewed_cells = materialize(
        home_rows.groupBy(CELL_KEYS).count().filter(F.col("count") > 2 * group_rows)
    )
    is_sampled = F.pmod(F.xxhash64("key"), "count") < 2 * _SAMPLE_ROWS
    downsampled = (
        home_rows.select(*CELL_KEYS, "key", "vector")
        .join(skewed_cells, CELL_KEYS)
        .filter(is_sampled)
    )

    def fit_centres(sample: pa.Table) -> pa.Table:
        vectors = sample.sort_by("rank")["vector"].combine_chunks()
        min_cluster_size = max(2, len(sample) * group_rows / sample["count"][0].as_py())
        centres = find_cluster_centres(
            normalise_vectors(vectors, len(vectors[0])), threshold, min_cluster_size
        )
        return (
            sample.select(CELL_KEYS)
            .slice(0, 1)
            .append_column("centres", pa.array([centres.ravel()]))
        )

    samples = top_per_group(
        downsampled, CELL_KEYS, ["key"], _SAMPLE_ROWS, "rank"
    ).groupBy(CELL_KEYS)
    cell_centres = samples.applyInArrow(
        fit_centres, "scope string, cell long, centres array<double>"
    )
    return cell_centres.withColumn("crowd", F.monotonically_increasing_id())


def _assign_subcells(
    batch: pa.RecordBatch, passthrough_cols: list[str], threshold: float
) -> pa.RecordBatch:
    """Assign rows of one cell to subcells. Home vectors are replicated only to higher subcells."""
    unit_vectors = normalise_vectors(batch["vector"], len(batch["vector"][0]))
    centres = batch["centres"][0].values.to_numpy().reshape(-1, unit_vectors.shape[1])
    cosines = unit_vectors @ centres.T
    is_home = batch["is_home"].to_numpy(zero_copy_only=False)
    nearest = cosines.argmax(axis=1)
    centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[nearest]
    match_distance = math.sqrt(2 - 2 * threshold + _EPSILON)
    may_match = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= match_distance * centre_distances + _EPSILON
    )
    min_subcell = np.where(is_home, nearest, 0)
    row_idx, subcell_idx = np.nonzero(
        may_match & (np.arange(len(centres)) >= min_subcell[:, None])
    )
    subcell_cols = {
        "is_home": is_home[row_idx] & (subcell_idx == nearest[row_idx]),
        "part": subcell_idx,
        "is_core": cosines[row_idx, subcell_idx]
        >= math.sqrt((1 + threshold) / 2) + _EPSILON,
    }
    return pa.record_batch(
        {name: batch[name].take(row_idx) for name in passthrough_cols} | subcell_cols
    )
