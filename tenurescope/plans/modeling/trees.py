"""Vectorized batch scoring of a saved random forest using NumPy arrays."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tenurescope.plans.modeling.features import FEATURE_COLUMNS


def load_tree_nodes(spark: SparkSession, forest_path: str) -> dict[str, np.ndarray]:
    """Load a saved forest into arrays indexed by tree and node.

    Tree depth bounds the size of the arrays, regardless of data volume.
    """
    stats = F.col("nodeData.impurityStats")
    stay_probability, exit_probability = (
        F.coalesce(F.try_divide(stats[label], stats[0] + stats[1]), F.lit(0.0))
        for label in (0, 1)
    )
    fields = {
        "share": exit_probability,
        "stayer_share": stay_probability,
        "feature": F.col("nodeData.split.featureIndex"),
        "threshold": F.get("nodeData.split.leftCategoriesOrThreshold", 0),
        "left": F.col("nodeData.leftChild"),
        "right": F.col("nodeData.rightChild"),
    }
    nodes_df = spark.read.parquet(f"{forest_path}/data").withColumns(fields)
    arrow_table = nodes_df.select("treeID", "nodeData.id", *fields).toArrow()
    tree_ids, node_ids, *columns = (column.to_numpy() for column in arrow_table.columns)
    nodes = {}
    for name, values in zip(fields, columns):
        nodes[name] = np.zeros((tree_ids.max() + 1, node_ids.max() + 1), values.dtype)
        nodes[name][tree_ids, node_ids] = values
    return nodes


def make_batch_scorer(
    spark: SparkSession, nodes: dict[str, np.ndarray]
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a feature array to the forest's probability of label 1.

    Each batch is scored one tree at a time for CPU cache locality. Votes are summed in the same
    order as in MLlib, so the floating-point results are identical.
    """
    is_leaf = nodes["left"] <= 0
    # Leaves point to themselves so that every row can run the same number of traversal steps.
    node_ids = np.arange(is_leaf.shape[1])
    child_ids = [np.where(is_leaf, node_ids, nodes[side]) for side in ("right", "left")]
    children = np.stack(child_ids, -1).astype(np.intp)
    features = np.where(is_leaf, 0, nodes["feature"]).astype(np.intp)
    class_probs = np.stack([nodes["stayer_share"], nodes["share"]], -1)
    broadcast_trees = spark.sparkContext.broadcast(
        list(
            zip(
                map(_max_tree_depth, children),
                features,
                nodes["threshold"],
                children,
                class_probs,
            )
        )
    )
    # Indices are always in range, and wrap mode is cheaper than bounds checking.
    take = partial(np.take, mode="wrap")
    num_features = len(FEATURE_COLUMNS)

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_indices = np.arange(len(batch))
            votes = np.zeros((len(batch), 2))
            column_major = (
                batch.flatten().to_numpy().reshape(-1, num_features).T.ravel()
            )
            for (
                depth,
                tree_features,
                thresholds,
                tree_children,
                tree_probs,
            ) in broadcast_trees.value:
                node = 0
                offsets = tree_features * len(row_indices)
                for _ in range(depth):
                    goes_left = take(
                        column_major, take(offsets, node) + row_indices
                    ) <= take(thresholds, node)
                    node = take(tree_children, node + node + goes_left)
                votes += tree_probs.take(node, axis=0)
            yield pa.array(votes[:, 1] / votes.sum(axis=1))

    return predict_probability


def _max_tree_depth(children: np.ndarray) -> int:
    """Return the length of the longest root-to-leaf path in a tree."""
    depth, level = 0, np.array([0])
    while len(next_level := np.unique(children[level])) > len(level):
        depth, level = depth + 1, next_level
    return depth
