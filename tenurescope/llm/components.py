"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps use an aggregation and a join instead of collecting adjacency lists, so high-degree
nodes are spread across tasks. The edge count never grows, and each iteration is materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.operators.joins import lookup_join
from tenurescope.sources.scratch import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each connected `node` with the minimum node id in its component, as `component`.

    `node_pairs` is an undirected edge list with two node id columns and may contain duplicates.
    Self-loops and edges with a null endpoint are ignored. The minimum node of each component
    has no row of its own.
    """
    endpoints = node_pairs.toDF("a", "b")
    edges = endpoints.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
