"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, long paths shrink geometrically, and each step is an aggregation and a join, so no
node's adjacency list is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with equal, non-null ``keys``.

    Each node is linked to the smallest node in its group, which takes n edges instead of n^2.
    """
    members = df.select(*keys, col(node_col).alias("a"))
    groups = (
        members.groupBy(*keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("largest"))
        .filter(col("b") < col("largest"))
    )
    return join_lookup(members, groups, keys, "inner").select("a", "b")


def with_cluster_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest node in each row's connected component."""
    components = materialize_and_clean_up(
        edges.sparkSession, lambda: _compute_connected_components(edges)
    )
    roots = components.select(
        col("high").alias(node_col), col("low").alias("cluster_id")
    )
    return join_lookup(df, roots, node_col).withColumn(
        "cluster_id", coalesce("cluster_id", node_col)
    )


def _compute_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to the smallest node in its component (``low``)."""
    edges = materialize(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges.select("high", "low"), min_neighbours, "low").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = col("high")
    low = col("low")
    smallest = col("smallest")
    rewired = join_lookup(edges, _get_min_neighbours(edges), "high").select(
        when(low == smallest, high).otherwise(low).alias("high"),
        smallest.alias("low"),
        (col("moved") | (low > smallest)).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
