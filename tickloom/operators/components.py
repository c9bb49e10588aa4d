"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink by a
constant factor in each step, and a high-degree node's neighbors are only ever aggregated to a minimum, limiting skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.workspace import fits_broadcast_threshold, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src_col, dst_col = edge_list.columns
    edges = _materialize_edges(
        edge_list.select(greatest(src_col, dst_col), least(src_col, dst_col))
    )
    # The edge count never grows, and a lookup table has at most one row per edge, so one size check covers all steps.
    prepare_lookup = broadcast if fits_broadcast_threshold(edges) else materialize
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, prepare_lookup), prepare_lookup)
    return edges.toDF("node", "root")


def _large_star(
    edges: DataFrame, prepare_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = prepare_lookup(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    )
    return _materialize_edges(
        edges.join(min_neighbors, "low", "left").select(
            "high", coalesce("least", "low")
        )
    )


def _small_star(
    edges: DataFrame, prepare_lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = prepare_lookup(
        edges.groupBy("high").agg(F.min("low").alias("least"))
    )
    node_to_connect = when(col("low") == col("least"), col("high")).otherwise(
        col("low")
    )
    return _materialize_edges(
        edges.join(min_neighbors, "high").select(node_to_connect, "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which connects it to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return node_degrees.filter((col("degree") > 1) & (col("is_high") == 1)).isEmpty()


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("high", "low").filter(col("high") != col("low")).distinct()
    )
