"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.common import stack_rows
from pitchcast.operators.joins import lookup_join
from pitchcast.session import materialize_as_parquet


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has ``node`` and ``peer`` columns. The iteration count grows logarithmically with
    component size, and no task collects a node's full adjacency list.
    """
    endpoints = [
        F.greatest("node", "peer").alias("node"),
        F.least("node", "peer").alias("peer"),
    ]
    edges_df = materialize_as_parquet(
        edges_df.filter("node != peer").select(endpoints).distinct(), "links"
    )
    while not _has_converged(edges_df):
        edges_df = materialize_as_parquet(_small_star(_large_star(edges_df)), "links")
    return edges_df.withColumnRenamed("peer", "root")


def union_components(src: np.ndarray, dst: np.ndarray, roots: np.ndarray) -> None:
    """Merge the components connected by the given edges, updating ``roots`` in place.

    ``roots`` is a union-find array mapping each zero-based node to the smallest in its component.
    """
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("peer").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "peer")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["peer"], "left")
    return joined_df.select("node", F.coalesce("least", "peer").alias("peer"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"])
    node = F.when(F.col("peer") == F.col("least"), F.col("node")).otherwise(
        F.col("peer")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("peer")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        stack_rows(
            [
                {"end": F.col("node"), "is_leaf": True},
                {"end": F.col("peer"), "is_leaf": False},
            ]
        )
    )
    is_inner = F.bool_or("is_leaf") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
