"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import allow_skew_split
from tillhouse.storage.scratch import materialize


def _orient_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    return oriented_edges.filter("high <> low").distinct()


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return allow_skew_split(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = edges.join(_smallest_neighbour(edges), F.expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_smallest_neighbour(edges), F.expr("high = node"), "left")
    return _orient_edges(
        joined.withColumn("moved", F.expr("if(low = smallest, high, low)")),
        "moved",
        "smallest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    The number of iterations grows logarithmically with component size, rather than with graph diameter.
    Neighbourhoods are aggregated and never collected, so high-degree nodes are not a bottleneck.
    """
    edges = materialize(_orient_edges(input_edges, src_column, dst_column))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
