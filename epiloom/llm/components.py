"""Distributed connected components for large graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the edge list (``a``, ``b``) with its ``root``, the minimum node in its component.

    Alternates large-star and small-star operations (Kiveris et al., 2014) until every component is a
    star, which takes a logarithmic number of iterations. Adjacency lists are never collected: minima are
    partially aggregated before the shuffle, and adaptive query execution splits joins skewed by
    high-degree nodes.
    """
    edges = _canonicalise_edges(edges_df, "a", "b")
    while True:
        edges = checkpoint(edges)
        directed_edges = edges.select(
            inline(array(_directed_edge("high", "low"), _directed_edge("low", "high")))
        )
        nodes = directed_edges.groupBy("node").agg(
            F.min(least("node", "other")).alias("root"), F.max("other").alias("largest")
        )
        # Convergence check: in a star, each node is either the centre or adjacent only to the centre.
        unconverged_count = count_if(
            (col("root") < col("node")) & (col("largest") > col("root"))
        )
        nodes, metrics = checkpoint_with_metrics(nodes, unsettled=unconverged_count)
        if not metrics["unsettled"]:
            return nodes.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = checkpoint(
            _canonicalise_edges(
                edges.join(nodes, col("low") == col("node")), "high", "root"
            )
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
        relinked_node = when(col("low") == col("least"), col("high")).otherwise(
            col("low")
        )
        edges = _canonicalise_edges(
            edges.join(min_neighbours, "high").select(
                relinked_node.alias("moved"), "least"
            ),
            "moved",
            "least",
        )


def _directed_edge(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("other"))


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
