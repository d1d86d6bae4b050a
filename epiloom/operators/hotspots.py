"""Clustering of reporting locations by connected components on a half-degree grid.

Facts are first aggregated to occupied cells. The grid has at most 361 x 720 cells, which
bounds the size of every window and later step regardless of the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from epiloom.functions.coordinates import has_valid_coordinates
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics

_GRID_COLUMNS = 720
# Offsets to the eastern and northern neighbours. Edges are undirected, so the other four are implied.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspot_clusters(facts: DataFrame) -> DataFrame:
    """Return each occupied cell with its location count and its cluster's root cell and size.

    Cells that share an edge or a corner are neighbours, including across the antimeridian.
    """
    cell_y = floor(col("latitude") * 2).cast("int")
    cell_x = (pmod(floor(col("longitude") * 2) + 360, lit(_GRID_COLUMNS)) - 360).cast(
        "int"
    )
    # Collapse consecutive cells in a grid row into one node (gaps and islands) to shorten paths.
    island_id = col("cell_x") - row_number().over(
        Window.partitionBy("cell_y").orderBy("cell_x")
    )
    cells = checkpoint(
        facts.filter(col("location_key").isNotNull() & has_valid_coordinates())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count_distinct("location_key").alias("n_locations"))
        .withColumns({"cell": _cell_id(0, 0), "stretch": island_id})
        .withColumn("node", F.min("cell").over(Window.partitionBy("cell_y", "stretch")))
    )
    neighbours = explode(
        array(*(_cell_id(dy, dx) for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(col("node").alias("a"), neighbours.alias("cell")).join(
        cells.select("cell", col("node").alias("b")), "cell"
    )
    cluster_id = coalesce("root", "node")
    return cells.join(find_connected_components(edges), "node", "left").select(
        "cell_y",
        "cell_x",
        "n_locations",
        (floor(cluster_id / _GRID_COLUMNS) - 180).cast("int").alias("cluster_y"),
        (cluster_id % _GRID_COLUMNS - 360).cast("int").alias("cluster_x"),
        count("*").over(Window.partitionBy(cluster_id)).alias("cluster_cells"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges (a, b) to ``root``, its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
    component's size rather than with its diameter.
    """
    node, root = col("node"), col("root")
    node_window = Window.partitionBy("node")
    current_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_edges = current_edges.filter(node != root)
    previous_metrics = None
    while True:
        # Large-star: connect each node's larger neighbours to the minimum of it and its neighbours.
        large_star = (
            current_edges.select(_explode_edges((node, root), (root, node)))
            .withColumn("least", least(node, F.min(root).over(node_window)))
            .filter(root > node)
            .select(root.alias("node"), col("least").alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star = (
            large_star.withColumn("least", F.min(root).over(node_window))
            .select(_explode_edges((node, col("least")), (root, col("least"))))
            .filter(node != root)
            .distinct()
        )
        current_edges, metrics = checkpoint_with_metrics(
            small_star, digest=bit_xor(xxhash64(node, root))
        )
        if metrics == previous_metrics or not metrics["bytes"]:
            return current_edges
        previous_metrics = metrics


def _cell_id(dy: int, dx: int) -> Column:
    """Return the row-major id of the cell at the given offset. A cluster's smallest id is its root."""
    column_index = pmod(col("cell_x") + 360 + dx, lit(_GRID_COLUMNS))
    return (col("cell_y") + 180 + dy) * _GRID_COLUMNS + column_index


def _explode_edges(*pairs: tuple[Column, Column]) -> Column:
    return inline(
        array(*(struct(src.alias("node"), dst.alias("root")) for src, dst in pairs))
    )
