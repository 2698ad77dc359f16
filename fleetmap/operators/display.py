"""Display attributes of the graph: shortened labels, node styles and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C


def short_labels(edges: DataFrame, width: int = C.LABEL_WIDTH) -> DataFrame:
    """src, dst, the full label and its display form (first ``width`` code points + '...')."""
    return edges.select("src", "dst", "label", C.short_label("label", width).alias("short_label"))


def node_styles(vertices: DataFrame) -> DataFrame:
    """Per vertex: the bare address as label, size '55.5' and the role colour."""
    return vertices.select("id", F.col("ip").alias("label"), F.lit(C.NODE_SIZE).alias("size"),
                           C.node_color("category").alias("color"), "category", "ip")


def node_layout(vertices: DataFrame, seed: int = 0) -> DataFrame:
    """Per vertex: x and y in [3, 4), a function of key and seed only."""
    return vertices.select("id", "key", C.layout_coordinate("key", seed, "x").alias("x"),
                           C.layout_coordinate("key", seed, "y").alias("y"))
