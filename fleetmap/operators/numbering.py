"""Dense, gap-free numbering in a global order without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` sends every row to one task.
Instead the rows are range-partitioned on the order key, each row is tagged
with its range, and the tagged rows are checkpointed: range bounds are sampled
at runtime and could differ if the plan were evaluated twice, so the tagging is
written once and reused. The number of a row is then the rows in earlier ranges
(a table of at most groups + ranges rows) plus its place inside its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.session import ensure_checkpoint_dir, shuffle_partitions


def dense_number(df: DataFrame, order_cols: list[str], by: tuple[str, ...] = (), start: int = 0,
                 name: str = "id", num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: ``start`` + the 0-based rank of each row by ``order_cols``
    within its ``by`` group. The order key must be unique within a group."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = num_ranges or shuffle_partitions(spark)
    keys = [*by, *order_cols]
    # Sorting inside each range makes a row's running number its place; its upper
    # bits are the range, its lower 33 bits count the rows within it.
    tagged = (df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_place", 33)).checkpoint(eager=True))
    counts = tagged.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_range") if by else Window.orderBy("_range")
    offsets = counts.select(*by, "_range", "_first", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_offset"))
    # A range holds one contiguous slice of the order, so offsets has at most
    # (groups + ranges) rows: small enough to broadcast whatever the data size.
    return (tagged.join(F.broadcast(offsets), [*by, "_range"])
            .withColumn(name, (F.col("_place") - F.col("_first") + F.col("_offset") + F.lit(start)).cast("bigint"))
            .drop("_range", "_place", "_first", "_offset"))
