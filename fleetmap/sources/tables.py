"""Table and log readers with explicit schemas.

Every reader names its schema, so nothing is inferred and a file with a drifted
schema fails loudly instead of silently changing types. Ports and addresses
stay text, exactly as collected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw socket lines as the collector stores them: one row per shipped text line.
CONN_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Structured socket records from the newer agent, already split into fields.
CONN_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("ip_1", T.StringType()),
    T.StructField("port_1", T.StringType()),
    T.StructField("ip_2", T.StringType()),
    T.StructField("port_2", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("local_role", T.StringType()),
])

# One row per collection run; run_ms is the time a run stamps on stored nodes.
COLLECT_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("run_ms", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("env", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("log_path", T.StringType()),
])

# Stored graph nodes: id is a vertex key '<ip>_s' / '<ip>_d'.
STORE_NODES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("lastupdatetime", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# Stored graph edges: type holds the newest full edge label.
STORE_EDGES_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("type", T.StringType()),
])

SCHEMAS = {
    "conn_lines": CONN_LINES_SCHEMA,
    "conn_records": CONN_RECORDS_SCHEMA,
    "collect_runs": COLLECT_RUNS_SCHEMA,
    "store_nodes": STORE_NODES_SCHEMA,
    "store_edges": STORE_EDGES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain-text connection logs as one ``value`` row per line.

    Accepts files, folders and globs. A line ends at LF, CR or CRLF.
    """
    return spark.read.text(path)


# Where a log's path names its run by the time it started: digits in one piece, or with the
# day as folders, as in 2024/01/02/established-014146.out.
RUN_IN_PATH = r".*(?<![0-9])([0-9]{4}/?[0-9]{2}/?[0-9]{2}[^0-9]*[0-9]{6})(?![0-9])"


def scan_run_logs(spark: SparkSession, path: str | list[str], run_in_path: str = RUN_IN_PATH) -> DataFrame:
    """Plain-text logs as (run_id, value) rows. The run is the digits in what the first
    group of ``run_in_path`` matches of the file's path; null if it doesn't match."""
    run = F.regexp_replace(F.regexp_extract(F.col("_metadata.file_path"), run_in_path, 1), "[^0-9]", "")
    return scan_log(spark, path).select(run.try_cast("bigint").alias("run_id"), "value")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder with its declared schema; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_new_rows(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` doesn't hold yet, in
    folders by run_id, and return the whole table.

    Deliveries of one run may come in parts and in any order: each adds what is
    new, and a repeated delivery adds nothing. Only the folders of the delivered
    runs are read to find out.
    """
    spark = rows.sparkSession
    runs = rows.select(F.col("run_id").alias("_run")).distinct()
    held = read_or_empty(spark, path, rows.schema)
    held = held.join(runs, F.col("run_id").eqNullSafe(F.col("_run")), "left_semi").select(key)
    rows.join(held, key, "left_anti").write.mode("append").partitionBy("run_id").parquet(path)
    return read_or_empty(spark, path, rows.schema).select(rows.columns)
