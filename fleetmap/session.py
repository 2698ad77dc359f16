"""Session helpers: building a session and locating shared work folders.

Jobs that cut lineage (dense numbering, iterative graph algorithms, store
snapshots) write to the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; only a local-mode
session without it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "fleetmap", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    runtime and splits skewed join partitions; the session time zone is UTC
    so that dates derived from epoch values never depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config if needed.

    Order: an already active checkpoint folder; ``spark.checkpoint.dir`` from
    the session or context config; in local mode only, a fresh private folder.
    A cluster session without the setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmap-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """The rows as a table under the checkpoint folder. Like a checkpoint this ends the
    lineage. It also drops what the optimizer has inferred about the columns, which in loops that
    rename columns multiplies from round to round."""
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions (at least 1)."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
