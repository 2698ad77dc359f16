"""Shared inputs of the named queries: tables read from one folder, and the
chain of derived frames most of them start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.operators.graph import Graph, build_dependency_graph
from fleetmap.operators.history import first_complete_run
from fleetmap.operators.ingest import oriented_links_input, parse_records
from fleetmap.operators.links import edge_labels, service_links
from fleetmap.operators.store import Store
from fleetmap.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conn_lines")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parse_records over all lines: one row per parsed line_id."""
    return parse_records(lines(spark, tables_dir))


def links(spark: SparkSession, tables_dir: str, port_order: str = "lexical") -> DataFrame:
    """service_links over all lines (text order of ports unless told otherwise)."""
    return service_links(oriented_links_input(lines(spark, tables_dir), port_order))


def labels(spark: SparkSession, tables_dir: str, port_order: str = "lexical") -> DataFrame:
    return edge_labels(links(spark, tables_dir, port_order))


def graph(spark: SparkSession, tables_dir: str, port_order: str = "lexical") -> Graph:
    return build_dependency_graph(lines(spark, tables_dir), port_order)


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collect_runs")


def store(spark: SparkSession, tables_dir: str) -> Store:
    return Store(read_table(spark, tables_dir, "store_nodes"), read_table(spark, tables_dir, "store_edges"))


def agent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conn_records")


def first_run(spark: SparkSession, tables_dir: str) -> tuple[int, int] | None:
    """(run_id, run_ms) of the first complete run; a one-row metadata read."""
    row = first_complete_run(runs(spark, tables_dir)).first()
    return (int(row["run_id"]), int(row["run_ms"])) if row else None


def run_lines(spark: SparkSession, tables_dir: str, run_id: int | None) -> DataFrame:
    """The lines of one run (none when there is no such run)."""
    df = lines(spark, tables_dir)
    if run_id is None:
        return df.where(F.lit(False))
    return df.where(F.col("run_id") == F.lit(int(run_id)))
