"""Readers for connection logs, agent records, collection runs and the stored graph."""

from fleetmap.sources.tables import (
    COLLECT_RUNS_SCHEMA,
    CONN_LINES_SCHEMA,
    CONN_RECORDS_SCHEMA,
    STORE_EDGES_SCHEMA,
    STORE_NODES_SCHEMA,
    read_table,
    scan_log,
)

__all__ = [
    "COLLECT_RUNS_SCHEMA", "CONN_LINES_SCHEMA", "CONN_RECORDS_SCHEMA",
    "STORE_EDGES_SCHEMA", "STORE_NODES_SCHEMA", "read_table", "scan_log",
]
