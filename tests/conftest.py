import os
import tempfile

import duckdb
import pytest

from fleetmap.session import build_session

TABLES = ("conn_lines", "conn_records", "collect_runs", "store_nodes", "store_edges")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="fleetmap-tests", master="local[8]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmap-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return f"{data_dir()}/odd"


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(value):
    """Comparable form of a collected value (Rows, lists, floats, timestamps)."""
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "timestamp") and hasattr(value, "tzinfo"):
        if value.tzinfo is None:
            import calendar
            return calendar.timegm(value.timetuple()) + value.microsecond / 1e6
        return value.timestamp()
    return value


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def lines_frame(spark, values, run_id=1):
    """conn_lines rows built from text lines (line_id = position)."""
    rows = [(i + 1, run_id, "h", i + 1, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "line_id bigint, run_id bigint, host string, line_no int, received_at timestamp, value string")
