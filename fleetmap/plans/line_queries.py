"""Named queries over raw lines and agent records: parsing, orientation,
quarantines and collector health. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmap.operators import agents as A
from fleetmap.operators import analytics as AN
from fleetmap.operators.export import audit_record_fields
from fleetmap.operators.ingest import (
    connections_view,
    drop_empty_endpoints,
    drop_self_loops,
    orient_connections,
    write_quarantine,
)
from fleetmap.plans import common
from fleetmap.plans.sql_fragments import LINE_REGEX, ORIENTED_CTE, PARSED_CTE, VALID_RECORDS_CTE
from fleetmap.session import ensure_checkpoint_dir, new_work_dir

PARSED_RECORDS_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"

MALFORMED_LINES_SQL = f"""
WITH one_line AS (SELECT DISTINCT line_id, run_id, host, line_no, value FROM conn_lines)
SELECT line_id, run_id, host, line_no, value FROM one_line
WHERE value IS NULL OR NOT regexp_matches(value, '{LINE_REGEX}')"""

LEXICAL_ORIENTATION_SQL = f"WITH {ORIENTED_CTE} SELECT * FROM oriented"

NUMERIC_ORIENTATION_SQL = f"""
WITH {PARSED_CTE},
num AS (
  SELECT *, CASE WHEN regexp_full_match(port_1, '[+-]?[0-9]+') AND regexp_full_match(port_2, '[+-]?[0-9]+')
                 THEN TRY_CAST(port_1 AS INTEGER) < TRY_CAST(port_2 AS INTEGER) END AS lt
  FROM parsed
)
SELECT line_id, run_id, hostname,
       CASE WHEN coalesce(lt, false) THEN ip_2 ELSE ip_1 END AS ip_s,
       CASE WHEN coalesce(lt, false) THEN ip_1 ELSE ip_2 END AS ip_d,
       CASE WHEN coalesce(lt, false) THEN port_1 ELSE port_2 END AS port,
       process
FROM num"""

SELF_LOOPS_DROPPED_SQL = f"WITH {ORIENTED_CTE} SELECT * FROM oriented WHERE ip_s <> ip_d"

ORIENTATION_DISAGREEMENTS_SQL = f"""
WITH {PARSED_CTE},
num AS (
  SELECT *, port_1 < port_2 AS lex,
         coalesce(CASE WHEN regexp_full_match(port_1, '[+-]?[0-9]+') AND regexp_full_match(port_2, '[+-]?[0-9]+')
                       THEN TRY_CAST(port_1 AS INTEGER) < TRY_CAST(port_2 AS INTEGER) END, false) AS nm
  FROM parsed
),
both_rules AS (
  SELECT line_id, run_id, process,
         CASE WHEN lex THEN ip_2 ELSE ip_1 END AS lex_ip_s, CASE WHEN lex THEN ip_1 ELSE ip_2 END AS lex_ip_d,
         CASE WHEN lex THEN port_1 ELSE port_2 END AS lex_port,
         CASE WHEN nm THEN ip_2 ELSE ip_1 END AS num_ip_s, CASE WHEN nm THEN ip_1 ELSE ip_2 END AS num_ip_d,
         CASE WHEN nm THEN port_1 ELSE port_2 END AS num_port
  FROM num
)
SELECT * FROM both_rules
WHERE lex_ip_s <> num_ip_s OR lex_ip_d <> num_ip_d OR lex_port <> num_port"""

AUDIT_RECORDS_SQL = f"""
WITH {PARSED_CTE}
SELECT line_id, concat_ws(',', hostname, ip_1, port_1, ip_2, port_2, process) AS fields FROM parsed"""

LATE_LINES_SQL = """
WITH one_line AS (SELECT DISTINCT line_id, run_id, host, received_at FROM conn_lines)
SELECT l.line_id, l.run_id, l.host, l.received_at,
       CAST(floor((epoch_us(l.received_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS delay_s
FROM one_line l JOIN collect_runs r USING (run_id)
WHERE l.received_at > r.started_at + INTERVAL 24 HOURS"""

REDELIVERED_LINES_SQL = """
WITH copies AS (SELECT run_id, line_id, count(*) AS n FROM conn_lines GROUP BY run_id, line_id HAVING count(*) > 1)
SELECT run_id, count(*) AS lines, CAST(sum(n - 1) AS BIGINT) AS extra_rows FROM copies GROUP BY run_id"""

REPEATED_SOCKETS_SQL = f"""
WITH {PARSED_CTE}
SELECT run_id, hostname, ip_1, port_1, ip_2, port_2, process, count(DISTINCT line_id) AS copies
FROM parsed GROUP BY ALL HAVING count(DISTINCT line_id) > 1"""

HOST_NAME_MISMATCH_SQL = f"""
WITH {PARSED_CTE},
hosts AS (SELECT DISTINCT line_id, host FROM conn_lines WHERE host IS NOT NULL)
SELECT p.line_id, p.run_id, h.host, p.hostname
FROM parsed p JOIN hosts h USING (line_id)
WHERE split_part(lower(h.host), '.', 1) <> split_part(lower(p.hostname), '.', 1)"""

HOST_ADDRESSES_SQL = f"""
WITH {PARSED_CTE}
SELECT split_part(lower(hostname), '.', 1) AS host_name, ip_1 AS ip, count(DISTINCT line_id) AS lines
FROM parsed GROUP BY ALL"""

INGEST_AGENT_RECORDS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT record_id, run_id, hostname,
       CASE WHEN port_1 < port_2 THEN ip_2 ELSE ip_1 END AS ip_s,
       CASE WHEN port_1 < port_2 THEN ip_1 ELSE ip_2 END AS ip_d,
       CASE WHEN port_1 < port_2 THEN port_1 ELSE port_2 END AS port, process
FROM valid"""

QUARANTINE_AGENT_RECORDS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT record_id, run_id, state,
       CASE WHEN missing THEN 'missing_field' ELSE 'not_established' END AS reason
FROM checked WHERE missing OR state IS DISTINCT FROM 'ESTABLISHED'"""

DROP_EMPTY_ENDPOINTS_SQL = """
WITH one_record AS (SELECT DISTINCT record_id, run_id, ip_1, ip_2 FROM conn_records)
SELECT record_id, run_id, ip_1, ip_2 FROM one_record WHERE length(ip_1) > 0 AND length(ip_2) > 0"""

FLEET_GRAPH_FROM_AGENTS_SQL = f"""
WITH {VALID_RECORDS_CTE},
oriented AS (
  SELECT CASE WHEN port_1 < port_2 THEN ip_2 ELSE ip_1 END AS ip_s,
         CASE WHEN port_1 < port_2 THEN ip_1 ELSE ip_2 END AS ip_d,
         CASE WHEN port_1 < port_2 THEN port_1 ELSE port_2 END AS port, process
  FROM valid
),
links AS (SELECT DISTINCT ip_s, ip_d, port, process FROM oriented WHERE ip_s <> ip_d),
process_ports AS (
  SELECT ip_s, ip_d, process, string_agg(port, ',' ORDER BY port) AS ports, count(*) AS n
  FROM links GROUP BY ip_s, ip_d, process
)
SELECT ip_s, ip_d,
       string_agg(process || '(' || ports || ')', ',' ORDER BY process) || '-' || CAST(sum(n) AS BIGINT) AS label,
       CAST(sum(n) AS BIGINT) AS conn_count
FROM process_ports GROUP BY ip_s, ip_d"""

ORIENTATION_ACCURACY_SQL = f"""
WITH {VALID_RECORDS_CTE},
labelled AS (
  SELECT local_role, port_1 < port_2 AS lex,
         coalesce(CASE WHEN regexp_full_match(port_1, '[+-]?[0-9]+') AND regexp_full_match(port_2, '[+-]?[0-9]+')
                       THEN TRY_CAST(port_1 AS INTEGER) < TRY_CAST(port_2 AS INTEGER) END, false) AS nm
  FROM valid WHERE local_role IS NOT NULL
),
scored AS (
  SELECT 'lexical' AS rule, count(*) AS records,
         count(*) FILTER (WHERE (CASE WHEN lex THEN 'server' ELSE 'client' END) = local_role) AS correct FROM labelled
  UNION ALL
  SELECT 'numeric', count(*),
         count(*) FILTER (WHERE (CASE WHEN nm THEN 'server' ELSE 'client' END) = local_role) FROM labelled
)
SELECT rule, records, correct, CASE WHEN records > 0 THEN correct / records END AS accuracy FROM scored"""


AGENT_LINE_AGREEMENT_SQL = f"""
WITH {PARSED_CTE}, {VALID_RECORDS_CTE},
seen AS (
  SELECT run_id, split_part(lower(hostname), '.', 1) AS host, ip_1, port_1, ip_2, port_2, 1 AS line, 0 AS agent FROM parsed
  UNION ALL
  SELECT run_id, split_part(lower(hostname), '.', 1), ip_1, port_1, ip_2, port_2, 0, 1 FROM valid
),
sockets AS (SELECT run_id, host, max(line) AS line, max(agent) AS agent FROM seen GROUP BY run_id, host, ip_1, port_1, ip_2, port_2)
SELECT run_id, host, count(*) FILTER (WHERE line = 1 AND agent = 1) AS in_both,
       count(*) FILTER (WHERE agent = 0) AS lines_only, count(*) FILTER (WHERE line = 0) AS agent_only
FROM sockets GROUP BY run_id, host"""

CONNECTIONS_VIEW_SQL = f"WITH {ORIENTED_CTE} SELECT hostname, ip_s, ip_d, port, process FROM oriented"


def agent_line_agreement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and host, sockets that lines and agent records agree on, to judge the agent's roll-out."""
    return A.line_agreement(common.records(spark, tables_dir), common.agent_records(spark, tables_dir))


def connections_view_query(spark: SparkSession, tables_dir: str, name: str = "connections",
                           statement: str = "SELECT * FROM connections") -> DataFrame:
    """The user's own SQL statement over the oriented connections, registered as ``name``."""
    connections = orient_connections(common.records(spark, tables_dir), "lexical")
    connections_view(connections.select("hostname", "ip_s", "ip_d", "port", "process"), name)
    return spark.sql(statement)


def parse_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six fields of every line that matches the line pattern, one row per line_id."""
    return common.records(spark, tables_dir)


def malformed_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the pattern rejects: adds them to a new quarantine table and returns it."""
    return write_quarantine(common.lines(spark, tables_dir), new_work_dir(spark, "malformed-lines"))


def orient_connections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and server of every parsed socket by text comparison of ports."""
    return orient_connections(common.records(spark, tables_dir), "lexical")


def orient_connections_numeric_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and server of every parsed socket by numeric comparison of ports."""
    return orient_connections(common.records(spark, tables_dir), "numeric")


def drop_self_loops_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oriented sockets whose two addresses differ."""
    return drop_self_loops(orient_connections(common.records(spark, tables_dir), "lexical"))


def orientation_disagreements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sockets the text and numeric port rules orient differently."""
    return AN.orientation_disagreements(common.records(spark, tables_dir))


def audit_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record audit: line_id and the six fields as parsed."""
    return audit_record_fields(common.records(spark, tables_dir))


def late_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received more than a day after their run started."""
    return AN.late_lines(common.lines(spark, tables_dir), common.runs(spark, tables_dir))


def redelivered_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, lines delivered more than once and the extra copies."""
    return AN.redelivered_lines(common.lines(spark, tables_dir))


def repeated_sockets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sockets a host reported on several lines of one run."""
    return AN.repeated_sockets(common.records(spark, tables_dir))


def host_name_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose hostname is not the collector's agent name."""
    return AN.host_name_mismatch(common.lines(spark, tables_dir))


def host_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses each reporting host uses."""
    return AN.host_addresses(common.records(spark, tables_dir))


def process_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the processes holding sockets and on which side."""
    return AN.process_inventory(common.lines(spark, tables_dir))


def approx_top_processes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes on more than a tenth of all parsed lines."""
    return AN.heavy_processes(common.records(spark, tables_dir), k=10)


def ingest_agent_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid agent records as oriented connections: adds them to a new connections
    table, with the rejected ones in a quarantine beside it, and returns the table."""
    work = new_work_dir(spark, "agent-records")
    return A.write_agent_run(common.agent_records(spark, tables_dir), f"{work}/connections", f"{work}/quarantine")[0]


def quarantine_agent_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected agent records with the reason."""
    return A.quarantine_agent_records(common.agent_records(spark, tables_dir))


def drop_empty_endpoints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent records with an address on both sides (untrimmed, unvalidated)."""
    recs = A.one_row_per_record(common.agent_records(spark, tables_dir).select("record_id", "run_id", "ip_1", "ip_2"))
    return drop_empty_endpoints(recs, "ip_1", "ip_2")


def fleet_graph_from_agents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair labels from agent records instead of raw lines."""
    return A.fleet_graph_from_agents(common.agent_records(spark, tables_dir))


def orientation_accuracy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each port rule finds the server side agents report."""
    return A.orientation_accuracy(common.agent_records(spark, tables_dir))


def learned_server_side_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines oriented by server sides learned from agent records."""
    ensure_checkpoint_dir(spark)
    endpoints, ports = (t.checkpoint() for t in A.learn_service_sides(common.agent_records(spark, tables_dir)))
    return A.apply_learned_sides(common.records(spark, tables_dir), endpoints, ports)

