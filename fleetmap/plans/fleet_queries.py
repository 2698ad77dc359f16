"""Named queries that bring sources together: lines and agent records, addresses
and machines, both ends of a socket. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmap.functions import columns as C
from fleetmap.operators import fleet as FL
from fleetmap.operators.agents import agent_links, stated_server_sides, valid_agent_records
from fleetmap.operators.as_of import server_side_as_of_line
from fleetmap.operators.firewall import checked_sockets, firewall_rules
from fleetmap.operators.history import client_server_labels, dependency_validity_periods
from fleetmap.operators.ingest import parse_lines
from fleetmap.plans import common
from fleetmap.plans.sql_fragments import LINKS_CTE, NUMERIC_SWAP, PARSED_CTE, RUN_LABELS_CTE, VALID_RECORDS_CTE
from fleetmap.session import new_work_dir

COMBINED_DEPENDENCY_GRAPH_SQL = f"""
WITH {LINKS_CTE}, {VALID_RECORDS_CTE},
agent_links AS (
  SELECT DISTINCT CASE WHEN port_1 < port_2 THEN ip_2 ELSE ip_1 END AS ip_s, CASE WHEN port_1 < port_2 THEN ip_1 ELSE ip_2 END AS ip_d,
         least(port_1, port_2) AS port, process
  FROM valid WHERE ip_1 <> ip_2
),
every_link AS (SELECT * FROM links UNION SELECT * FROM agent_links),
process_ports AS (
  SELECT ip_s, ip_d, process, string_agg(port, ',' ORDER BY port) AS ports, count(*) AS n FROM every_link GROUP BY ip_s, ip_d, process
)
SELECT ip_s, ip_d, string_agg(process || '(' || ports || ')', ',' ORDER BY process) || '-' || CAST(sum(n) AS BIGINT) AS label,
       CAST(sum(n) AS BIGINT) AS conn_count,
       (SELECT count(*) FROM links l WHERE l.ip_s = p.ip_s AND l.ip_d = p.ip_d) AS line_links,
       (SELECT count(*) FROM agent_links a WHERE a.ip_s = p.ip_s AND a.ip_d = p.ip_d) AS agent_links
FROM process_ports p GROUP BY ip_s, ip_d"""

_PLAIN_LINKS_CTE = LINKS_CTE + """,
plain_links AS (
  SELECT DISTINCT regexp_replace(ip_s, '^::ffff:', '', 'i') AS ip_s, regexp_replace(ip_d, '^::ffff:', '', 'i') AS ip_d, port, process
  FROM links
)"""

UNREPORTED_ADDRESSES_SQL = f"""
WITH {_PLAIN_LINKS_CTE}, {VALID_RECORDS_CTE},
reporters AS (
  SELECT regexp_replace(ip_1, '^::ffff:', '', 'i') AS ip FROM (SELECT ip_1 FROM parsed UNION SELECT ip_1 FROM valid)
)
SELECT address, count(DISTINCT client) AS clients, count(DISTINCT server) AS servers
FROM (SELECT ip_d AS address, ip_s AS client, NULL AS server FROM plain_links
      UNION ALL SELECT ip_s, NULL, ip_d FROM plain_links)
WHERE address NOT IN (SELECT ip FROM reporters) GROUP BY address"""

HOST_DEPENDENCY_MAP_SQL = f"""
WITH {_PLAIN_LINKS_CTE},
names AS (
  SELECT regexp_replace(ip_1, '^::ffff:', '', 'i') AS ip, split_part(lower(hostname), '.', 1) AS name
  FROM parsed GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, name) = 1
),
named AS (
  SELECT coalesce(s.name, ip_s) AS client, coalesce(d.name, ip_d) AS server, l.*
  FROM plain_links l LEFT JOIN names s ON s.ip = ip_s LEFT JOIN names d ON d.ip = ip_d
  WHERE NOT (ip_s LIKE '127.%' OR ip_d LIKE '127.%' OR ip_s = '::1' OR ip_d = '::1')
)
SELECT client, server, count(DISTINCT (ip_s, ip_d)) AS address_pairs, count(DISTINCT (port, process)) AS services
FROM named WHERE client <> server GROUP BY client, server"""

PROCESS_DEPENDENCIES_SQL = f"""
WITH {PARSED_CTE},
sided AS (SELECT *, {NUMERIC_SWAP} AS swap FROM parsed WHERE ip_1 <> ip_2),
ends AS (
  SELECT DISTINCT run_id, swap, process, CASE WHEN swap THEN ip_2 ELSE ip_1 END AS ip_s, CASE WHEN swap THEN ip_1 ELSE ip_2 END AS ip_d,
         CASE WHEN swap THEN port_1 ELSE port_2 END AS port, CASE WHEN swap THEN port_2 ELSE port_1 END AS client_port
  FROM sided
)
SELECT ip_s, ip_d, port, c.process AS client_process, s.process AS server_process, count(*) AS sockets
FROM (SELECT * FROM ends WHERE NOT swap) c FULL JOIN (SELECT * FROM ends WHERE swap) s USING (run_id, ip_s, client_port, ip_d, port)
GROUP BY ALL"""

LINE_SERVER_LABELS_SQL = f"""
WITH {PARSED_CTE}, {VALID_RECORDS_CTE},
stated AS (
  SELECT *, CASE local_role WHEN 'server' THEN ip_1 ELSE ip_2 END AS ip_d, CASE local_role WHEN 'server' THEN port_1 ELSE port_2 END AS port
  FROM valid WHERE local_role IN ('server', 'client')
)
SELECT l.line_id, l.run_id, CASE WHEN min(r.ip_d) = l.ip_1 THEN l.ip_2 ELSE l.ip_1 END AS ip_s, min(r.ip_d) AS ip_d, min(r.port) AS port,
       count(DISTINCT r.record_id) AS records
FROM parsed l JOIN stated r ON r.run_id = l.run_id
 AND least(l.ip_1, l.ip_2) = least(r.ip_1, r.ip_2) AND greatest(l.ip_1, l.ip_2) = greatest(r.ip_1, r.ip_2)
 AND ((l.ip_1, l.port_1, l.ip_2, l.port_2) = (r.ip_1, r.port_1, r.ip_2, r.port_2)
      OR (l.ip_1, l.port_1, l.ip_2, l.port_2) = (r.ip_2, r.port_2, r.ip_1, r.port_1))
WHERE l.ip_1 <> l.ip_2 GROUP BY l.line_id, l.run_id, l.ip_1, l.ip_2 HAVING count(DISTINCT (r.ip_d, r.port)) = 1"""

DEPENDENCY_VALIDITY_PERIODS_SQL = f"""
WITH {RUN_LABELS_CTE},
seqd AS (SELECT l.ip_s, l.ip_d, l.label, c.seq FROM run_labels l JOIN complete_runs c USING (run_id)),
firsts AS (
  SELECT * FROM seqd s WHERE NOT EXISTS (
    SELECT 1 FROM seqd p WHERE p.ip_s = s.ip_s AND p.ip_d = s.ip_d AND p.label = s.label AND p.seq = s.seq - 1)
),
lasts AS (
  SELECT * FROM seqd s WHERE NOT EXISTS (
    SELECT 1 FROM seqd n WHERE n.ip_s = s.ip_s AND n.ip_d = s.ip_d AND n.label = s.label AND n.seq = s.seq + 1)
),
periods AS (
  SELECT f.ip_s, f.ip_d, f.label, f.seq AS first, min(l.seq) AS last
  FROM firsts f JOIN lasts l ON l.ip_s = f.ip_s AND l.ip_d = f.ip_d AND l.label = f.label AND l.seq >= f.seq GROUP BY ALL
)
SELECT ip_s, ip_d, label, a.run_id AS first_run_id, b.run_id AS last_run_id, a.started_at AS valid_from, n.started_at AS valid_to
FROM periods JOIN complete_runs a ON a.seq = first JOIN complete_runs b ON b.seq = last LEFT JOIN complete_runs n ON n.seq = last + 1"""


# Equals of record_id are copies, so the greatest of each line's statements is a single one.
SERVER_SIDE_AS_OF_LINE_SQL = f"""
WITH {PARSED_CTE}, {VALID_RECORDS_CTE},
stated AS (
  SELECT v.record_id, c.observed_at, v.ip_1 AS ip, v.port_1 AS port, v.local_role = 'server' AS serves
  FROM valid v JOIN one_record c USING (record_id) WHERE v.local_role IN ('server', 'client') AND v.ip_1 <> v.ip_2
  UNION ALL
  SELECT v.record_id, c.observed_at, v.ip_2, v.port_2, v.local_role = 'client'
  FROM valid v JOIN one_record c USING (record_id) WHERE v.local_role IN ('server', 'client') AND v.ip_1 <> v.ip_2
),
timed AS (SELECT DISTINCT p.*, l.received_at FROM parsed p JOIN conn_lines l USING (line_id) WHERE ip_1 <> ip_2),
ends AS (
  SELECT line_id, received_at, ip_1 AS ip, port_1 AS port, ip_2 AS other_ip, port_2 AS other_port FROM timed
  UNION ALL SELECT line_id, received_at, ip_2, port_2, ip_1, port_1 FROM timed
)
SELECT e.line_id, CASE WHEN serves THEN other_ip ELSE ip END AS ip_s, CASE WHEN serves THEN ip ELSE other_ip END AS ip_d,
       CASE WHEN serves THEN port ELSE other_port END AS port, record_id, observed_at
FROM ends e JOIN stated s USING (ip, port) WHERE observed_at <= received_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY observed_at DESC, record_id DESC) = 1"""


UNUSED_SERVICES_SQL = f"""
WITH {PARSED_CTE}, {VALID_RECORDS_CTE},
sockets AS (
  SELECT regexp_replace(ip_1, '^::ffff:', '', 'i') AS ip_1, port_1, regexp_replace(ip_2, '^::ffff:', '', 'i') AS ip_2, port_2
  FROM (SELECT ip_1, port_1, ip_2, port_2 FROM parsed UNION SELECT ip_1, port_1, ip_2, port_2 FROM valid)
),
listening AS (
  SELECT regexp_replace(trim(ip_1), '^::ffff:', '', 'i') AS address, trim(port_1) AS port, nullif(trim(process), '') AS process, observed_at
  FROM conn_records WHERE state = 'LISTEN'
)
SELECT address, port, coalesce(list(DISTINCT process ORDER BY process) FILTER (WHERE process IS NOT NULL), []) AS processes, max(observed_at) AS last_seen
FROM listening l
WHERE address NOT IN ('', '0.0.0.0', '::', '*', '::1') AND address NOT LIKE '127.%' AND port <> ''
  AND NOT EXISTS (SELECT 1 FROM sockets s WHERE s.ip_1 <> s.ip_2 AND ((s.ip_1 = l.address AND s.port_1 = l.port) OR (s.ip_2 = l.address AND s.port_2 = l.port)))
GROUP BY address, port"""


def unused_services_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that listen although no other machine uses them: candidates for switching off."""
    agents = common.agent_records(spark, tables_dir)
    ends = ["ip_1", "port_1", "ip_2", "port_2"]
    sockets = parse_lines(common.lines(spark, tables_dir)).select(ends).unionByName(valid_agent_records(agents).select(ends))
    return FL.unused_services(agents, sockets)


def firewall_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow rules for a firewall; lines that give no rule are written apart, with the reason."""
    sockets = checked_sockets(parse_lines(common.lines(spark, tables_dir), keep=("line_id", "run_id")))
    left_out = sockets.where("reason is not null").select("line_id", "run_id", *C.RECORD_FIELDS, "reason").dropDuplicates(["line_id"])
    left_out.write.parquet(new_work_dir(spark, "lines-without-rule"))
    return firewall_rules(sockets)


def server_side_as_of_line_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines oriented by what agents had last said about one of their ends, which helps hosts without the agent too."""
    lines = parse_lines(common.lines(spark, tables_dir), keep=("line_id", "received_at"))
    return server_side_as_of_line(lines, common.agent_records(spark, tables_dir))


def combined_dependency_graph_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map of a fleet that reports partly by lines and partly by the newer agent."""
    return FL.combined_labels(common.links(spark, tables_dir), agent_links(common.agent_records(spark, tables_dir)))


def unreported_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that others talk to but that never report: where a collector is missing."""
    lines = parse_lines(common.lines(spark, tables_dir)).select("ip_1")
    reporters = lines.unionByName(valid_agent_records(common.agent_records(spark, tables_dir)).select("ip_1"))
    return FL.unreported_addresses(common.links(spark, tables_dir), reporters)


def host_dependency_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which machine depends on which, by host name instead of address."""
    return FL.host_dependency_map(common.links(spark, tables_dir), common.records(spark, tables_dir))


def process_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which client process talks to which server process."""
    return FL.process_dependencies(parse_lines(common.lines(spark, tables_dir), keep=("run_id",)))


def line_server_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with the server side that agents state, to score rules that guess it."""
    return stated_server_sides(common.records(spark, tables_dir), common.agent_records(spark, tables_dir))


def dependency_validity_periods_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map's whole history as validity periods of labelled dependencies."""
    return dependency_validity_periods(client_server_labels(common.lines(spark, tables_dir)), common.runs(spark, tables_dir))
