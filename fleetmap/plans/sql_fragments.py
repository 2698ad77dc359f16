"""Building blocks of the DuckDB SQL that states what the queries return; the
tests compare each query with its statement. Tables are views under their own
names. Each block is a CTE list that later blocks extend."""

# The line pattern with the whitespace class spelled out (space, tab, LF,
# vertical tab, form feed, CR), since DuckDB's \S keeps vertical tab.
FIELD = r"([^ \t\n\x0B\f\r]+)"
LINE_REGEX = ",".join([FIELD] * 6)

PARSED_CTE = f"""
one_line AS (SELECT DISTINCT line_id, run_id, value FROM conn_lines),
parsed AS (
  SELECT line_id, run_id,
         regexp_extract(value, '{LINE_REGEX}', 1) AS hostname,
         regexp_extract(value, '{LINE_REGEX}', 2) AS ip_1,
         regexp_extract(value, '{LINE_REGEX}', 3) AS port_1,
         regexp_extract(value, '{LINE_REGEX}', 4) AS ip_2,
         regexp_extract(value, '{LINE_REGEX}', 5) AS port_2,
         regexp_extract(value, '{LINE_REGEX}', 6) AS process
  FROM one_line
  WHERE value IS NOT NULL AND regexp_matches(value, '{LINE_REGEX}')
)"""

VALID_RECORDS_CTE = """
one_record AS (SELECT DISTINCT * FROM conn_records),
checked AS (
  SELECT *, (coalesce(trim(hostname), '') = '' OR coalesce(trim(ip_1), '') = '' OR coalesce(trim(port_1), '') = ''
             OR coalesce(trim(ip_2), '') = '' OR coalesce(trim(port_2), '') = ''
             OR coalesce(trim(process), '') = '') AS missing
  FROM one_record
),
valid AS (
  SELECT record_id, run_id, trim(hostname) AS hostname, trim(ip_1) AS ip_1, trim(port_1) AS port_1,
         trim(ip_2) AS ip_2, trim(port_2) AS port_2, trim(process) AS process, local_role
  FROM checked WHERE NOT missing AND state = 'ESTABLISHED'
)"""

ORIENTED_CTE = PARSED_CTE + """,
oriented AS (
  SELECT line_id, run_id, hostname,
         CASE WHEN port_1 < port_2 THEN ip_2 ELSE ip_1 END AS ip_s,
         CASE WHEN port_1 < port_2 THEN ip_1 ELSE ip_2 END AS ip_d,
         CASE WHEN port_1 < port_2 THEN port_1 ELSE port_2 END AS port,
         process
  FROM parsed
)"""

LINKS_CTE = ORIENTED_CTE + """,
links AS (SELECT DISTINCT ip_s, ip_d, port, process FROM oriented WHERE ip_s <> ip_d)"""

LABELS_CTE = LINKS_CTE + """,
process_ports AS (
  SELECT ip_s, ip_d, process, string_agg(port, ',' ORDER BY port) AS ports, count(*) AS n
  FROM links GROUP BY ip_s, ip_d, process
),
labels AS (
  SELECT ip_s, ip_d,
         string_agg(process || '(' || ports || ')', ',' ORDER BY process) || '-' || CAST(sum(n) AS BIGINT) AS label,
         CAST(sum(n) AS BIGINT) AS conn_count
  FROM process_ports GROUP BY ip_s, ip_d
)"""

VERTICES_CTE = LABELS_CTE + """,
pairs AS (SELECT DISTINCT ip_s, ip_d FROM links),
tagged AS (
  SELECT ip_s, ip_d, 0 AS slot, ip_s || '_s' AS key FROM pairs
  UNION ALL
  SELECT ip_s, ip_d, 1 AS slot, ip_d || '_d' AS key FROM pairs
),
firsts AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY ip_s, ip_d, slot) = 1
),
vertices AS (
  SELECT CAST(row_number() OVER (ORDER BY ip_s, ip_d, slot) - 1 AS BIGINT) AS id, key,
         left(key, length(key) - 2) AS ip,
         CASE WHEN suffix(key, '_d') THEN 'TARGET' ELSE 'SOURCE' END AS category
  FROM firsts
),
edges AS (
  SELECT s.id AS src, s.key AS src_key, d.id AS dst, d.key AS dst_key, l.label, l.conn_count
  FROM labels l
  JOIN vertices s ON s.key = l.ip_s || '_s'
  JOIN vertices d ON d.key = l.ip_d || '_d'
)"""

RUN_LABELS_CTE = ORIENTED_CTE + """,
run_links AS (SELECT DISTINCT run_id, ip_s, ip_d, port, process FROM oriented WHERE ip_s <> ip_d),
run_process_ports AS (
  SELECT run_id, ip_s, ip_d, process, string_agg(port, ',' ORDER BY port) AS ports, count(*) AS n
  FROM run_links GROUP BY run_id, ip_s, ip_d, process
),
run_labels AS (
  SELECT run_id, ip_s, ip_d,
         string_agg(process || '(' || ports || ')', ',' ORDER BY process) || '-' || CAST(sum(n) AS BIGINT) AS label,
         CAST(sum(n) AS BIGINT) AS conn_count
  FROM run_process_ports GROUP BY run_id, ip_s, ip_d
),
complete_runs AS (
  SELECT run_id, run_ms, started_at,
         row_number() OVER (ORDER BY started_at, run_id) AS seq
  FROM collect_runs WHERE status = 'complete'
)"""

# The same chain over the lines of the first complete run only.
FIRST_RUN_CTE = """
first_run AS (
  SELECT run_id, run_ms FROM collect_runs WHERE status = 'complete' ORDER BY started_at, run_id LIMIT 1
)"""

FIRST_RUN_VERTICES_CTE = FIRST_RUN_CTE + "," + VERTICES_CTE.replace(
    "SELECT DISTINCT line_id, run_id, value FROM conn_lines",
    "SELECT DISTINCT line_id, run_id, value FROM conn_lines WHERE run_id = (SELECT run_id FROM first_run)")

FIRST_RUN_STORE_INPUTS_CTE = FIRST_RUN_VERTICES_CTE + """,
new_nodes AS (
  SELECT v.key AS id, v.ip, v.category, strftime(epoch_ms(f.run_ms), '%d-%m-%Y') AS lastupdatetime,
         f.run_ms AS timestamp
  FROM vertices v, first_run f
),
new_edges AS (SELECT src_key AS src, dst_key AS dst, label AS type FROM edges),
upserted_nodes AS (
  SELECT * FROM store_nodes WHERE id NOT IN (SELECT id FROM new_nodes)
  UNION ALL SELECT * FROM new_nodes
),
upserted_edges AS (
  SELECT * FROM store_edges s WHERE NOT EXISTS (SELECT 1 FROM new_edges n WHERE n.src = s.src AND n.dst = s.dst)
  UNION ALL SELECT * FROM new_edges
),
kept_nodes AS (
  SELECT u.* FROM upserted_nodes u, first_run f
  WHERE u.timestamp IS NULL OR u.timestamp > f.run_ms - 30 * CAST(86400000 AS BIGINT)
)"""

# The numeric port rule: both ports are integer text and the first is the
# smaller number; anything else (including out-of-range text) never swaps.
NUMERIC_SWAP = ("coalesce(regexp_full_match(port_1, '[+-]?[0-9]+') AND regexp_full_match(port_2, '[+-]?[0-9]+')"
                " AND TRY_CAST(port_1 AS INTEGER) < TRY_CAST(port_2 AS INTEGER), false)")

# The whole graph under the numeric port rule: the same blocks with the swap
# condition replaced.
NUMERIC_VERTICES_CTE = VERTICES_CTE.replace("port_1 < port_2", NUMERIC_SWAP)
