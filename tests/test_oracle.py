"""Each query with SQL stating its result gives the same rows as DuckDB on the same tables."""

import pytest

from conftest import as_bag, duck
from fleetmap.plans import fleet_queries as FQ
from fleetmap.plans import graph_queries as G
from fleetmap.plans import line_queries as L
from fleetmap.plans import run_queries as R
from fleetmap.plans import store_queries as S
from fleetmap.streaming import stream_queries as ST

CASES = [
    (FQ.combined_dependency_graph_query, FQ.COMBINED_DEPENDENCY_GRAPH_SQL),
    (FQ.unreported_addresses_query, FQ.UNREPORTED_ADDRESSES_SQL),
    (FQ.host_dependency_map_query, FQ.HOST_DEPENDENCY_MAP_SQL),
    (FQ.process_dependencies_query, FQ.PROCESS_DEPENDENCIES_SQL),
    (FQ.server_side_as_of_line_query, FQ.SERVER_SIDE_AS_OF_LINE_SQL),
    (FQ.unused_services_query, FQ.UNUSED_SERVICES_SQL),
    (S.migrate_stored_graph_query, S.MIGRATE_STORED_GRAPH_SQL),
    (ST.stream_vanished_dependencies_query, ST.STREAM_VANISHED_DEPENDENCIES_SQL),
    (R.sorted_vertices_query, R.SORTED_VERTICES_SQL),
    (R.rebuild_late_runs_query, R.REBUILD_LATE_RUNS_SQL),
    (FQ.line_server_labels_query, FQ.LINE_SERVER_LABELS_SQL),
    (FQ.dependency_validity_periods_query, FQ.DEPENDENCY_VALIDITY_PERIODS_SQL),
    (L.parse_records_query, L.PARSED_RECORDS_SQL),
    (L.malformed_lines_query, L.MALFORMED_LINES_SQL),
    (L.orient_connections_query, L.LEXICAL_ORIENTATION_SQL),
    (L.orient_connections_numeric_query, L.NUMERIC_ORIENTATION_SQL),
    (L.drop_self_loops_query, L.SELF_LOOPS_DROPPED_SQL),
    (L.orientation_disagreements_query, L.ORIENTATION_DISAGREEMENTS_SQL),
    (L.audit_records_query, L.AUDIT_RECORDS_SQL),
    (L.late_lines_query, L.LATE_LINES_SQL),
    (L.redelivered_lines_query, L.REDELIVERED_LINES_SQL),
    (L.repeated_sockets_query, L.REPEATED_SOCKETS_SQL),
    (L.host_name_mismatch_query, L.HOST_NAME_MISMATCH_SQL),
    (L.host_addresses_query, L.HOST_ADDRESSES_SQL),
    (L.ingest_agent_records_query, L.INGEST_AGENT_RECORDS_SQL),
    (L.quarantine_agent_records_query, L.QUARANTINE_AGENT_RECORDS_SQL),
    (L.drop_empty_endpoints_query, L.DROP_EMPTY_ENDPOINTS_SQL),
    (L.agent_line_agreement_query, L.AGENT_LINE_AGREEMENT_SQL),
    (L.connections_view_query, L.CONNECTIONS_VIEW_SQL),
    (L.fleet_graph_from_agents_query, L.FLEET_GRAPH_FROM_AGENTS_SQL),
    (L.orientation_accuracy_query, L.ORIENTATION_ACCURACY_SQL),
    (G.service_links_query, G.SERVICE_LINKS_SQL),
    (G.endpoint_pairs_query, G.ENDPOINT_PAIRS_SQL),
    (G.ports_by_process_query, G.PORTS_BY_PROCESS_SQL),
    (G.edge_conn_counts_query, G.EDGE_CONN_COUNTS_SQL),
    (G.edge_labels_query, G.EDGE_LABELS_SQL),
    (G.tag_roles_query, G.TAG_ROLES_SQL),
    (G.vertex_set_query, G.VERTEX_SET_SQL),
    (G.vertex_ids_query, G.VERTEX_IDS_SQL),
    (G.resolve_edges_query, G.RESOLVE_EDGES_SQL),
    (G.edge_ids_query, G.EDGE_IDS_SQL),
    (G.graph_counts_query, G.GRAPH_COUNTS_SQL),
    (G.graph_triplets_query, G.GRAPH_TRIPLETS_SQL),
    (G.dependency_graph_query, G.DEPENDENCY_GRAPH_SQL),
    (G.export_triplets_query, G.EXPORT_TRIPLETS_SQL),
    (G.export_sigma_query, G.EXPORT_SIGMA_SQL),
    (G.export_gexf_query, G.EXPORT_GEXF_SQL),
    (G.short_labels_query, G.SHORT_LABELS_SQL),
    (G.node_styles_query, G.NODE_STYLES_SQL),
    (G.audit_pairs_query, G.AUDIT_PAIRS_SQL),
    (G.audit_edges_query, G.AUDIT_EDGES_SQL),
    (G.build_graph_default_vertices_query, S.BUILD_GRAPH_DEFAULT_VERTICES_SQL),
    (G.top_servers_by_clients_query, G.TOP_SERVERS_BY_CLIENTS_SQL),
    (G.top_clients_by_servers_query, G.TOP_CLIENTS_BY_SERVERS_SQL),
    (G.port_usage_summary_query, G.PORT_USAGE_SUMMARY_SQL),
    (G.service_catalog_query, G.SERVICE_CATALOG_SQL),
    (G.mutual_dependencies_query, G.MUTUAL_DEPENDENCIES_SQL),
    (G.subnet_dependencies_query, G.SUBNET_DEPENDENCIES_SQL),
    (G.invalid_addresses_query, G.INVALID_ADDRESSES_SQL),
    (R.client_server_labels_query, R.CLIENT_SERVER_LABELS_SQL),
    (R.dependency_first_last_seen_query, R.DEPENDENCY_FIRST_LAST_SEEN_SQL),
    (R.new_dependencies_by_run_query, R.NEW_DEPENDENCIES_BY_RUN_SQL),
    (R.vanished_dependencies_query, R.VANISHED_DEPENDENCIES_SQL),
    (R.label_changes_by_run_query, R.LABEL_CHANGES_BY_RUN_SQL),
    (R.positional_id_churn_query, R.POSITIONAL_ID_CHURN_SQL),
    (R.reporting_host_gaps_query, R.REPORTING_HOST_GAPS_SQL),
    (R.edge_label_history_query, R.EDGE_LABEL_HISTORY_SQL),
    (S.expire_nodes_query, S.EXPIRE_NODES_SQL),
    (S.detach_edges_query, S.DETACH_EDGES_SQL),
    (S.expired_node_report_query, S.EXPIRED_NODE_REPORT_SQL),
    (S.dependencies_of_address_query, S.DEPENDENCIES_OF_ADDRESS_SQL),
    (S.dependents_of_address_query, S.DEPENDENTS_OF_ADDRESS_SQL),
    (S.store_integrity_check_query, S.STORE_INTEGRITY_CHECK_SQL),
    (R.run_dependency_graph_query, S.RUN_DEPENDENCY_GRAPH_SQL),
    (S.stamp_run_query, S.STAMP_RUN_SQL),
    (S.upsert_nodes_query, S.UPSERT_NODES_SQL),
    (S.upsert_nodes_positional_query, S.UPSERT_NODES_POSITIONAL_SQL),
    (S.upsert_edges_positional_query, S.UPSERT_EDGES_POSITIONAL_SQL),
    (G.numeric_dependency_graph_query, G.NUMERIC_DEPENDENCY_GRAPH_SQL),
    (S.upsert_edges_query, S.UPSERT_EDGES_SQL),
    (S.ensure_endpoints_query, S.ENSURE_ENDPOINTS_SQL),
    (S.refresh_dependency_store_query, S.REFRESH_DEPENDENCY_STORE_SQL),
    (S.refresh_dependency_store_edges_query, S.REFRESH_DEPENDENCY_STORE_EDGES_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_stated_sql(spark, small_tables, odd_tables, which, query, sql):
    tables = small_tables if which == "small" else odd_tables
    got = as_bag(query(spark, tables).collect())
    want = as_bag(duck(tables).execute(sql).fetchall())
    assert got == want
