"""Physical plans: no Python in the hot path, pruned scans, no single-task exchange."""

from fleetmap.plans import common
from fleetmap.plans import graph_queries as G
from fleetmap.plans import line_queries as L


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_links_plan_is_jvm_only_and_pruned(spark, small_tables):
    plan = plan_text(common.links(spark, small_tables))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "SinglePartition" not in plan


def test_labels_plan_has_partial_aggregation(spark, small_tables):
    plan = plan_text(common.labels(spark, small_tables))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 4
    assert "SinglePartition" not in plan


def test_graph_edges_avoid_single_partition(spark, small_tables):
    """The only single-task exchange gathers the per-range row counts of the
    dense numbering: one row per range, whatever the data size."""
    edges = G.resolve_edges_query(spark, small_tables)
    plan = plan_text(edges)
    assert "PythonUDF" not in plan
    at = plan.find("Exchange SinglePartition")
    while at >= 0:
        assert "HashAggregate(keys=[_range" in plan[at:at + 400]
        at = plan.find("Exchange SinglePartition", at + 1)


def test_run_filter_reaches_the_scan(spark, small_tables):
    df = common.run_lines(spark, small_tables, 20240102014146)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,20240102014146)]" in plan_text(df)


def test_building_a_line_query_starts_no_job(spark, small_tables):
    sc = spark.sparkContext
    sc.setJobGroup("building", "building a query")
    try:
        L.parse_records_query(spark, small_tables)
        L.drop_self_loops_query(spark, small_tables)
        L.host_addresses_query(spark, small_tables)
        assert not sc.statusTracker().getJobIdsForGroup("building")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
