"""Named queries about the shape of the fleet: circles, restart order, weak points, cores
and groups. Each takes (spark, tables_dir).

Ports are compared as numbers here. The text rule turns many links around, which would
make circles that don't exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.operators import groups as GR
from fleetmap.operators import structure as ST
from fleetmap.operators.graph import address_edges
from fleetmap.plans import common


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_edges(common.links(spark, tables_dir, "numeric"))


def circular_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that depend on each other in a circle, which no order of restarts suits."""
    return ST.circular_dependencies(_edges(spark, tables_dir))


def restart_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The step in which each address can start after an outage."""
    return ST.restart_order(_edges(spark, tables_dir))


def core_services_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each address sits in the tightly connected core of the fleet."""
    return ST.core_numbers(_edges(spark, tables_dir))


def single_points_of_failure_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose loss would split the fleet, with what they would cut off."""
    return ST.cut_points(_edges(spark, tables_dir))


def similar_servers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers with nearly the same clients, such as the members of a cluster."""
    return GR.similar_servers(_edges(spark, tables_dir))


def move_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses to move to a new site together. Two addresses are tied by as
    many services as run between them."""
    links = common.links(spark, tables_dir, "numeric")
    return GR.move_groups(links.groupBy(F.col("ip_s").alias("a"), F.col("ip_d").alias("b")).agg(F.count(F.lit(1)).alias("weight")))
