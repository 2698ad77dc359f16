"""Structured agent records: validation, quarantine, orientation and role learning.

The newer agent ships sockets already split into fields, with the socket state
and, often, the role of the reporting side. Records are valid when all six
fields are present after trimming spaces and the socket is ESTABLISHED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.ingest import drop_self_loops
from fleetmap.operators.links import edge_labels, service_links
from fleetmap.sources.tables import append_new_rows

ESTABLISHED = "ESTABLISHED"


def one_row_per_record(records: DataFrame) -> DataFrame:
    """Redelivered records repeat record_id and are identical copies."""
    return records.dropDuplicates(["record_id"])


def _missing_field() -> F.Column:
    return F.exists(F.array(*[F.coalesce(F.trim(F.col(c)), F.lit("")) for c in C.RECORD_FIELDS]),
                    lambda v: v == F.lit(""))


def trimmed_fields() -> list[F.Column]:
    return [F.trim(F.col(c)).alias(c) for c in C.RECORD_FIELDS]


def valid_agent_records(records: DataFrame) -> DataFrame:
    """Valid records, one per record_id, with the six fields trimmed of spaces."""
    return _valid_rows(one_row_per_record(records))


def _valid_rows(records: DataFrame) -> DataFrame:
    valid = records.where(~_missing_field() & (F.col("state") == F.lit(ESTABLISHED)))
    return valid.select("record_id", "run_id", "observed_at", *trimmed_fields(), "state", "local_role")


def quarantine_agent_records(records: DataFrame) -> DataFrame:
    """Invalid records with the reason: 'missing_field' first, else 'not_established'."""
    checked = one_row_per_record(records).select(
        "record_id", "run_id", "state",
        F.when(_missing_field(), F.lit("missing_field"))
        .when(F.coalesce(F.col("state") != F.lit(ESTABLISHED), F.lit(True)), F.lit("not_established"))
        .alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def ingest_agent_records(records: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Valid records as oriented connections: record_id, run_id, hostname,
    ip_s, ip_d, port, process (side 1 is the reporting host)."""
    return _oriented(valid_agent_records(records), port_order)


def _oriented(valid: DataFrame, port_order: str) -> DataFrame:
    swap = C.swap_condition("port_1", "port_2", port_order)
    return valid.select("record_id", "run_id", "hostname", *C.oriented_columns(swap), "process")


def write_agent_run(records: DataFrame, connections_path: str, quarantine_path: str,
                    port_order: str = "lexical") -> tuple[DataFrame, DataFrame]:
    """Append one delivery of agent records to the connections table and the
    quarantine, both in folders by run_id, and return the two tables. A run may
    come in several deliveries, and a repeated one adds nothing."""
    return (append_new_rows(ingest_agent_records(records, port_order), connections_path, "record_id"),
            append_new_rows(quarantine_agent_records(records), quarantine_path, "record_id"))


def fleet_graph_from_agents(records: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Per-pair labels built from agent records instead of raw lines."""
    return edge_labels(agent_links(records, port_order))


def agent_links(records: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Distinct service links of the valid agent records."""
    # Copies of a record give the same link, so they needn't be dropped first.
    return service_links(drop_self_loops(_oriented(_valid_rows(records), port_order)))


def stated_server_sides(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Parsed lines with the server end that agent records of the same run state
    for the same socket, whichever end reported it: line_id, run_id, ip_s, ip_d, port
    and the number of these records. Lines without such a record, with records that
    contradict each other, or between equal addresses are left out."""
    end_1, end_2 = F.struct(F.col("ip_1").alias("ip"), F.col("port_1").alias("port")), F.struct(F.col("ip_2").alias("ip"), F.col("port_2").alias("port"))
    socket = [F.least(end_1, end_2).alias("low"), F.greatest(end_1, end_2).alias("high")]
    server = F.when(F.col("local_role") == "server", end_1).otherwise(end_2)
    stated = (valid_agent_records(records).where(F.col("local_role").isin("server", "client"))
              .select("run_id", *socket, server.alias("server")).groupBy("run_id", "low", "high")
              .agg(F.min("server").alias("server"), F.max("server").alias("other"), F.count(F.lit(1)).alias("records"))
              .where(F.col("server") == F.col("other")).drop("other"))
    known = lines.where(F.col("ip_1") != F.col("ip_2")).select("line_id", "run_id", *socket).join(stated, ["run_id", "low", "high"])
    client = F.when(F.col("server") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return known.select("line_id", "run_id", client["ip"].alias("ip_s"), F.col("server.ip").alias("ip_d"),
                        F.col("server.port").alias("port"), "records")


def labelled_records(records: DataFrame) -> DataFrame:
    """Valid records whose reporting side states its role."""
    return valid_agent_records(records).where(F.col("local_role").isNotNull())


def orientation_accuracy(records: DataFrame) -> DataFrame:
    """Per port rule: labelled records, correct predictions and accuracy.

    A rule predicts 'server' for the reporting side exactly when it swaps.
    """
    labelled = labelled_records(records)

    def score(rule: str) -> DataFrame:
        predicted = F.when(C.swap_condition("port_1", "port_2", rule), F.lit("server")).otherwise(F.lit("client"))
        return labelled.agg(F.count(F.lit(1)).alias("records"),
                            F.count_if(predicted == F.col("local_role")).alias("correct")) \
            .select(F.lit(rule).alias("rule"), "records", "correct")

    both = score("lexical").unionByName(score("numeric"))
    return both.select("rule", F.col("records").cast("bigint"), F.col("correct").cast("bigint"),
                       F.when(F.col("records") > 0, F.col("correct") / F.col("records")).alias("accuracy"))


# ------------------------------------------------------------ role learning

def learn_service_sides(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From labelled agent records, learn which (address, port) endpoints and
    which ports are the server side of their sockets.

    Returns (endpoints: ip, port, server_share, votes; ports: port,
    server_share, votes). A share is the fraction of observations in which
    that endpoint or port was on the server side.
    """
    labelled = labelled_records(records)
    is_server_1 = (F.col("local_role") == F.lit("server")).cast("int")
    sides = (labelled.select(F.col("ip_1").alias("ip"), F.col("port_1").alias("port"), is_server_1.alias("server"))
             .unionByName(labelled.select(F.col("ip_2").alias("ip"), F.col("port_2").alias("port"),
                                          (1 - is_server_1).alias("server"))))
    endpoints = sides.groupBy("ip", "port").agg(F.avg("server").alias("server_share"),
                                                F.count(F.lit(1)).alias("votes"))
    ports = sides.groupBy("port").agg(F.avg("server").alias("server_share"), F.count(F.lit(1)).alias("votes"))
    return endpoints, ports


def apply_learned_sides(records: DataFrame, endpoints: DataFrame, ports: DataFrame,
                        keep: tuple[str, ...] = ("line_id", "run_id")) -> DataFrame:
    """Orient parsed records with the learned sides.

    Decision order: the endpoint (address and port) whose learned server share
    is higher; else the port with the higher learned share; else the numeric
    port comparison. ``rule`` names the evidence used.
    """
    e1 = endpoints.select(F.col("ip").alias("ip_1"), F.col("port").alias("port_1"),
                          F.col("server_share").alias("e1"))
    e2 = endpoints.select(F.col("ip").alias("ip_2"), F.col("port").alias("port_2"),
                          F.col("server_share").alias("e2"))
    p1 = ports.select(F.col("port").alias("port_1"), F.col("server_share").alias("q1"))
    p2 = ports.select(F.col("port").alias("port_2"), F.col("server_share").alias("q2"))
    scored = (records.join(e1, ["ip_1", "port_1"], "left").join(e2, ["ip_2", "port_2"], "left")
              .join(p1, "port_1", "left").join(p2, "port_2", "left"))
    e1s, e2s = F.coalesce("e1", F.lit(0.5)), F.coalesce("e2", F.lit(0.5))
    q1s, q2s = F.coalesce("q1", F.lit(0.5)), F.coalesce("q2", F.lit(0.5))
    by_endpoint = e1s != e2s
    by_port = q1s != q2s
    swap = (F.when(by_endpoint, e1s > e2s).when(by_port, q1s > q2s)
            .otherwise(C.swap_condition("port_1", "port_2", "numeric")))
    rule = F.when(by_endpoint, F.lit("endpoint")).when(by_port, F.lit("port")).otherwise(F.lit("numeric"))
    return scored.select(*keep, "hostname", *C.oriented_columns(swap), "process", rule.alias("rule"))


def line_agreement(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per run and host, how many distinct sockets both the raw lines and the
    agent records hold (in_both), and how many only one of them does. ``lines`` are
    parsed records; hosts compare in lower case up to the first dot."""
    socket = ["ip_1", "port_1", "ip_2", "port_2"]
    host = F.substring_index(F.lower("hostname"), ".", 1).alias("host")
    seen = (lines.select("run_id", host, *socket, F.lit(1).alias("source"))
            .unionByName(_valid_rows(records).select("run_id", host, *socket, F.lit(2).alias("source")))
            .groupBy("run_id", "host", *socket).agg(F.bit_or("source").alias("sources")))
    return seen.groupBy("run_id", "host").agg(F.count_if(F.col("sources") == 3).alias("in_both"),
                                              F.count_if(F.col("sources") == 1).alias("lines_only"),
                                              F.count_if(F.col("sources") == 2).alias("agent_only"))
