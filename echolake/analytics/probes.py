"""Probe reports: schedule completeness and grouping by site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.layers import silver
from echolake.operators import timeline
from echolake.operators.components import connected_components
from echolake.operators.joins import lookup_join

# Longer gaps are treated as a paused measurement rather than as missed results.
MAX_GAP_SECONDS = 43_200


def count_missing_results(results: DataFrame) -> DataFrame:
    """Count missing scheduled pings per recurring measurement and probe.

    Takes bronze rows because silver has no ``step`` column.
    """
    keys = ("msm_id", "prb_id")
    event_ts = F.col("event_timestamp")
    ping_times = (
        silver.with_valid_event_time(results)
        .where(
            silver.is_ping()
            & F.expr("msm_id IS NOT NULL AND prb_id IS NOT NULL AND step > 0")
        )
        .groupBy(*keys, event_ts)
        .agg(F.max("step").alias("step"))
    )
    gap_seconds = event_ts - F.col("previous.event_timestamp")
    # Aggregating all pauses into one row limits each window partition to 43,202 rows.
    gaps = (
        timeline.with_previous(ping_times, keys, "event_timestamp")
        .groupBy(
            *keys,
            F.when(gap_seconds <= MAX_GAP_SECONDS, gap_seconds).alias("gap"),
            (gap_seconds > MAX_GAP_SECONDS).alias("is_pause"),
        )
        .agg(F.count("*").alias("times"), F.max("step").alias("step"))
        .withColumn("step_s", F.max("step").over(Window.partitionBy(*keys)))
    )
    occurrences = F.col("times")
    gap_steps = F.expr("(2 * gap + step_s) DIV (2L * step_s)")
    return (
        gaps.groupBy(*keys, "step_s")
        .agg(
            F.sum(occurrences).alias("received"),
            F.sum(occurrences * F.greatest(gap_steps - 1, F.lit(0))).alias("missed"),
            F.sum(F.when(F.col("is_pause"), occurrences).otherwise(0)).alias("pauses"),
            F.max("gap").alias("longest_gap_s"),
        )
        .withColumn("completeness", F.expr("received / (received + missed)"))
    )


def group_probes_by_site(results: DataFrame) -> DataFrame:
    """Assign each probe to a site: a connected component of probes sharing public addresses.

    To avoid a self-join, probes and addresses form a bipartite graph with an edge per observed pair.
    """

    def build_node_id(prefix: str, value: Column) -> Column:
        return F.concat(F.lit(prefix), value.cast("string"))

    address = F.nullif(F.col("src_public_ip"), F.lit(""))
    probe_addresses = results.where("prb_id IS NOT NULL").select(
        "prb_id", address.alias("address")
    )
    probe_node = build_node_id("p", F.col("prb_id"))
    edges = probe_addresses.distinct().select(
        probe_node.alias("a"),
        F.coalesce(build_node_id("a", F.col("address")), probe_node).alias("b"),
    )
    probe_id = F.when(
        F.col("node").startswith("p"), F.substr("node", F.lit(2)).cast("bigint")
    )
    members = connected_components(edges).select(probe_id.alias("prb_id"), "component")
    site_totals = members.groupBy("component").agg(
        F.min("prb_id").alias("site_id"),
        F.count("prb_id").alias("site_probes"),
        F.count_if(F.col("prb_id").isNull()).alias("site_addresses"),
    )
    return lookup_join(
        members.where("prb_id IS NOT NULL"), site_totals, ["component"]
    ).drop("component")
