"""Outage detection, failure attribution and clustering of related outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators import timeline
from echolake.operators.components import connected_components
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.schemas import PATH_KEY

EPISODE_MIN_TIMESTAMPS = 2
INCIDENT_MIN_PROBES = 3


def path_hours(pings: DataFrame) -> DataFrame:
    """Aggregate pings to one row per path and hour, with ``is_down`` set if all of them failed."""
    grouped = silver.with_valid_event_time(silver.filter_complete_paths(pings)).groupBy(
        "hour", *PATH_KEY
    )
    return grouped.agg((F.min("is_failed") == 1).alias("is_down"))


def detect_episodes(pings: DataFrame) -> DataFrame:
    """Find runs of consecutive failures per path. Only a reply ends a run, not a gap in the data."""
    path_states = (
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .where(F.col("rcvd") >= 0)
        .groupBy(*PATH_KEY, "event_timestamp")
        .agg((F.max("rcvd") == 0).alias("is_down"))
    )
    return (
        timeline.find_state_runs(path_states, PATH_KEY, "event_timestamp", "is_down")
        .where(F.col("is_down") & (F.col("moments") >= EPISODE_MIN_TIMESTAMPS))
        .select(
            *PATH_KEY,
            "started_at",
            F.col("ended_at").alias("last_failed_at"),
            F.col("moments").alias("down_moments"),
            F.col("next_at").alias("recovered_at"),
            (F.col("next_at") - F.col("started_at")).alias("duration_s"),
        )
    )


def detect_incidents(pings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a destination is down for most of its probes."""
    hourly_status = path_hours(pings)
    # Gaps and islands: hour minus row number is constant across consecutive outage hours.
    incident_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("dst_addr").orderBy("hour")
    )
    outage_hours = (
        hourly_status.groupBy("dst_addr", "hour")
        .agg(F.count("*").alias("cells"), F.count_if("is_down").alias("down"))
        .where(
            (F.col("cells") >= INCIDENT_MIN_PROBES)
            & (2 * F.col("down") > F.col("cells"))
        )
        .withColumn("incident", incident_id)
    )
    return (
        lookup_join(hourly_status, outage_hours, ["dst_addr", "hour"])
        .groupBy("dst_addr", "incident", "prb_id")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.max("down").alias("peak"),
            F.max("is_down").alias("is_affected"),
        )
        .groupBy("dst_addr", "incident")
        .agg(
            epoch.hour_start(F.min("first_hour")).alias("start_hour"),
            (F.max("last_hour") - F.min("first_hour") + 1).cast("int").alias("hours"),
            F.max("peak").alias("peak_down_probes"),
            F.count_if("is_affected").alias("affected_probes"),
            F.count("*").alias("watching_probes"),
        )
        .drop("incident")
    )


def attribute_failures(pings: DataFrame) -> DataFrame:
    """Attribute each failed path-hour to its probe, its destination or the path itself.

    An endpoint is suspect if most of its other paths are also down in that hour.
    """
    hourly_status = path_hours(pings)

    def count_other_paths(endpoint_col: str, alias: str) -> DataFrame:
        counts = hourly_status.groupBy("hour", endpoint_col).agg(
            (F.count("*") - 1).alias(alias),
            (F.count_if("is_down") - 1).alias(f"{alias}_down"),
        )
        return counts.where(F.col(f"{alias}_down") >= 0)

    probe_suspect = F.expr("2 * other_destinations_down > other_destinations")
    destination_suspect = F.expr("2 * other_probes_down > other_probes")
    attribution = (
        F.when(probe_suspect & destination_suspect, "both")
        .when(probe_suspect, "probe")
        .when(destination_suspect, "destination")
        .when(F.least("other_destinations", "other_probes") == 0, "unknown")
        .otherwise("path")
    )
    failures = hourly_status.where("is_down").drop("is_down")
    failures = lookup_join(
        failures, count_other_paths("prb_id", "other_destinations"), ["hour", "prb_id"]
    )
    failures = lookup_join(
        failures, count_other_paths("dst_addr", "other_probes"), ["hour", "dst_addr"]
    )
    return failures.select(
        epoch.hour_start(F.col("hour")).alias("hour_start"),
        "*",
        attribution.alias("blame"),
    ).drop("hour")


def cluster_outages(pings: DataFrame) -> DataFrame:
    """Group failed path-hours into connected components, each identified by its first path-hour.

    Two path-hours are linked if they share an hour and an endpoint, or a path in adjacent hours.
    To avoid a self-join, each is an edge between a probe-hour node and a destination-hour node.
    """
    hour = F.col("hour")

    def build_node_id(endpoint_col: str, node_hour: Column) -> Column:
        return F.concat_ws(" ", F.lit(endpoint_col[0]), node_hour, endpoint_col)

    failures = materialize(path_hours(pings).where("is_down").drop("is_down"))
    is_consecutive = (
        F.lag(hour).over(Window.partitionBy(*PATH_KEY).orderBy(hour)) == hour - 1
    )
    neighbours = F.array(
        build_node_id("dst_addr", hour),
        F.when(is_consecutive, build_node_id("prb_id", hour - 1)),
    )
    edges = failures.withColumn("neighbours", F.array_compact(neighbours)).select(
        build_node_id("prb_id", hour).alias("a"), F.explode("neighbours").alias("b")
    )
    failures_with_node = failures.withColumn("node", build_node_id("prb_id", hour))
    return (
        lookup_join(failures_with_node, connected_components(edges), ["node"])
        .groupBy("component")
        .agg(
            F.min(F.struct("hour", *PATH_KEY)).alias("first"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("cells"),
            F.count_distinct("prb_id").alias("probes"),
            F.count_distinct("dst_addr").alias("destinations"),
        )
        .select(
            epoch.hour_start(F.col("first.hour")).alias("first_hour"),
            F.col("first.prb_id").alias("first_prb_id"),
            F.col("first.dst_addr").alias("first_dst_addr"),
            epoch.hour_start(F.col("last_hour")).alias("last_hour"),
            "cells",
            "probes",
            "destinations",
        )
    )
