"""One-off batch queries for each layer, reading a data directory and using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echolake.layers import (
    bronze,
    details,
    feed,
    gold,
    probe_history,
    silver,
    validation,
)
from echolake.sources.datasets import FRAMES, MEASUREMENTS, MESSAGES
from echolake.sources.warehouse import Warehouse


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the message key and payload for each valid frame without publishing."""
    return feed.messages(feed.validate_frames(FRAMES.read(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid frames with their rejection reasons."""
    rejected_frames = feed.get_rejected_frames(
        feed.validate_frames(FRAMES.read(spark, data_dir))
    )
    return Warehouse.scratch(spark).store(feed.QUARANTINE, rejected_frames)


def bronze_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored message log into bronze rows in batch mode."""
    return bronze.to_bronze(MESSAGES.read(spark, data_dir))


def silver_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the stored bronze pings into silver rows in batch mode."""
    return silver.to_silver(MEASUREMENTS.read(spark, data_dir))


def silver_ping_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pings and return the quarantined rows with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    validation.validate_pings(MEASUREMENTS.read(spark, data_dir), warehouse)
    quarantined = warehouse.table(validation.QUARANTINE).read()
    return quarantined.select(
        "msm_id", "prb_id", "dst_addr", "event_timestamp", "reasons"
    )


def silver_traceroute_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten traceroutes from the message log into a table of hops."""
    hops = details.traceroute_hops(MESSAGES.read(spark, data_dir))
    return Warehouse.scratch(spark).store(details.HOPS, hops)


def ping_packet_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ping's replies, duplicates and timeouts, and compute its jitter."""
    return details.packet_statistics(MESSAGES.read(spark, data_dir))


def gold_dim_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the probe dimension."""
    probes = gold.dim_probe(silver_ping(spark, data_dir))
    return Warehouse.scratch(spark).store(gold.DIM_PROBE, probes)


def gold_dim_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the destination dimension."""
    destinations = gold.dim_destination(silver_ping(spark, data_dir))
    return Warehouse.scratch(spark).store(gold.DIM_DESTINATION, destinations)


def gold_dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly datetime dimension."""
    hours = gold.dim_datetime(silver_ping(spark, data_dir))
    return Warehouse.scratch(spark).store(gold.DIM_DATETIME, hours)


def gold_fact_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table of availability, latency and loss per probe and destination."""
    fact = gold.network_quality(silver_ping(spark, data_dir))
    return Warehouse.scratch(spark).store(gold.FACT, fact)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, rebuild the star schema from it, and return gold row counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(silver.TABLE).replace(silver_ping(spark, data_dir))
    gold.refresh(warehouse)
    return gold.count_table_rows(warehouse)


def probe_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each probe's software and address."""
    versions = probe_history.build_probe_versions(silver_ping(spark, data_dir))
    return Warehouse.scratch(spark).store(probe_history.TABLE, versions)
