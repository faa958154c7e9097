"""Run each streaming job over a data directory into a scratch warehouse and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.layers import bronze, services, silver
from echolake.session import scratch_folder
from echolake.sources.datasets import COMMITS, FRAMES, MEASUREMENTS, MESSAGES
from echolake.sources.message_log import FileLog
from echolake.sources.warehouse import Warehouse
from echolake.streaming import (
    diagnosis,
    filters,
    ingest,
    path_status,
    quality,
    sessions,
)
from echolake.streaming.publisher import Publisher
from echolake.streaming.runtime import DRAIN, finish


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payload of each valid frame, keyed by probe, to a log with four partitions."""
    log = FileLog(spark, scratch_folder(spark, "log"))
    Publisher(FRAMES.stream(spark, data_dir), log, DRAIN).finish()
    frame_id = F.col("log_offset").alias("frame_id")
    return log.read().select(frame_id, "msg_key", "msg_value", "log_partition")


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the bronze table."""
    warehouse = Warehouse.scratch(spark)
    finish(ingest.start_bronze(MESSAGES.stream(spark, data_dir), warehouse, DRAIN))
    return warehouse.table(bronze.TABLE).read()


def silver_ping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pings from bronze into the silver table."""
    warehouse = Warehouse.scratch(spark)
    finish(ingest.start_silver(MEASUREMENTS.stream(spark, data_dir), warehouse, DRAIN))
    return warehouse.table(silver.TABLE).read()


def silver_services_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream dns, http, sslcert and ntp results from the log into separate silver tables."""
    warehouse = Warehouse.scratch(spark)
    finish(*ingest.start_services(MESSAGES.stream(spark, data_dir), warehouse, DRAIN))
    return services.read_all(warehouse)


def stream_dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the bronze table, dropping duplicate results."""
    warehouse = Warehouse.scratch(spark)
    finish(
        filters.start_distinct_bronze(
            MESSAGES.stream(spark, data_dir), warehouse, DRAIN
        )
    )
    return warehouse.table(bronze.TABLE).read()


def stream_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late, future-dated and undated results to a side table, and return them."""
    warehouse = Warehouse.scratch(spark)
    finish(
        *filters.start_timely_bronze(MESSAGES.stream(spark, data_dir), warehouse, DRAIN)
    )
    id_columns = (
        "log_partition",
        "log_offset",
        "measurement_type",
        "prb_id",
        "event_timestamp",
    )
    return (
        warehouse.table(filters.DIVERTED).read().select(*id_columns, "lag_s", "reason")
    )


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly fact table from the message log."""
    warehouse = Warehouse.scratch(spark)
    finish(
        quality.start_hourly_quality(MESSAGES.stream(spark, data_dir), warehouse, DRAIN)
    )
    return quality.live_fact(warehouse).read()


def stream_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on destinations with at least 20% packet loss in a 30-minute window."""
    warehouse = Warehouse.scratch(spark)
    finish(
        quality.start_loss_alerts(
            MEASUREMENTS.stream(spark, data_dir), warehouse, DRAIN
        )
    )
    return quality.loss_alerts(warehouse).read()


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on newly committed pings with over twice their path's historical median latency."""
    warehouse = Warehouse.scratch(spark)
    commits = COMMITS.stream(spark, data_dir)
    history = MEASUREMENTS.read(spark, data_dir)
    finish(quality.start_baseline_alerts(commits, history, warehouse, DRAIN))
    return warehouse.table(quality.LATENCY_ALERTS).read()


def stream_probe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize results to track when each probe is online."""
    warehouse = Warehouse.scratch(spark)
    finish(
        sessions.start_probe_sessions(
            MEASUREMENTS.stream(spark, data_dir), warehouse, DRAIN
        )
    )
    return sessions.probe_sessions(warehouse).read()


def stream_path_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each path is up, failing or down."""
    warehouse = Warehouse.scratch(spark)
    finish(
        path_status.start_path_status(
            MEASUREMENTS.stream(spark, data_dir), warehouse, DRAIN
        )
    )
    return path_status.status_board(warehouse).read()


def stream_failed_ping_traceroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed ping to the traceroutes on its path within 15 minutes of it."""
    warehouse = Warehouse.scratch(spark)
    finish(
        diagnosis.start_failure_traces(
            MEASUREMENTS.stream(spark, data_dir), warehouse, DRAIN
        )
    )
    return diagnosis.failure_traces(warehouse).read()
