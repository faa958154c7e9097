"""Audit queries over the feed, message log and bronze table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echolake.audits import delivery, layers, payloads
from echolake.layers import gold
from echolake.layers.queries import silver_ping
from echolake.sources.datasets import (
    DELIVERY_REPORTS,
    FRAMES,
    MESSAGE_HEADERS,
    MESSAGES,
)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed, unconfirmed, lost and failed sends per log partition."""
    reports = DELIVERY_REPORTS.read(spark, data_dir)
    return delivery.reconcile_sends(MESSAGE_HEADERS.read(spark, data_dir), reports)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's skew, offset gaps and keys that span multiple partitions."""
    return delivery.audit_partitions(MESSAGE_HEADERS.read(spark, data_dir))


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to publish time, per hour and measurement type."""
    return delivery.compute_hourly_lag(MESSAGES.read(spark, data_dir))


def decode_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each declared field is present in the payload but decodes to null."""
    return payloads.count_field_outcomes(MESSAGES.read(spark, data_dir))


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields of each measurement type to show which ones bronze drops."""
    return payloads.build_field_inventory(MESSAGES.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly frame counts from the feed through to the fact table."""
    return layers.reconcile_layers(FRAMES.read(spark, data_dir))


def gold_star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for orphan facts, unused dimension rows and join fan-out."""
    pings = silver_ping(spark, data_dir)
    dimensions = {spec: build(pings) for spec, build in gold.DIMENSION_BUILDERS.items()}
    return layers.audit_star_integrity(gold.network_quality(pings), dimensions)
