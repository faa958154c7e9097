"""Queries that fit and apply each model to the data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echolake.layers import bronze, details
from echolake.layers.queries import silver_ping
from echolake.models import (
    anomalies,
    failures,
    forecast,
    path_latency,
    probe_classes,
    result_types,
    root_cause,
)
from echolake.sources.datasets import MEASUREMENTS, MESSAGES

# 2025-01-01 00:00 UTC. Earlier hours train the two hourly models, later ones are scored.
DEFAULT_CUTOFF = 1_735_689_600


def failure_prediction(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a failed ping per path and hour, using earlier hours."""
    return failures.predict_failures(silver_ping(spark, data_dir), cutoff)


def latency_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast mean latency per path and hour, using earlier hours."""
    return forecast.forecast_latency(silver_ping(spark, data_dir), cutoff)


def unmeasured_path_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency of held-out paths from other paths that share an endpoint."""
    return path_latency.held_out_estimates(silver_ping(spark, data_dir))


def probe_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group probes into four clusters by connection quality."""
    return probe_classes.classify_probes(silver_ping(spark, data_dir))


def measurement_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of unlabelled bronze rows, and of held-out rows for validation."""
    return result_types.infer_types(MEASUREMENTS.read(spark, data_dir))


def path_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per path and hour from latency, packet loss and TTL."""
    return anomalies.score_path_hours(silver_ping(spark, data_dir))


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the routers, links and destinations that best explain correlated ping failures."""
    messages = MESSAGES.read(spark, data_dir)
    pings = bronze.decode_types(messages, ["ping"], root_cause.PING_COLUMNS)
    return root_cause.find_root_causes(pings, details.traces(messages))
