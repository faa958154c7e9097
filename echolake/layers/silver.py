"""Silver layer: pings with cleaned latencies, packet loss, outcome flags and datetime columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake import schemas
from echolake.functions import epoch, ping
from echolake.functions.expressions import built_once, is_finite
from echolake.sources.warehouse import TableSpec

TABLE = TableSpec("silver_ping", schemas.SILVER_PING)


def is_ping() -> Column:
    """Check whether a bronze row is a ping. The match is case-sensitive, so excludes ``Ping``."""
    return F.col("measurement_type") == "ping"


def to_silver(bronze_df: DataFrame) -> DataFrame:
    """Transform batch or streaming bronze pings to silver, keeping duplicates and late data."""
    return enrich_pings(bronze_df).to(schemas.SILVER_PING)


def enrich_pings(bronze_df: DataFrame) -> DataFrame:
    """Filter bronze rows to pings and add the derived silver columns, keeping all input columns."""
    return bronze_df.where(is_ping()).withColumns(_derived_columns())


def with_valid_event_time(results: DataFrame) -> DataFrame:
    """Keep rows with a valid event timestamp and add ``hour`` and ``day`` since the Unix epoch."""
    event_timestamp = F.col("event_timestamp")
    return results.where(epoch.is_valid_epoch(event_timestamp)).withColumns(
        {
            "hour": epoch.period_number(event_timestamp, epoch.SECONDS_PER_HOUR),
            "day": epoch.period_number(event_timestamp, epoch.SECONDS_PER_DAY),
        }
    )


def filter_complete_paths(results: DataFrame) -> DataFrame:
    """Keep rows with a non-null probe ID and destination address."""
    return results.where(F.col("prb_id").isNotNull() & F.col("dst_addr").isNotNull())


def latency() -> Column:
    """Return a ping's average latency if finite, otherwise null, so it is safe to aggregate."""
    avg_latency = F.col("avg_latency_ms")
    return F.when(is_finite(avg_latency), avg_latency)


def with_latency(pings: DataFrame) -> DataFrame:
    """Keep silver pings with a finite average latency and add it as ``latency_ms``."""
    avg_latency = F.col("avg_latency_ms")
    return pings.where(is_finite(avg_latency)).withColumn("latency_ms", avg_latency)


@built_once
def _derived_columns() -> dict[str, Column]:
    event_timestamp = F.col("event_timestamp")
    received = F.col("rcvd")
    return {
        "ip_version": ping.ip_version(F.col("af")),
        "avg_latency_ms": ping.measured_latency(F.col("avg_value")),
        "min_latency_ms": ping.measured_latency(F.col("min_value")),
        "max_latency_ms": ping.measured_latency(F.col("max_value")),
        "packet_loss": ping.packet_loss(F.col("sent"), received),
        # A ping with a null or negative reply count is neither successful nor failed.
        "is_success": ping.flag(received > 0),
        "is_failed": ping.flag(received == 0),
        "event_time": F.when(
            epoch.is_valid_epoch(event_timestamp), epoch.to_timestamp(event_timestamp)
        ),
        "event_date": epoch.format_date(event_timestamp),
        "event_hour": epoch.hour_of_day(event_timestamp),
    }
