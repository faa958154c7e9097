"""Service analytics: response times, HTTP statuses, certificate expiry and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.addresses import canonicalize, host_name, is_address
from echolake.functions.expressions import most_common
from echolake.layers import silver

RENEW_WITHIN_DAYS = 30


def hourly_quality(results: DataFrame) -> DataFrame:
    """Compute hourly availability and response time per dns, http, sslcert and ntp measurement."""
    return (
        silver.with_valid_event_time(results)
        .where(F.col("msm_id").isNotNull())
        .groupBy(
            epoch.hour_start(F.col("hour")).alias("hour_start"),
            "measurement_type",
            "msm_id",
        )
        .agg(
            F.count("*").alias("total_measurements"),
            F.count("response_ms").alias("answered"),
            F.count_distinct("prb_id").alias("probes"),
            (F.count("response_ms") / F.count("*")).alias("availability_rate"),
            F.avg("response_ms").alias("avg_response_ms"),
            F.max("response_ms").alias("max_response_ms"),
        )
    )


def count_hourly_statuses(fetches: DataFrame) -> DataFrame:
    """Count fetches by HTTP status class per hour and URI. A fast response can still be an error."""
    status = F.col("status")
    served_count = F.count_if(status.between(100, 399))
    return (
        silver.with_valid_event_time(fetches)
        .where(F.col("uri").isNotNull())
        .groupBy(epoch.hour_start(F.col("hour")).alias("hour_start"), "uri")
        .agg(
            F.count("*").alias("fetches"),
            served_count.alias("served"),
            F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            (F.count("*") - F.count_if(status.between(100, 599))).alias("unanswered"),
            (served_count / F.count("*")).alias("served_rate"),
        )
    )


def compute_certificate_expiry(certificates: DataFrame) -> DataFrame:
    """Compute days until expiry per destination and certificate, as of when it was last seen.

    Uses the log's publish time rather than event time, because a single probe whose clock is a year
    ahead would make a valid certificate look expired.
    """
    days_left = F.col("days_left")
    state = F.when(days_left < 0, "expired").when(
        days_left < RENEW_WITHIN_DAYS, "renew"
    )
    seconds_left = F.col("not_after") - epoch.to_seconds(F.max("published_at"))
    return (
        certificates.where(
            F.col("dst_addr").isNotNull() & epoch.is_valid_epoch(F.col("not_after"))
        )
        .groupBy("dst_addr", "subject", "not_after")
        .agg(
            F.count_distinct("prb_id").alias("probes"),
            F.max("published_at").alias("last_seen"),
            epoch.period_number(seconds_left, epoch.SECONDS_PER_DAY).alias("days_left"),
        )
        .withColumn("state", state.otherwise("valid"))
    )


def aggregate_daily_resolution(results: DataFrame) -> DataFrame:
    """Aggregate the resolution failure rate and resolved addresses per day and target hostname.

    Targets given as IP literals need no resolution and are excluded. IPv6 addresses are
    canonicalized before counting.
    """
    name = F.col("dst_name")
    address = F.col("dst_addr")
    count = F.col("count")
    is_resolved = F.col("address").isNotNull()
    unresolved_count = F.sum(F.when(is_resolved, 0).otherwise(count))
    return (
        silver.with_valid_event_time(results)
        .groupBy("day", "dst_name", "dst_addr")
        .count()
        .groupBy(
            "day",
            F.when(~is_address(name), host_name(name)).alias("host_name"),
            F.when(address != "", canonicalize(address)).alias("address"),
        )
        .agg(F.sum(count).alias("count"))
        .dropna(subset="host_name")
        .groupBy(epoch.format_epoch_day(F.col("day")).alias("event_date"), "host_name")
        .agg(
            F.sum(count).alias("results"),
            (unresolved_count / F.sum(count)).alias("unresolved_rate"),
            F.count("address").alias("addresses"),
            most_common(F.col("address"), count).alias("top_addr"),
        )
    )
