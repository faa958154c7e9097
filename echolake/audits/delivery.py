"""Message log audits: delivery reconciliation, partition skew and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.expressions import most_common
from echolake.layers import bronze
from echolake.operators.lineage import materialize
from echolake.operators.quantiles import exact_quantiles

_LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
_LAG_PERCENTILES = {
    "min_lag_s": 0,
    "median_lag_s": 50,
    "p99_lag_s": 99,
    "max_lag_s": 100,
}


def reconcile_sends(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the send count and offset range per partition and delivery status.

    A stored message is ``confirmed`` or ``unconfirmed``. An acknowledged offset with no message is
    ``lost``, and each delivery report with an error or no log position is one ``failed`` send.
    """
    is_ack = F.expr(
        "error_text IS NULL AND log_partition IS NOT NULL AND log_offset IS NOT NULL"
    )
    stored = F.col("stored")
    acknowledged = F.col("acknowledged")
    status = (
        F.when(stored == 0, "lost")
        .when(acknowledged, "confirmed")
        .otherwise("unconfirmed")
    )
    reconciled = (
        messages.select(*_LOG_POSITION_COLUMNS, F.lit(True).alias("is_message"))
        .unionAll(reports.where(is_ack).select(*_LOG_POSITION_COLUMNS, F.lit(False)))
        .groupBy(*_LOG_POSITION_COLUMNS)
        .agg(
            F.count_if("is_message").alias("stored"),
            (~F.min("is_message")).alias("acknowledged"),
        )
        .select(
            *_LOG_POSITION_COLUMNS,
            status.alias("status"),
            F.greatest(stored, F.lit(1)).alias("sends"),
        )
    )
    failed = reports.where(~is_ack).select(
        *_LOG_POSITION_COLUMNS, F.lit("failed"), F.lit(1)
    )
    return (
        reconciled.unionAll(failed)
        .groupBy("log_partition", "status")
        .agg(
            F.sum("sends").alias("sends"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's message count, hottest key, cross-partition keys and offset gaps."""
    return _compute_partition_key_stats(messages).join(
        _compute_partition_offset_stats(messages), "log_partition"
    )


def compute_hourly_lag(messages: DataFrame) -> DataFrame:
    """Compute event-to-publish lag percentiles in seconds, per publish hour and measurement type."""
    group_keys = ("hour", "measurement_type")
    hour = epoch.period_number(
        epoch.to_seconds(F.col("published_at")), epoch.SECONDS_PER_HOUR
    )
    lag_counts = materialize(
        bronze.decode(messages, ["event_timestamp", "measurement_type"])
        .groupBy(
            hour.alias("hour"), "measurement_type", bronze.publish_lag().alias("lag_s")
        )
        .count()
    )
    return exact_quantiles(
        lag_counts, group_keys, "lag_s", _LAG_PERCENTILES, weight="count"
    ).select(
        epoch.hour_start(F.col("hour")).alias("published_hour"),
        "measurement_type",
        F.col("samples").alias("messages"),
        *_LAG_PERCENTILES,
    )


def _compute_partition_key_stats(messages: DataFrame) -> DataFrame:
    count = F.col("count")
    has_key = F.col("msg_key").isNotNull()
    return (
        messages.groupBy("log_partition", "msg_key")
        .count()
        .withColumn("partitions", F.count("*").over(Window.partitionBy("msg_key")))
        .groupBy("log_partition")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(F.when(has_key, 0).otherwise(count)).alias("null_key_messages"),
            F.count("msg_key").alias("distinct_keys"),
            F.count_if(has_key & (F.col("partitions") > 1)).alias("split_keys"),
            most_common(F.col("msg_key"), count).alias("top_key"),
            F.max(F.when(has_key, count).otherwise(0)).alias("top_key_messages"),
        )
    )


def _compute_partition_offset_stats(messages: DataFrame) -> DataFrame:
    """Count offset gaps without sorting a partition, using a bitmap of 64-bit words.

    Each word is compared with itself shifted right by one, carrying in the next word's lowest bit.
    """
    bitmap_words = messages.groupBy(
        "log_partition", F.shiftright("log_offset", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(log_offset & 63)))").alias("present"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    is_current_word = F.col("back") == 0
    successor_bits = F.when(
        is_current_word, F.shiftrightunsigned("present", 1)
    ).otherwise(F.shiftleft("present", 63))
    offset_bounds = [
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    run_end_count = F.bit_count(F.col("present").bitwiseAND(F.bitwise_not("followed")))
    return (
        bitmap_words.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy("log_partition", F.col("word") - F.col("back"))
        .agg(
            F.bit_or(F.when(is_current_word, F.col("present"))).alias("present"),
            F.bit_or(successor_bits).alias("followed"),
            *offset_bounds,
        )
        .groupBy("log_partition")
        .agg(*offset_bounds, (F.sum(run_end_count) - 1).alias("offset_gaps"))
    )
