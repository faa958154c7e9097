"""Availability, latency and packet loss, aggregated by time, destination, firmware and subnet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.addresses import subnet
from echolake.layers import gold, silver
from echolake.operators.joins import lookup_join

WORST_DESTINATIONS_LIMIT = 10
WORST_MIN_PINGS = 20

ROLLING_HOURS = 24
AVAILABILITY_TARGET_PERCENT = 99

_LOSS_SUM_COLUMNS = ("whole_loss_sum", "part_loss_sum")


def aggregate_by_day_period(
    fact: DataFrame, dim_datetime: DataFrame, dim_destination: DataFrame
) -> DataFrame:
    """Aggregate the star schema's quality metrics by period of the day and IP version.

    A destination can have several dimension rows. They are deduplicated before the join, preferring
    IPv4 to IPv6 to UNKNOWN, so that each fact row is counted once.
    """
    ip_versions = dim_destination.groupBy("dst_addr").agg(
        F.min("ip_version").alias("ip_version")
    )
    periods = dim_datetime.select("datetime_key", "day_period")
    total = F.col("total_measurements")
    latency = F.col("avg_latency_ms")
    return (
        lookup_join(
            lookup_join(fact, periods, ["datetime_key"]), ip_versions, ["dst_addr"]
        )
        .groupBy("day_period", "ip_version")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("prb_id").alias("probes"),
            F.sum(total).alias("total_measurements"),
            _ratio_of_sums("successful_measurements", total).alias("availability_rate"),
            _ratio_of_sums("failed_measurements", total).alias("failure_rate"),
            _ratio_of_sums(latency * total, F.when(latency.isNotNull(), total)).alias(
                "avg_latency_ms"
            ),
        )
    )


def compute_daily_rollup(pings: DataFrame) -> DataFrame:
    """Roll up daily quality per destination, with IP version and date subtotals and a grand total."""
    keys = ("day", "ip_version", "dst_addr")
    levels = F.lit(["destination", "ip_version", "date", "all"])
    # Pre-aggregate per probe so that only the aggregates are expanded to the four rollup levels.
    per_probe = _aggregate_totals(
        silver.with_valid_event_time(silver.filter_complete_paths(pings)),
        *keys,
        "prb_id",
    )
    return (
        per_probe.rollup(*keys)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            *_quality_metrics(),
            sum(
                _ratio_of_sums(column, "loss_count") for column in _LOSS_SUM_COLUMNS
            ).alias("avg_packet_loss"),
        )
        .withColumn("event_date", epoch.format_epoch_day(F.col("day")))
        .select(
            "level",
            "event_date",
            "ip_version",
            "dst_addr",
            "total_measurements",
            "probes",
            "availability_rate",
            "avg_latency_ms",
            "avg_packet_loss",
        )
    )


def rank_worst_destinations(
    pings: DataFrame, limit: int = WORST_DESTINATIONS_LIMIT
) -> DataFrame:
    """Rank each day's least available destinations with at least ``WORST_MIN_PINGS`` pings."""
    sort_keys = ("availability_rate", F.desc("total_measurements"), "dst_addr")
    return (
        _aggregate_totals(
            silver.with_valid_event_time(silver.filter_complete_paths(pings)),
            "day",
            "dst_addr",
            "prb_id",
        )
        .groupBy("day", "dst_addr")
        .agg(*_quality_metrics())
        .where(F.col("total_measurements") >= WORST_MIN_PINGS)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("day").orderBy(*sort_keys)),
        )
        .where(F.col("position") <= limit)
        .select(
            epoch.format_epoch_day(F.col("day")).alias("event_date"),
            "position",
            "dst_addr",
            "total_measurements",
            "probes",
            "availability_rate",
        )
    )


def compute_rolling_availability(pings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour availability for each hour in which a destination is pinged."""
    rolling_window = (
        Window.partitionBy("dst_addr")
        .orderBy("hour")
        .rangeBetween(1 - ROLLING_HOURS, 0)
    )
    total = F.sum("pings").over(rolling_window)
    successful = F.sum("successes").over(rolling_window)
    return _aggregate_totals(
        silver.with_valid_event_time(silver.filter_complete_paths(pings)),
        "dst_addr",
        "hour",
    ).select(
        "dst_addr",
        epoch.hour_start(F.col("hour")).alias("hour_start"),
        F.count("*").over(rolling_window).cast("int").alias("hours_observed"),
        total.alias("total_measurements"),
        successful.alias("successful_measurements"),
        (successful / total).alias("availability_rate"),
        (successful * 100 < total * AVAILABILITY_TARGET_PERCENT).alias("below_target"),
    )


def aggregate_by_firmware(pings: DataFrame) -> DataFrame:
    """Compare each firmware version's quality with the all-version baseline for its destinations.

    Versions ping different mixes of destinations. A release biases measurements only if it
    differs from the expected value for its own mix.
    """
    version_keys = ("fw", "mver")
    pings = silver.filter_complete_paths(pings)
    totals = _aggregate_totals(pings, *version_keys, "dst_addr")
    baselines = totals.groupBy("dst_addr").agg(
        _ratio_of_sums("successes", "pings").alias("usual_availability"),
        _ratio_of_sums("latency_sum", "latency_count").alias("usual_latency"),
    )
    expected_successes = F.col("usual_availability") * F.col("pings")
    expected_latency_sum = F.col("usual_latency") * F.col("latency_count")
    metrics = (
        lookup_join(totals, baselines, ["dst_addr"])
        .groupBy(*version_keys)
        .agg(
            F.sum("pings").alias("total_measurements"),
            _ratio_of_sums("successes", "pings").alias("availability_rate"),
            _ratio_of_sums(expected_successes, "pings").alias("expected_availability"),
            _ratio_of_sums("latency_sum", "latency_count").alias("avg_latency_ms"),
            _ratio_of_sums(expected_latency_sum, "latency_count").alias(
                "expected_latency_ms"
            ),
        )
    )
    probe_counts = pings.groupBy(*version_keys).agg(
        F.count_distinct("prb_id").alias("probes")
    )
    return lookup_join(probe_counts, metrics, version_keys)


def aggregate_by_subnet(results: DataFrame) -> DataFrame:
    """Aggregate ping quality by public probe subnet. Takes bronze rows, as silver lacks that IP."""
    # Aggregate first so that addresses are parsed once per address and probe, not once per ping.
    per_address = _aggregate_totals(
        silver.enrich_pings(results), "src_public_ip", "prb_id"
    )
    return per_address.groupBy(subnet(F.col("src_public_ip")).alias("subnet")).agg(
        *_quality_metrics()
    )


def _aggregate_totals(pings: DataFrame, *keys: str) -> DataFrame:
    return pings.groupBy(*keys).agg(
        F.count("*").alias("pings"),
        F.sum("is_success").alias("successes"),
        F.sum(silver.latency()).alias("latency_sum"),
        F.count(silver.latency()).alias("latency_count"),
        *[
            F.sum(F.expr(gold.SUM_EXPRESSIONS[column])).alias(column)
            for column in _LOSS_SUM_COLUMNS
        ],
        F.count("packet_loss").alias("loss_count"),
    )


def _quality_metrics() -> list[Column]:
    """Return the standard quality aggregates over per-probe :func:`_aggregate_totals` rows."""
    return [
        F.count_distinct("prb_id").alias("probes"),
        F.sum("pings").alias("total_measurements"),
        _ratio_of_sums("successes", "pings").alias("availability_rate"),
        _ratio_of_sums("latency_sum", "latency_count").alias("avg_latency_ms"),
    ]


def _ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.sum(numerator), F.sum(denominator))
