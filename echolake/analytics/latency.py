"""Tail latency, anomalies and level shifts that the fact table's averages do not show.

Per-path windows run on hourly aggregates, so each partition has at most 24 rows per day of history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.addresses import host_name
from echolake.functions.expressions import array_median
from echolake.layers import silver
from echolake.operators.effects import fit_additive_effects
from echolake.operators.lineage import materialize, with_computed
from echolake.operators.quantiles import exact_quantiles
from echolake.schemas import PATH_KEY

BUCKET_BOUNDS_MS = (0, *(2**power for power in range(13)))

ANOMALY_HISTORY_HOURS = 24
ANOMALY_MIN_HISTORY = 6
ANOMALY_MAD_MULTIPLIER = 5
ANOMALY_MIN_RISE_MS = 10.0

SHIFT_MIN_HOURS = 4
SHIFT_MIN_MS = 10.0
# Relative tolerance for treating split scores as tied, to absorb floating-point summation error.
_SHIFT_TIE_TOLERANCE = 1e-12

EFFECT_ITERATIONS = 10


def compute_daily_percentiles(pings: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum latency per day and destination."""
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99, "max_ms": 100}
    samples = silver.with_latency(silver.with_valid_event_time(pings)).where(
        F.col("dst_addr").isNotNull()
    )
    return exact_quantiles(
        samples, ["day", "dst_addr"], "latency_ms", percentiles
    ).select(
        epoch.format_epoch_day(F.col("day")).alias("event_date"),
        "dst_addr",
        "samples",
        *percentiles,
    )


def compute_hourly_histogram(pings: DataFrame) -> DataFrame:
    """Count samples per hour, IP version and power-of-two latency bucket, including empty buckets."""
    cumulative_counts = [
        F.count_if(F.col("latency_ms") < bound) for bound in BUCKET_BOUNDS_MS
    ]
    below_lower, below_upper = (
        F.get("below", F.col("bucket") + offset) for offset in (0, 1)
    )
    return (
        silver.with_latency(silver.with_valid_event_time(pings))
        .groupBy("hour", "ip_version")
        .agg(F.array(*cumulative_counts, F.count("*")).alias("below"))
        .select(
            "*", F.posexplode(F.lit(list(BUCKET_BOUNDS_MS))).alias("bucket", "lower_ms")
        )
        .select(
            epoch.hour_start(F.col("hour")).alias("hour_start"),
            "ip_version",
            "lower_ms",
            (below_upper - below_lower).alias("samples"),
            (below_upper / F.element_at("below", -1)).alias("cumulative_share"),
        )
    )


def compare_dual_stack(results: DataFrame) -> DataFrame:
    """Compare IPv4 and IPv6 for each day, probe and host name with pings over both.

    Takes bronze rows because silver has no ``dst_name`` column.
    """
    keys = ["day", "prb_id", "host_name"]
    pings = (
        silver.with_valid_event_time(silver.enrich_pings(results))
        .where("af IN (4, 6) AND prb_id IS NOT NULL AND dst_name IS NOT NULL")
        .withColumn("host_name", host_name(F.col("dst_name")))
    )

    def agg_by_family(
        agg_fn: Callable[[Column], Column], column: str, alias_template: str
    ) -> list[Column]:
        values = {
            family: F.when(F.col("af") == family, F.col(column)) for family in (4, 6)
        }
        return [
            agg_fn(value).alias(alias_template.format(family))
            for family, value in values.items()
        ]

    availability = pings.groupBy(*keys).agg(
        *agg_by_family(F.count, "is_success", "pings_v{}"),
        *agg_by_family(F.avg, "is_success", "availability_v{}"),
    )
    medians = (
        exact_quantiles(
            silver.with_latency(pings), [*keys, "af"], "latency_ms", {"median": 50}
        )
        .groupBy(*keys)
        .agg(*agg_by_family(F.max, "median", "median_v{}_ms"))
    )
    v4 = F.col("median_v4_ms")
    v6 = F.col("median_v6_ms")
    return (
        availability.where("pings_v4 > 0 AND pings_v6 > 0")
        .join(medians, keys, "left")
        .withColumn(
            "faster",
            F.when(v4 < v6, "IPv4").when(v6 < v4, "IPv6").when(v4 == v6, "equal"),
        )
        .withColumn("day", epoch.format_epoch_day(F.col("day")))
        .withColumnRenamed("day", "event_date")
    )


def detect_anomalies(pings: DataFrame) -> DataFrame:
    """Find hours in which a path's median latency spikes above its previous 24 hours' baseline.

    The increase must exceed both 10 ms and five times those hours' median absolute deviation (MAD).
    """
    samples = silver.with_latency(
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
    )
    hourly = exact_quantiles(
        samples, [*PATH_KEY, "hour"], "latency_ms", {"latency_ms": 50}
    )
    lookback_window = (
        Window.partitionBy(*PATH_KEY)
        .orderBy("hour")
        .rangeBetween(-ANOMALY_HISTORY_HOURS, -1)
    )
    latency = F.col("latency_ms")
    history = F.col("history")
    baseline = F.col("baseline_ms")
    # The second predicate is implied by the final filter, but skips both medians for most rows.
    candidates = hourly.withColumn(
        "history", F.collect_list(latency).over(lookback_window)
    ).where(
        (F.size(history) >= ANOMALY_MIN_HISTORY)
        & (latency > F.array_min(history) + ANOMALY_MIN_RISE_MS)
    )
    mad = array_median(F.transform(history, lambda value: F.abs(value - baseline)))
    margin = F.greatest(
        ANOMALY_MAD_MULTIPLIER * F.col("spread_ms"), F.lit(ANOMALY_MIN_RISE_MS)
    )
    return (
        with_computed(candidates, "baseline_ms", array_median(history))
        .withColumn("spread_ms", mad)
        .where(latency > baseline + margin)
        .select(
            *PATH_KEY,
            epoch.hour_start(F.col("hour")).alias("hour_start"),
            "latency_ms",
            F.size(history).alias("history_hours"),
            "baseline_ms",
            "spread_ms",
        )
    )


def detect_level_shifts(pings: DataFrame) -> DataFrame:
    """Find paths whose minimum hourly latency shifted by over 10 ms, with the best change point.

    The split that minimizes squared error is the one that maximizes ``fit``: the absolute difference
    of the two segment means times the square root of the product of the segment lengths.
    """
    hourly = (
        silver.with_latency(
            silver.with_valid_event_time(silver.filter_complete_paths(pings))
        )
        .groupBy(*PATH_KEY, "hour")
        .agg(F.min("latency_ms").alias("least"))
    )
    path_window = Window.partitionBy(*PATH_KEY)
    before_window = path_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = path_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    shift_ms = F.abs(F.col("after_ms") - F.col("before_ms"))
    splits = (
        hourly.select(
            *PATH_KEY,
            "hour",
            F.count("*").over(before_window).alias("hours_before"),
            F.count("*").over(after_window).alias("hours_after"),
            F.avg("least").over(before_window).alias("before_ms"),
            F.avg("least").over(after_window).alias("after_ms"),
        )
        .where(F.least("hours_before", "hours_after") >= SHIFT_MIN_HOURS)
        .withColumn(
            "fit", shift_ms * F.sqrt(F.col("hours_before") * F.col("hours_after"))
        )
    )
    return (
        splits.withColumn("best_fit", F.max("fit").over(path_window))
        .where(F.col("fit") >= F.col("best_fit") * (1 - _SHIFT_TIE_TOLERANCE))
        .withColumn("best_hour", F.min("hour").over(path_window))
        .where((F.col("hour") == F.col("best_hour")) & (shift_ms > SHIFT_MIN_MS))
        .select(
            *PATH_KEY,
            epoch.hour_start(F.col("hour")).alias("shift_hour"),
            F.col("hours_before").cast("int"),
            F.col("hours_after").cast("int"),
            "before_ms",
            "after_ms",
        )
    )


def estimate_probe_effects(
    pings: DataFrame, iterations: int = EFFECT_ITERATIONS
) -> DataFrame:
    """Estimate each probe's latency penalty relative to other probes for the same destinations.

    A path's minimum latency is modelled as a destination baseline plus a probe penalty.
    """
    paths = materialize(
        silver.with_latency(silver.filter_complete_paths(pings))
        .groupBy(*PATH_KEY)
        .agg(F.min("latency_ms").alias("latency_ms"))
    )
    _, penalties = fit_additive_effects(
        paths, "latency_ms", "dst_addr", "prb_id", iterations
    )
    return (
        paths.groupBy("prb_id")
        .agg(
            F.count("*").alias("destinations"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
        .join(penalties, "prb_id")
        .selectExpr(
            "* EXCEPT (offset)",
            "mean_latency_ms - offset AS expected_ms",
            "offset AS penalty_ms",
        )
    )
