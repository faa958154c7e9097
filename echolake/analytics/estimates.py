"""Approximate coverage and latency metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.sketches import (
    distinct_sketch,
    merge_group,
    merged_estimate,
    hash_sketch_key,
)
from echolake.layers import silver
from echolake.maintenance.incremental import date_partitioned_spec, merge
from echolake.schemas import BIGINT, BINARY, STRING, columns
from echolake.sources.warehouse import Warehouse

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A destination is a heavy hitter if it accounts for at least one in this many results.
HEAVY_HITTER_ONE_IN = 500
# This many counters keep the count error below 1/4,000 of the total result count.
_HEAVY_HITTER_COUNTERS = 10_000

REACH_SKETCHES = date_partitioned_spec(
    "destination_reach_hourly",
    columns(dst_addr=STRING, hour=BIGINT, probes=BINARY),
    hour="hour",
)


def estimate_hourly_activity(results: DataFrame) -> DataFrame:
    """Return hourly result counts and approximate distinct probes, destinations and paths."""
    probe = F.col("prb_id")
    destination = F.col("dst_addr")
    sketch_keys = {
        "probes": probe,
        "destinations": hash_sketch_key(destination),
        "paths": hash_sketch_key(probe, destination),
    }
    sketches = [distinct_sketch(key).alias(name) for name, key in sketch_keys.items()]
    return (
        silver.with_valid_event_time(results)
        .groupBy("hour", merge_group())
        .agg(F.count("*").alias("results"), *sketches)
        .groupBy(epoch.hour_start(F.col("hour")).alias("hour_start"))
        .agg(
            F.sum("results").alias("results"),
            *[merged_estimate(n).alias(n) for n in sketch_keys],
        )
    )


def estimate_latency_percentiles(pings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per destination over the full history."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "latency_ms", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        silver.with_latency(pings)
        .where(F.col("dst_addr").isNotNull())
        .groupBy("dst_addr")
        .agg(
            F.count("*").alias("samples"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitter_destinations(results: DataFrame) -> DataFrame:
    """Return every destination with at least 1/500 of the results, and none with under 1/1,000.

    The threshold is halfway between the two, so the margin on each side exceeds the sketch error.
    """
    estimate = F.col("count")
    total = F.col("total_results")
    return (
        results.where(F.col("dst_addr").isNotNull())
        .groupBy(merge_group())
        .agg(
            F.count("*").alias("results"),
            F.expr(
                f"approx_top_k_accumulate(dst_addr, {_HEAVY_HITTER_COUNTERS})"
            ).alias("sketch"),
        )
        # Group by a constant: an ungrouped approx_top_k_combine fails on tasks with empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("results").alias("total_results"),
            F.expr(f"approx_top_k_combine(sketch, {_HEAVY_HITTER_COUNTERS})").alias(
                "sketch"
            ),
        )
        .select(
            total,
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {2 * HEAVY_HITTER_ONE_IN})")
            ),
        )
        .where(estimate * HEAVY_HITTER_ONE_IN >= 0.75 * total)
        .select(
            F.col("item").alias("dst_addr"), estimate.alias("estimated_results"), total
        )
    )


def build_reach_sketches(warehouse: Warehouse, pings: DataFrame) -> None:
    """Overwrite the stored hourly HLL sketches of the probes that reached each destination."""
    warehouse.table(REACH_SKETCHES).replace(_build_hourly_reach_sketches(pings))


def update_reach_sketches(warehouse: Warehouse, pings: DataFrame) -> None:
    """Merge new pings into the stored sketches. The update is idempotent."""

    def union_sketches(sketches: DataFrame) -> DataFrame:
        grouped = sketches.groupBy("event_date", "dst_addr", "hour")
        return grouped.agg(F.hll_union_agg("probes").alias("probes"))

    merge(
        warehouse.table(REACH_SKETCHES),
        _build_hourly_reach_sketches(pings),
        union_sketches,
    )


def read_reach_estimates(warehouse: Warehouse) -> DataFrame:
    """Return hours reached and estimated probes per destination, by date and overall (null date)."""
    grouping_sets = [["dst_addr", "event_date"], ["dst_addr"]]
    return (
        warehouse.table(REACH_SKETCHES)
        .read()
        .groupingSets(grouping_sets, "dst_addr", "event_date")
        .agg(
            F.count("*").alias("hours_reached"),
            merged_estimate("probes").alias("probes"),
        )
    )


def _build_hourly_reach_sketches(pings: DataFrame) -> DataFrame:
    return (
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .where(F.col("rcvd") > 0)
        .groupBy("dst_addr", "hour")
        .agg(distinct_sketch(F.col("prb_id")).alias("probes"))
        .withColumn(
            "event_date", epoch.format_date(F.col("hour") * epoch.SECONDS_PER_HOUR)
        )
    )
