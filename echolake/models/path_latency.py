"""Estimate the latency of unmeasured paths from measured ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.layers import silver
from echolake.operators.effects import fit_additive_effects
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.schemas import PATH_KEY

ITERATIONS = 3
HOLD_OUT_ONE_IN = 5


def estimate_latency(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``predicted_ms`` for the ``targets`` whose endpoints both appear in ``measured``.

    The estimate is the destination's level plus the probe's offset, both fitted to the
    ``actual_ms`` of the measured paths. The fit uses medians, so it is robust to outliers.
    """
    median = partial(F.approx_percentile, percentage=0.5)
    levels, offsets = fit_additive_effects(
        measured, "actual_ms", "dst_addr", "prb_id", ITERATIONS, median
    )
    with_effects = lookup_join(
        lookup_join(targets, levels, ["dst_addr"]), offsets, ["prb_id"]
    )
    estimate = F.greatest(F.col("level") + F.col("offset"), F.lit(0.0))
    return with_effects.select(*targets.columns, estimate.alias("predicted_ms"))


def held_out_estimates(pings: DataFrame) -> DataFrame:
    """Hold out about a fifth of the paths, and estimate their minimum latency from the rest."""
    paths = materialize(
        silver.with_latency(
            silver.with_valid_event_time(silver.filter_complete_paths(pings))
        )
        .groupBy(*PATH_KEY)
        .agg(
            F.min("latency_ms").alias("actual_ms"),
            (F.min("event_timestamp") % HOLD_OUT_ONE_IN == 0).alias("is_held_out"),
        )
    )
    held_out = paths.where("is_held_out").drop("is_held_out")
    return estimate_latency(paths.where("NOT is_held_out"), held_out)
