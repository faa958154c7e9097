"""Forecast each path's mean latency for the next hour.

The model works on log latency and predicts the residual from a baseline, the median of the path's
last three observed hours. Huber loss makes the fit robust to congestion spikes.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.functions.expressions import array_median
from echolake.layers import silver
from echolake.models.features import feature_array, linear_score
from echolake.operators.lineage import materialize
from echolake.schemas import PATH_KEY

SHORT_HOURS = 3
LONG_HOURS = 12

# L2 penalty. Shrinks the correction toward 0: slightly with many examples, fully with none.
_RIDGE = 0.01

# The loss is quadratic for errors up to about 2 percent, and linear beyond that.
_HUBER_DELTA = 0.02
_FIT_PASSES = 5
_NUM_FEATURES = 4

_MAX_LOG_VALUE = math.floor(math.log(sys.float_info.max))


def build_examples(pings: DataFrame) -> DataFrame:
    """Build a row for each hour after a path's first, with ``features`` from earlier hours only."""
    path_hours = (
        silver.with_latency(
            silver.with_valid_event_time(silver.filter_complete_paths(pings))
        )
        .groupBy("hour", *PATH_KEY)
        .agg(
            F.avg("latency_ms").alias("actual_ms"),
            F.least(F.log1p(F.avg("latency_ms")), F.lit(_MAX_LOG_VALUE)).alias("mean"),
            F.log1p(F.min("latency_ms")).alias("least"),
        )
    )
    path_window = Window.partitionBy(*PATH_KEY).orderBy("hour")

    def rolling_median(hours: int) -> Column:
        return array_median(
            F.slice("history", -F.least(F.lit(hours), F.size("history")), hours)
        )

    baseline = F.col("anchor")
    previous = F.element_at("history", -1)
    # Latency drops tend to persist while rises are transient, so each gets its own coefficient.
    features = [
        F.greatest(previous - baseline, F.lit(0.0)),
        F.least(previous - baseline, F.lit(0.0)),
        F.greatest(F.col("last_least") - baseline, F.lit(0.0)),
        rolling_median(LONG_HOURS) - baseline,
    ]
    return (
        path_hours.withColumns(
            {
                "history": F.collect_list("mean").over(
                    path_window.rowsBetween(-LONG_HOURS, -1)
                ),
                "last_least": F.lag("least").over(path_window),
                "first_hour": F.first("hour").over(path_window),
            }
        )
        .where(F.col("hour") > F.col("first_hour"))
        .withColumn("anchor", rolling_median(SHORT_HOURS))
        .select(
            "hour",
            *PATH_KEY,
            "first_hour",
            "actual_ms",
            "anchor",
            (F.col("mean") - baseline).alias("label"),
            feature_array(features),
        )
    )


def forecast_latency(pings: DataFrame, cutoff: int) -> DataFrame:
    """Train on the hours before ``cutoff``, and forecast later hours for paths seen before it."""
    examples = materialize(
        build_examples(pings).where(
            F.col("first_hour") * epoch.SECONDS_PER_HOUR < cutoff
        )
    )
    is_training = F.col("hour") * epoch.SECONDS_PER_HOUR < cutoff
    training = examples.where(is_training)
    scoring = examples.where(~is_training)
    log_forecast = F.col("anchor") + _fit_correction(training)
    return scoring.select(
        epoch.hour_start(F.col("hour")).alias("hour_start"),
        *PATH_KEY,
        "actual_ms",
        F.expm1(
            F.greatest(F.least(log_forecast, F.lit(_MAX_LOG_VALUE)), F.lit(0))
        ).alias("forecast_ms"),
    )


def _fit_correction(training: DataFrame) -> Column:
    """Minimise Huber loss by iteratively reweighted least squares (IRLS).

    Each iteration runs one small aggregation.
    """
    terms = [f"features[{index}]" for index in range(_NUM_FEATURES)] + ["1"]
    sum_exprs = [
        f"sum(weight * {row} * {column})"
        for row in terms
        for column in (*terms, "label")
    ]
    correction = F.lit(0.0)
    for _ in range(_FIT_PASSES):
        weight = 1 / F.greatest(F.abs(F.col("label") - correction), F.lit(_HUBER_DELTA))
        totals = (
            training.withColumn("weight", weight)
            .selectExpr(*sum_exprs)
            .fillna(0)
            .first()
        )
        normal_equations = np.array(totals).reshape(len(terms), -1)
        ridge_matrix = normal_equations[:, :-1] + _RIDGE * np.eye(len(terms))
        *coefficients, intercept = np.linalg.solve(
            ridge_matrix, normal_equations[:, -1]
        )
        correction = linear_score(coefficients, intercept)
    return correction
