"""Predict whether a path will have a failed ping in the next hour.

Most failures are part of an ongoing outage of the path, its probe or its destination. The rest
are isolated, intermittent failures of individual paths.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import silver
from echolake.models.features import feature_array, vectorize_features, linear_score
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.schemas import PATH_KEY

RECENT_HOURS = 4

# Fallback probability when there is no training data.
PRIOR_SHARE = 0.05
# Pseudocount of healthy hours per path, so that one failure doesn't dominate its failure rate.
_PRIOR_HOURS = 4
# A failure is isolated if at most this fraction of each endpoint's other paths also failed.
_MAX_SHARED = 0.4


def build_examples(pings: DataFrame) -> DataFrame:
    """Build a row per path and hour with a ``failed`` label and ``features`` from earlier hours."""
    event_time = F.col("event_timestamp")
    is_failed = F.col("is_failed") == 1
    path_hours = materialize(
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .groupBy("hour", *PATH_KEY)
        .agg(
            F.count("*").alias("pings"),
            F.max("is_failed").alias("failed"),
            F.avg("is_failed").alias("failed_share"),
            F.max(F.when(is_failed, event_time))
            .eqNullSafe(F.max(event_time))
            .alias("ended_down"),
        )
    )
    enriched = path_hours
    for endpoint in PATH_KEY:
        enriched = lookup_join(
            enriched,
            _endpoint_failure_hours(path_hours, endpoint),
            [endpoint, "hour"],
            "left",
        )
    return enriched.select(
        "hour", *PATH_KEY, "failed", feature_array(_build_features())
    )


def predict_failures(pings: DataFrame, cutoff: int) -> DataFrame:
    """Fit a logistic regression to the hours before ``cutoff``, and score all later ones."""
    examples = materialize(build_examples(pings))
    is_training = F.col("hour") * epoch.SECONDS_PER_HOUR < cutoff
    training = examples.where(is_training)
    scoring = examples.where(~is_training)
    probability = F.lit(PRIOR_SHARE)
    if not training.isEmpty():
        estimator = LogisticRegression(
            labelCol="failed",
            weightCol="count",
            family="binomial",
            regParam=1e-3,
            tol=1e-4,
        )
        # Many healthy hours have identical features, so collapse duplicates into one weighted row.
        weighted = materialize(training.groupBy("failed", "features").count())
        model = estimator.fit(vectorize_features(weighted))
        probability = 1 / (
            1 + F.exp(-linear_score(model.coefficients.toArray(), model.intercept))
        )
    return scoring.select(
        epoch.hour_start(F.col("hour")).alias("hour_start"),
        *PATH_KEY,
        F.col("failed").cast("boolean"),
        probability.alias("probability"),
    )


def _endpoint_failure_hours(path_hours: DataFrame, endpoint: str) -> DataFrame:
    """Return the hours in which a probe or destination has shared or recent failures.

    ``<endpoint>_shared`` flags hours in which many of its paths failed. ``<endpoint>_was_down`` is
    the smoothed fraction of its paths whose last ping in the previous hour failed.
    """
    previous_hour = Window.partitionBy(endpoint).orderBy("hour").rangeBetween(-1, -1)
    is_shared = F.sum("failed") - 1 > _MAX_SHARED * (F.count("*") - 1)
    return (
        path_hours.groupBy(endpoint, "hour")
        .agg(
            is_shared.alias(f"{endpoint}_shared"),
            (F.count_if("ended_down") / (F.count("*") + 1)).alias("down_share"),
        )
        .withColumn(f"{endpoint}_was_down", F.max("down_share").over(previous_hour))
        .where(f"{endpoint}_shared OR {endpoint}_was_down > 0")
        .drop("down_share")
    )


def _build_features() -> list[Column]:
    path_window = Window.partitionBy(*PATH_KEY).orderBy("hour")
    history_window = path_window.rowsBetween(Window.unboundedPreceding, -1)

    def historical_rate(condition: Column) -> Column:
        return F.count_if(condition).over(history_window) / (
            F.count("*").over(history_window) + _PRIOR_HOURS
        )

    def ended_down(offset: int) -> Column:
        return F.lag(F.col("ended_down").cast("int"), offset).over(path_window)

    is_isolated_failure = F.expr(
        "failed = 1 AND (prb_id_shared OR dst_addr_shared) IS NOT TRUE"
    )
    endpoint_down_rates = [F.col(f"{endpoint}_was_down") for endpoint in PATH_KEY]
    return [
        historical_rate(is_isolated_failure),
        historical_rate(F.col("failed") == 1) ** 2,
        F.log(F.avg("pings").over(path_window.rowsBetween(-RECENT_HOURS, -1))),
        F.lag("failed_share").over(path_window),
        ended_down(1),
        ended_down(1) * ended_down(2),
        ended_down(1) * ended_down(2) * ended_down(3),
        ended_down(1) * F.lag(is_isolated_failure.cast("int")).over(path_window),
        *endpoint_down_rates,
        *[ended_down(1) * rate for rate in endpoint_down_rates],
    ]
