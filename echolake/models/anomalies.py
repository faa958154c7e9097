"""Multivariate anomaly scoring of hourly latency, packet loss and TTL for each path.

Each signal is first centred on its path's median. One multivariate normal distribution is fitted
to these deviations across all paths, and the score is the Mahalanobis distance from it. Correlated
signals therefore contribute less when they deviate together.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import silver
from echolake.operators.lineage import materialize
from echolake.schemas import PATH_KEY

# Minimum meaningful deviation per signal: 5 percent of latency, 5 percent packet loss, half a hop.
# Without a floor, a signal with near-zero variance would dominate the score.
NOISE_FLOORS = {"latency": 0.05, "loss": 0.05, "ttl": 0.5}

# Anomaly threshold. About 1 in 65,000 normal hours exceeds this distance.
ANOMALY_SCORE = 5.0

# Number of covariance fits. Each one excludes the outliers of the previous fit.
_FITS = 2

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


def score_path_hours(pings: DataFrame) -> DataFrame:
    """Return the signals and ``score`` per path and hour, plus each anomaly's dominant signal."""
    path_hours = materialize(_compute_deviations(pings))
    covariance = _initial_robust_covariance(path_hours)
    for _ in range(_FITS):
        covariance = _estimate_covariance(
            path_hours.where(_mahalanobis_distance(covariance) <= ANOMALY_SCORE)
        )

    stddevs = dict(
        zip(NOISE_FLOORS, np.sqrt(np.diag(covariance)).tolist(), strict=True)
    )
    max_deviation = F.greatest(
        *[
            F.struct((F.abs(name) / stddev).alias("size"), F.lit(name).alias("signal"))
            for name, stddev in stddevs.items()
        ]
    )
    is_anomaly = F.col("score") > ANOMALY_SCORE
    return path_hours.withColumn("score", _mahalanobis_distance(covariance)).select(
        epoch.hour_start(F.col("hour")).alias("hour_start"),
        *PATH_KEY,
        "pings",
        "latency_ms",
        "packet_loss",
        "reply_ttl",
        "score",
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, max_deviation["signal"]).alias("main_signal"),
    )


def _compute_deviations(pings: DataFrame) -> DataFrame:
    """Compute each hourly signal's deviation from its path's median.

    A missing signal, such as latency in an hour with no replies, gets a deviation of 0.
    """
    path_hours = (
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .groupBy("hour", *PATH_KEY)
        .agg(
            F.count("*").alias("pings"),
            F.avg(silver.latency()).alias("latency_ms"),
            F.avg("packet_loss").alias("packet_loss"),
            F.avg(F.when(F.col("rcvd") > 0, F.col("ttl"))).alias("reply_ttl"),
            F.avg(F.log1p(silver.latency())).alias("log_latency"),
        )
    )
    path_window = Window.partitionBy(*PATH_KEY)
    signals = {"latency": "log_latency", "loss": "packet_loss", "ttl": "reply_ttl"}
    deviations = {
        name: F.col(column) - F.median(column).over(path_window)
        for name, column in signals.items()
    }
    return path_hours.withColumns(deviations).fillna(0.0, list(signals))


def _initial_robust_covariance(path_hours: DataFrame) -> np.ndarray:
    """Estimate a diagonal covariance matrix from each signal's MAD.

    Outages would inflate the sample variance enough to mask themselves.
    """
    mads = path_hours.select(
        [F.approx_percentile(F.abs(name), 0.5) for name in NOISE_FLOORS]
    ).first()
    stddevs = _MAD_TO_STDDEV * np.nan_to_num(np.array(mads, dtype=float))
    return np.diag(stddevs**2 + np.array(list(NOISE_FLOORS.values())) ** 2)


def _estimate_covariance(path_hours: DataFrame) -> np.ndarray:
    products = [
        F.avg(F.col(left) * F.col(right))
        for left in NOISE_FLOORS
        for right in NOISE_FLOORS
    ]
    moments = np.nan_to_num(np.array(path_hours.select(*products).first(), dtype=float))
    floors = np.array(list(NOISE_FLOORS.values()))
    return moments.reshape(len(floors), -1) + np.diag(floors**2)


def _mahalanobis_distance(covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance as the Euclidean norm of the PCA-whitened deviations."""
    variances, axes = np.linalg.eigh(covariance)
    min_variance = min(NOISE_FLOORS.values()) ** 2
    whitening = (axes / np.sqrt(np.maximum(variances, min_variance))).T.tolist()
    projections = [
        reduce(
            add,
            [
                weight * F.col(name)
                for weight, name in zip(axis, NOISE_FLOORS, strict=True)
            ],
        )
        for axis in whitening
    ]
    return reduce(F.hypot, projections)
