"""Cluster probes by connection quality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions import ping
from echolake.layers import silver
from echolake.models.features import (
    argmax,
    feature_array,
    vectorize_features,
    linear_score,
)
from echolake.operators.lineage import materialize
from echolake.operators.quantiles import exact_quantiles

NUM_CLUSTERS = 4
MIN_LATENCIES = 10

# Features are standardised to mean 0 and variance 1. Clusters are ordered by the first feature.
FEATURES = ("log1p(median_ms)", "log1p(min_ms)", "availability_rate", "lossy_rate")

# Maximum k-means runs. It restarts if a cluster is empty or too much variance is unexplained.
_MAX_INITIALIZATIONS = 5
_TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.55


def build_probe_profiles(pings: DataFrame) -> DataFrame:
    """Compute latency, availability and lossy-ping rate for probes with enough latency samples."""
    pings = pings.where(F.col("prb_id").isNotNull())
    percentiles = {"min_ms": 0, "median_ms": 50}
    latencies = exact_quantiles(
        silver.with_latency(pings), ["prb_id"], "latency_ms", percentiles
    )
    rates = pings.groupBy("prb_id").agg(
        F.avg("is_success").alias("availability_rate"),
        F.avg(ping.flag(F.expr("0 < rcvd AND rcvd < sent"))).alias("lossy_rate"),
    )
    return (
        latencies.where(F.col("samples") >= MIN_LATENCIES)
        .drop("samples")
        .join(rates, "prb_id")
    )


def classify_probes(pings: DataFrame) -> DataFrame:
    """Return each probe's profile with its k-means ``cluster``. Cluster 0 is the fastest."""
    profiles = materialize(build_probe_profiles(pings))
    features = [F.expr(feature) for feature in FEATURES]
    num_probes, *moments = profiles.select(
        F.count("*"),
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features],
    ).first()
    feature_stats = zip(features, moments, strict=True)
    scaled = [
        (feature - mean) / stddev for feature, (mean, stddev) in feature_stats if stddev
    ]
    if not scaled:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.select("*", feature_array(scaled))
    return points.withColumn(
        "cluster", _fit_kmeans(points, num_probes * len(scaled))
    ).drop("features")


def _fit_kmeans(points: DataFrame, total_sum_of_squares: float) -> Column:
    """Fit k-means with restarts, and return each point's nearest centroid index in the best fit."""
    fits = {}
    for seed in range(_MAX_INITIALIZATIONS):
        estimator = KMeans(
            k=NUM_CLUSTERS, seed=seed, initSteps=2 + seed, maxIter=50, tol=1e-3
        )
        model = estimator.fit(vectorize_features(points))
        centroids = sorted(model.clusterCenters(), key=tuple)
        cluster_id = argmax(
            linear_score(centroid, -centroid @ centroid / 2) for centroid in centroids
        )
        num_empty_clusters = NUM_CLUSTERS - points.select(cluster_id).distinct().count()
        fits[num_empty_clusters, model.summary.trainingCost / total_sum_of_squares] = (
            cluster_id
        )
        if min(fits) <= (0, _TARGET_UNEXPLAINED_VARIANCE_RATIO):
            break
    return fits[min(fits)]
