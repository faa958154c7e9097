"""Infer missing measurement types of bronze rows from which columns are non-null."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.layers import bronze
from echolake.models.features import (
    argmax,
    feature_array,
    vectorize_features,
    linear_score,
)
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize, with_computed

TYPES = ("ping", "traceroute", "dns", "http", "sslcert", "ntp")
PROTOCOLS = ("ICMP", "UDP", "TCP")
HOLD_OUT_ONE_IN = 10

# Exclude the measurement name because it would leak the label.
_FEATURE_COLUMNS = [
    name for name in bronze.COLUMNS if name not in ("measurement_type", "msm_name")
]
_BINARY_FEATURES = [f"`{name}` IS NOT NULL" for name in _FEATURE_COLUMNS] + [
    f"proto <=> '{p}'" for p in PROTOCOLS
]


def predict_types(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to ``targets``, using naive Bayes trained on ``labelled``.

    Some types populate the same columns, so a type's prior is its labelled row count in the same
    measurement plus its fraction of all labelled rows. Unseen measurements use the fraction alone.
    """
    type_col = F.col("measurement_type")
    counts = materialize(
        labelled.groupBy(
            type_col, "msm_id", _feature_bitmask().alias("pattern")
        ).count()
    )
    classes = sorted(counts.agg(F.collect_set(type_col)).first()[0])
    if len(classes) < 2:
        return targets.withColumn("predicted_type", F.lit((classes or TYPES)[0]))

    features = feature_array(
        F.expr(f"getbit(pattern, {bit})") for bit in range(len(_BINARY_FEATURES))
    )
    label = F.array_position(F.lit(classes), type_col) - 1
    training = vectorize_features(
        counts.select(label.alias("label"), features, "count")
    )
    model = NaiveBayes(modelType="bernoulli", weightCol="count").fit(training)

    log_present = model.theta.toArray()
    log_absent = np.log1p(-np.exp(log_present))
    scores = [
        linear_score(log_present[index] - log_absent[index], log_absent[index].sum())
        + F.log(F.coalesce(F.get("siblings", index), F.lit(0)) + global_prior)
        for index, global_prior in enumerate(np.exp(model.pi.toArray()).tolist())
    ]
    class_counts = counts.groupBy("msm_id").agg(
        F.array(
            *[F.sum(F.when(type_col == name, F.col("count"))) for name in classes]
        ).alias("siblings")
    )
    enriched = lookup_join(
        with_computed(targets, "pattern", _feature_bitmask()),
        class_counts,
        ["msm_id"],
        "left",
    )
    prediction = F.get(F.lit(classes), argmax(scores)).alias("predicted_type")
    return with_computed(enriched, "features", features).select(
        *targets.columns, prediction
    )


def infer_types(results: DataFrame) -> DataFrame:
    """Predict types for unlabelled rows, and for a tenth of labelled rows held out to validate."""
    type_col = F.col("measurement_type")
    is_labelled = type_col.isin(*TYPES)
    is_held_out = (F.col("event_timestamp") % HOLD_OUT_ONE_IN).eqNullSafe(0)
    predictions = predict_types(
        results.where(is_labelled & ~is_held_out),
        results.where(type_col.isNull() | (is_labelled & is_held_out)),
    )
    return predictions.select(
        "msm_id", "prb_id", "event_timestamp", type_col, "predicted_type"
    )


def _feature_bitmask() -> Column:
    """Pack a row's binary features into a bitmask, which is a cheap grouping key."""
    bits = [
        f"shiftleft(bigint({feature}), {bit})"
        for bit, feature in enumerate(_BINARY_FEATURES)
    ]
    return F.expr(" | ".join(bits))
