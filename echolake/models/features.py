"""Helpers to prepare features for MLlib and apply fitted models as column expressions.

Scoring with expressions avoids serialising models into tasks and allocating a vector per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array, filling nulls with 0."""
    imputed = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return F.array(*imputed).alias("features")


def vectorize_features(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array to an MLlib vector."""
    return examples.withColumn("features", array_to_vector("features"))


def linear_score(weights: Iterable[float], intercept: float) -> Column:
    """Return the dot product of ``weights`` and a row's ``features``, plus the intercept."""
    terms = [
        f"features[{index}] * double('{weight}')"
        for index, weight in enumerate(weights)
    ]
    return F.expr(" + ".join(terms)) + float(intercept)


def argmax(scores: Iterable[Column]) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    entries = [
        F.struct((-score).alias("order"), F.lit(position).alias("position"))
        for position, score in enumerate(scores)
    ]
    return F.array_min(F.array(*entries))["position"]
