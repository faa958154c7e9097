"""Per-group value distributions and cardinalities for the columns of any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.functions.expressions import is_finite
from echolake.functions.sketches import distinct_sketch, merge_group, merged_estimate
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize, with_computed
from echolake.operators.quantiles import exact_quantiles
from echolake.profiling.completeness import is_missing

_SUMMARY_PERCENTILES = {
    "lowest": 0,
    "lower_quartile": 25,
    "median": 50,
    "upper_quartile": 75,
    "highest": 100,
}


def numeric_summary(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return counts, exact quartiles and mean of each column's finite values, sentinels included."""
    keys = [group_col, "column_name"]
    value = F.col("value")
    frequency = F.col("copies")
    value_counts = materialize(
        df.unpivot(
            group_col,
            [F.col(name).cast("double") for name in columns],
            "column_name",
            "value",
        )
        .where(is_finite(value))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    quartiles = exact_quantiles(
        value_counts, keys, "value", _SUMMARY_PERCENTILES, weight="copies"
    )
    totals = value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    summary = lookup_join(totals, quartiles, keys)
    return summary.select(
        *keys, "value_count", "negative_count", *_SUMMARY_PERCENTILES, "mean"
    )


def cardinalities(df: DataFrame, group_col: str) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count per group."""
    hashes = [F.when(~is_missing(field), F.xxhash64(field.name)) for field in df.schema]
    partial_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.get("items", position)).alias("values"),
            distinct_sketch(F.get("items", position)).alias("sketch"),
        )
        for position, name in enumerate(df.columns)
    ]
    # Precompute the hashes; inside the aggregation they would be evaluated in interpreted mode.
    return (
        with_computed(df, "items", F.array(*hashes))
        .groupBy(group_col, merge_group())
        .agg(F.array(*partial_aggs).alias("parts"))
        .select(group_col, F.inline("parts"))
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.least(merged_estimate("sketch"), F.sum("values")).alias(
                "distinct_values"
            ),
        )
    )
