"""Running totals and row numbers over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.operators.joins import lookup_join


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``weight`` within each group of ``keys``.

    ``bucket`` splits a group into contiguous ranges and must be non-decreasing in ``order_by``.
    Buckets are sorted independently, so only their subtotals go to a single partition per group.
    """
    df = df.withColumn("_section", bucket)
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "_section")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_section",
            (
                F.sum("_size").over(group_window.orderBy("_section")) - F.col("_size")
            ).alias("_before"),
            F.sum("_size").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_section")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup_join(df, offsets, [*keys, "_section"])
        .withColumn(
            "running_total", F.col("_before") + F.sum(weight).over(cumulative_window)
        )
        .drop("_section", "_before")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``; see :func:`running_total`."""
    numbered = running_total(df, keys, bucket, order_by, F.lit(1))
    return numbered.drop("group_total").withColumnRenamed("running_total", output_col)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task deduplicates locally before the shuffle."""
    # Spark sorts fastest by its first sort key, and the hash distinguishes nearly all keys.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
