"""Exact quantiles per group, without ever holding a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.operators.ranking import running_total

# Maximum group size, in rows, to sort in a single task.
TASK_ROWS = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
    max_rows_per_task: int = TASK_ROWS,
) -> DataFrame:
    """Return the keys, ``samples`` and one column per percentile for each group that has values.

    Of n sorted values, percentile p is the one at rank ceil(p * n / 100), without interpolation;
    0 gives the minimum. Nulls are ignored. ``weight`` names an optional frequency weight column.

    Groups are counted first, and those larger than ``max_rows_per_task`` use a distributed sort.
    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values = df.where(F.col(value_col).isNotNull()).select(
        *keys, value_col, frequency.alias("_copies")
    )

    def aggregate_quantiles(ranked: DataFrame) -> DataFrame:
        return ranked.groupBy(*keys).agg(
            F.sum("_copies").alias("samples"),
            *[
                _value_at_percentile(value_col, percentile).alias(name)
                for name, percentile in percentiles.items()
            ],
        )

    group_sizes = values.groupBy(*keys).count()
    hot_keys = materialize(
        group_sizes.where(F.col("count") > max_rows_per_task).drop("count")
    )
    small_groups = _rank_in_one_task(
        lookup_join(values, hot_keys, keys, "left_anti"), keys, value_col
    )
    large_groups = _rank_across_tasks(
        lookup_join(values, hot_keys, keys, "left_semi"), keys, value_col
    )
    return aggregate_quantiles(small_groups).unionByName(
        aggregate_quantiles(large_groups)
    )


def _value_at_percentile(value_col: str, percentile: int) -> Column:
    reaches_percentile = (
        F.col("running_total") * 100 >= F.col("group_total") * percentile
    )
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def _rank_in_one_task(
    values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("_copies")
    return values.withColumns(
        {
            "running_total": weight_sum.over(cumulative_window),
            "group_total": weight_sum.over(unbounded_window),
        }
    )


def _rank_across_tasks(
    values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate duplicate values, then compute running totals over range partitions.

    The partitions are evenly sized regardless of the value distribution.
    """
    value_counts = values.groupBy(*keys, value_col).agg(
        F.sum("_copies").alias("_copies")
    )
    # Range boundaries are sampled, so materialize the result to keep them stable.
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return running_total(
        partitioned, keys, F.col("_range"), [value_col], F.col("_copies")
    )
