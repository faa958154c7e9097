"""Column completeness metrics for any table, overall and per group.

Bronze mixes measurement types that populate different columns, so most of its nulls are expected
for their type. :func:`null_counts` takes one scan, and every report here is derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from echolake.operators.ranking import number_rows

EXTREME_COLUMNS = 10

# A column has drifted if its null rate changed by more than this many percentage points.
DRIFT_THRESHOLD_PERCENT = 2


def is_missing(field: StructField) -> Column:
    """Check whether a value is null or NaN. Empty strings and sentinels like -1 are not missing."""
    column = F.col(field.name)
    is_floating_point = isinstance(field.dataType, (DoubleType, FloatType))
    return column.isNull() | F.isnan(column) if is_floating_point else column.isNull()


def null_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``row_count`` and ``nulls``, a struct of missing counts per column."""
    count_exprs = [
        F.count_if(is_missing(field)).alias(field.name) for field in df.schema
    ]
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"), F.struct(*count_exprs).alias("nulls")
    )


def group_sizes(counts: DataFrame, group_col: str) -> DataFrame:
    """Rank the groups, including the null group, by descending row count."""
    sizes = counts.select(group_col, "row_count")
    ranked = number_rows(
        sizes, [], -F.col("row_count"), [F.asc_nulls_last(group_col)], "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def null_percentages(counts: DataFrame) -> DataFrame:
    """Rank the columns by descending percentage of missing values."""
    sums = [
        F.expr(f"coalesce(sum(nulls.`{name}`), 0) AS `{name}`")
        for name in _column_names(counts)
    ]
    totals = counts.agg(
        F.sum("row_count").alias("row_count"), F.struct(*sums).alias("nulls")
    )
    return totals.select(
        "row_count", F.posexplode(_sort_columns_by_nulls(counts, emptiest_first=True))
    ).select(
        "col.column_name",
        "col.null_count",
        (100.0 * F.col("col.null_count") / F.col("row_count")).alias("null_pct"),
        (F.col("pos") + 1).alias("position"),
    )


def null_rates(counts: DataFrame, group_col: str) -> DataFrame:
    """Return each column's null rate per group, excluding the null group."""
    rate = F.col("null_count") / F.col("row_count")
    return (
        _unpivot_null_counts(counts, group_col)
        .where(F.col(group_col).isNotNull())
        .withColumn("null_rate", rate)
    )


def null_extremes(
    counts: DataFrame, group_col: str, top_n: int = EXTREME_COLUMNS
) -> DataFrame:
    """Return the columns with the ``least`` and the ``most`` nulls in each non-null group."""
    rankings = F.create_map(
        F.lit("least"),
        _sort_columns_by_nulls(counts, emptiest_first=False),
        F.lit("most"),
        _sort_columns_by_nulls(counts, emptiest_first=True),
    )
    return (
        counts.where(F.col(group_col).isNotNull())
        .select(group_col, "row_count", F.explode(rankings).alias("side", "ranking"))
        .select("*", F.posexplode(F.slice("ranking", 1, top_n)))
        .select(
            group_col,
            "side",
            (F.col("pos") + 1).alias("position"),
            "col.column_name",
            (F.col("col.null_count") / F.col("row_count")).alias("null_rate"),
        )
    )


def null_drift(
    base_counts: DataFrame, new_counts: DataFrame, group_col: str
) -> DataFrame:
    """Compare each column's null rate per group between two tables and flag drift.

    A group present in only one table counts as drifted.
    """

    def unpivot_with_prefix(counts: DataFrame, prefix: str) -> DataFrame:
        renames = {"row_count": f"{prefix}_rows", "null_count": f"{prefix}_nulls"}
        return _unpivot_null_counts(counts, group_col).withColumnsRenamed(renames)

    count_cols = ("base_rows", "base_nulls", "new_rows", "new_nulls")
    combined = (
        unpivot_with_prefix(base_counts, "base")
        .unionByName(unpivot_with_prefix(new_counts, "new"), allowMissingColumns=True)
        .groupBy(group_col, "column_name")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols])
    )
    # Cross-multiply to compare the rates exactly. Use decimals, as the products can overflow 64 bits.
    base_rows, base_nulls, new_rows, new_nulls = (
        F.col(name).cast("decimal(16,0)") for name in count_cols
    )
    scaled_diff = F.abs(base_nulls * new_rows - new_nulls * base_rows)
    has_drifted = (base_rows * new_rows == 0) | (
        scaled_diff * 100 > base_rows * new_rows * DRIFT_THRESHOLD_PERCENT
    )
    return combined.select(
        group_col,
        "column_name",
        "base_rows",
        "new_rows",
        F.try_divide("base_nulls", "base_rows").alias("base_null_rate"),
        F.try_divide("new_nulls", "new_rows").alias("new_null_rate"),
        has_drifted.alias("drifted"),
    )


def _column_names(counts: DataFrame) -> list[str]:
    return counts.schema["nulls"].dataType.names


def _null_count_entries(counts: DataFrame) -> Column:
    names = _column_names(counts)
    pairs = F.arrays_zip(F.lit(names), F.array(*[f"nulls.`{name}`" for name in names]))
    return pairs.cast("array<struct<column_name: string, null_count: bigint>>")


def _unpivot_null_counts(counts: DataFrame, group_col: str) -> DataFrame:
    unpivoted = counts.select(
        group_col, "row_count", F.inline(_null_count_entries(counts))
    )
    return unpivoted.select(group_col, "column_name", "row_count", "null_count")


def _sort_columns_by_nulls(counts: DataFrame, emptiest_first: bool) -> Column:
    """Return an array of column entries sorted by null count, breaking ties by column name."""

    def add_sort_key(entry: Column) -> Column:
        null_count = entry["null_count"]
        return F.struct(
            (-null_count if emptiest_first else null_count).alias("order"),
            entry["column_name"].alias("column_name"),
            null_count.alias("null_count"),
        )

    return F.sort_array(F.transform(_null_count_entries(counts), add_sort_key))
