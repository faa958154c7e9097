"""Queries that profile the bronze table in a data directory, in full or by section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echolake import schemas
from echolake.operators.sampling import stratified_sample
from echolake.profiling import completeness, distributions, preview, report
from echolake.profiling.report import (
    PREVIEW_ORDER,
    PREVIEW_ROWS,
    TRANSPOSED_ROWS,
    TYPE_COLUMN,
)
from echolake.sources.datasets import COMMITS, MEASUREMENTS
from echolake.sources.warehouse import TableSpec, Warehouse

SAMPLE = TableSpec("bronze_sample", schemas.BRONZE)
SAMPLE_ONE_IN = 100

# Numeric columns that hold measures, as opposed to IDs, versions and timestamps.
NUMERIC_COLUMNS = (
    "lts ttl size dup rcvd sent min_value max_value avg_value step".split()
)


def bronze_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile sections and return the null rate per measurement type and column."""
    sections = report.profile_bronze(
        MEASUREMENTS.read(spark, data_dir), Warehouse.scratch(spark)
    )
    return sections["profile_type_null_rates"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in the table's physical schema, with their positions and types."""
    return preview.list_columns(spark.read.parquet(MEASUREMENTS.path(data_dir)))


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows in a deterministic order."""
    return preview.head(MEASUREMENTS.read(spark, data_dir), PREVIEW_ORDER, PREVIEW_ROWS)


def profile_preview_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in long format, with one row per cell."""
    head_df = preview.head(
        MEASUREMENTS.read(spark, data_dir), PREVIEW_ORDER, TRANSPOSED_ROWS
    )
    return preview.transpose(head_df)


def profile_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measurement types, including null, by row count."""
    return completeness.group_sizes(_null_counts(spark, data_dir), TYPE_COLUMN)


def profile_null_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns by their percentage of missing values."""
    return completeness.null_percentages(_null_counts(spark, data_dir))


def profile_type_null_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least complete columns for each measurement type."""
    return completeness.null_extremes(_null_counts(spark, data_dir), TYPE_COLUMN)


def profile_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates per measurement type and column between new commits and historical data."""
    new_counts = completeness.null_counts(
        COMMITS.read(spark, data_dir).drop("committed_at"), TYPE_COLUMN
    )
    return completeness.null_drift(
        _null_counts(spark, data_dir), new_counts, TYPE_COLUMN
    )


def profile_numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column per measurement type with exact quartiles."""
    return distributions.numeric_summary(
        MEASUREMENTS.read(spark, data_dir), TYPE_COLUMN, NUMERIC_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count per measurement type and column."""
    return distributions.cardinalities(MEASUREMENTS.read(spark, data_dir), TYPE_COLUMN)


def bronze_sample_extract(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write a reproducible one percent random sample, stratified by measurement type."""
    sample = stratified_sample(
        MEASUREMENTS.read(spark, data_dir), TYPE_COLUMN, SAMPLE_ONE_IN, seed
    )
    return Warehouse.scratch(spark).store(SAMPLE, sample)


def _null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.null_counts(MEASUREMENTS.read(spark, data_dir), TYPE_COLUMN)
