"""Maintenance jobs that build a table from a data directory in a scratch warehouse and update it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.functions.expressions import isin_null_safe
from echolake.layers import bronze
from echolake.maintenance import backfill, dedup, probes, retention, star
from echolake.operators.joins import lookup_join
from echolake.sources.datasets import COMMITS, MEASUREMENTS
from echolake.sources.warehouse import Warehouse

# 2024-12-31 00:00 UTC.
DEFAULT_CUTOFF = 1_735_603_200


def bronze_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, then upsert the new commits so that resent results count once."""
    warehouse = Warehouse.scratch(spark)
    dedup.build(warehouse, MEASUREMENTS.read(spark, data_dir))
    dedup.merge_commits(warehouse, COMMITS.read(spark, data_dir))
    return dedup.read(warehouse)


def gold_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table, then merge the new commits into it."""
    warehouse = Warehouse.scratch(spark)
    star.build_fact(warehouse, MEASUREMENTS.read(spark, data_dir))
    star.merge_fact(warehouse, COMMITS.read(spark, data_dir))
    return star.read_fact(warehouse)


def gold_dimensions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three dimension tables, then count the members added by the new commits."""
    warehouse = Warehouse.scratch(spark)
    star.merge_dimensions(warehouse, MEASUREMENTS.read(spark, data_dir))
    return star.merge_dimensions(warehouse, COMMITS.read(spark, data_dir))


def probe_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current probes, then upsert the new commits."""
    warehouse = Warehouse.scratch(spark)
    probes.build(warehouse, MEASUREMENTS.read(spark, data_dir))
    probes.merge_commits(warehouse, COMMITS.read(spark, data_dir))
    return probes.read(warehouse)


def silver_ping_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date-partitioned silver, backfill the new commits, and compare before and after."""
    warehouse = Warehouse.scratch(spark)
    results = MEASUREMENTS.read(spark, data_dir)
    appended = COMMITS.read(spark, data_dir).drop("committed_at")
    backfill.build(warehouse, results)
    before_df = warehouse.table(backfill.TABLE).read()
    rewritten_dates = backfill.backfill(
        warehouse, results.unionByName(appended), appended
    )
    after_df = warehouse.table(backfill.TABLE).read()

    counts_before = before_df.groupBy("event_date").agg(
        F.count("*").alias("rows_before")
    )
    totals_after = after_df.groupBy("event_date").agg(
        F.count("*").alias("rows_after"),
        F.sum("is_success").alias("successful_measurements"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
    )
    return lookup_join(totals_after, counts_before, ["event_date"], "left").select(
        "event_date",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        isin_null_safe(F.col("event_date"), rewritten_dates)
        .eqNullSafe(True)
        .alias("rewritten"),
        "successful_measurements",
        "avg_latency_ms",
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Partition bronze by date, archive results older than the cutoff, and summarize both tables."""
    warehouse = Warehouse.scratch(spark)
    retention.build_history(warehouse, MEASUREMENTS.read(spark, data_dir))
    retention.expire(warehouse, cutoff)
    live = warehouse.table(bronze.TABLE).read().withColumn("location", F.lit("live"))
    archived = retention.read_archive(warehouse).withColumn(
        "location", F.lit("archive")
    )
    return (
        live.unionByName(archived.drop("event_date"))
        .groupBy("location", "measurement_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
    )
