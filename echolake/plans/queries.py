"""Queries that run a pipeline over a data directory in a scratch deployment and return its output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.layers import bronze, gold, silver
from echolake.maintenance import migration
from echolake.plans import medallion
from echolake.plans.settings import Settings
from echolake.session import scratch_folder
from echolake.sources.datasets import MEASUREMENTS, MESSAGES
from echolake.sources.warehouse import Warehouse, scratch_database


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and consume the log into bronze."""
    settings = _scratch_settings(spark, data_dir)
    medallion.ingest(spark, settings)
    return settings.warehouse(spark).table(bronze.TABLE).read()


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed through all layers and return the fact table."""
    settings = _scratch_settings(spark, data_dir)
    medallion.run_layers(spark, settings)
    return settings.warehouse(spark).table(gold.FACT).read()


def bronze_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver, drop and rebuild both by replaying the log, and summarise them."""
    warehouse = Warehouse.scratch(spark)
    messages = MESSAGES.stream(spark, data_dir)
    medallion.catch_up(messages, warehouse)
    medallion.catch_up(messages, warehouse, fresh=True)
    return _describe_layer("bronze", warehouse.table(bronze.TABLE).read()).unionByName(
        _describe_layer("silver", warehouse.table(silver.TABLE).read())
    )


def warehouse_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers, migrate them to a second database as ORC, and describe the verified copy."""
    settings = _scratch_settings(spark, data_dir)
    results = MEASUREMENTS.read(spark, data_dir)
    source = settings.warehouse(spark)
    source.table(silver.TABLE).replace(
        silver.to_silver(source.store(bronze.TABLE, results))
    )
    gold.refresh(source)

    catalog = spark.catalog.currentCatalog()
    database = scratch_database()
    target_settings = replace(
        settings, catalog=catalog, database=database, table_format="orc"
    )
    target = target_settings.warehouse(spark)
    counts = migration.migrate(source, target, count=True)
    return migration.describe(target, counts=counts)


def _scratch_settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings(
        scratch_folder(spark, "home"), feed_dir=data_dir, database=scratch_database()
    )


def _describe_layer(layer: str, results: DataFrame) -> DataFrame:
    return results.groupBy(F.lit(layer).alias("layer"), "measurement_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("prb_id").alias("probes"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )
