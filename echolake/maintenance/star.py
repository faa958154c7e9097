"""Incrementally update the star schema from new commits."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.layers import gold, silver
from echolake.maintenance.incremental import date_partitioned_spec, merge_once
from echolake.operators.joins import lookup_join
from echolake.schemas import BIGINT, DOUBLE, columns
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse

_SUMS = dict.fromkeys(gold.SUM_EXPRESSIONS, DOUBLE)
_COUNTS = dict.fromkeys([*gold.COUNT_COLUMNS, "merged_measurements"], BIGINT)

# The fact table's columns, plus the sums and counts needed to recompute its averages.
MERGED_FACT = date_partitioned_spec(
    "gold_fact_network_quality_merged",
    columns(gold.FACT.schema, **_SUMS, **_COUNTS),
    hour="datetime_key",
)


def build_fact(warehouse: Warehouse, results: DataFrame) -> None:
    """Rebuild the mergeable fact table from the given bronze rows."""
    fact_df = _build_fact_rows(results).withColumn("merged_measurements", F.lit(0))
    warehouse.table(MERGED_FACT).replace(fact_df)


def merge_fact(warehouse: Warehouse, commits: DataFrame) -> None:
    """Merge pings from new commits into the fact table by event hour, however late they arrive."""

    def aggregate_commits(pending: DataFrame) -> DataFrame:
        return _build_fact_rows(pending).withColumn(
            "merged_measurements", F.col("total_measurements")
        )

    merge_once(
        warehouse.table(MERGED_FACT), commits, aggregate_commits, _combine_fact_rows
    )


def read_fact(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, with ``merge_action`` showing how each row changed since the build."""
    merged_count = F.col("merged_measurements")
    action = (
        F.when(merged_count == 0, "unchanged")
        .when(merged_count == F.col("total_measurements"), "inserted")
        .otherwise("updated")
    )
    fact_df = warehouse.table(MERGED_FACT).read()
    return fact_df.select(*gold.FACT.schema.names, action.alias("merge_action"))


def merge_dimensions(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Insert new dimension members from bronze rows and return row counts per dimension.

    Missing dimension tables are created. Matching is null-safe, so the merge is idempotent and a
    retry after a failure inserts only the members that are still missing.
    """
    pings = silver.to_silver(results)

    def insert_new_members(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        existing = table.read()
        members = gold.DIMENSION_BUILDERS[spec](pings)
        table.append(lookup_join(members, existing, members.columns, "left_anti"))
        return _summarize_growth(spec.name, existing, table.read())

    summaries = run_concurrently(
        warehouse.spark,
        [partial(insert_new_members, spec) for spec in gold.DIMENSION_BUILDERS],
    )
    return reduce(DataFrame.unionByName, summaries)


def _build_fact_rows(results: DataFrame) -> DataFrame:
    return gold.with_rates(gold.aggregate_quality_totals(silver.to_silver(results)))


def _combine_fact_rows(parts: DataFrame) -> DataFrame:
    outcome_columns = (
        "total_measurements",
        "successful_measurements",
        "failed_measurements",
    )
    totals = parts.groupBy("event_date", *gold.FACT_KEY).agg(
        F.min("min_latency_ms").alias("min_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        *[F.sum(name).alias(name) for name in (*outcome_columns, *_SUMS, *_COUNTS)],
    )
    return gold.with_rates(totals)


def _summarize_growth(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compare row counts. ``before_df`` is a snapshot of the files present when it was opened."""
    flags = before_df.select(F.lit(True).alias("old")).unionAll(
        after_df.select(F.lit(False))
    )
    rows_before = F.count_if("old")
    rows_after = F.count_if(~F.col("old"))
    return flags.select(
        F.lit(table_name).alias("table_name"),
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
    )
