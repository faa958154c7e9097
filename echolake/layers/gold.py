"""Gold layer: a star schema of three dimensions and an hourly fact table, built from silver pings.

Dimensions contain every observed attribute combination, so a probe or destination can have
multiple rows. Deduplicate a dimension on the join key before joining it to the fact table.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake import schemas
from echolake.functions import epoch
from echolake.layers import silver
from echolake.schemas import PATH_KEY
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse

DIM_PROBE = TableSpec("gold_dim_probe", schemas.DIM_PROBE)
DIM_DESTINATION = TableSpec("gold_dim_destination", schemas.DIM_DESTINATION)
DIM_DATETIME = TableSpec("gold_dim_datetime", schemas.DIM_DATETIME)
FACT = TableSpec("gold_fact_network_quality", schemas.FACT_NETWORK_QUALITY)

FACT_KEY = ("datetime_key", *PATH_KEY)

# Six-hour periods, starting at midnight.
DAY_PERIODS = ("night", "morning", "afternoon", "evening")

# Sums and counts for the fact table's averages. Corrupt reply counts produce positive or negative
# losses in the hundreds of millions, so integer and fractional parts are summed separately to
# preserve floating-point precision.
SUM_EXPRESSIONS = {
    "latency_sum": "avg_latency_ms",
    "size_sum": "double(size)",
    "whole_loss_sum": "rint(packet_loss)",
    "part_loss_sum": "packet_loss - rint(packet_loss)",
}
COUNT_COLUMNS = {
    "latency_count": "avg_latency_ms",
    "size_count": "size",
    "loss_count": "packet_loss",
}


def dim_probe(pings: DataFrame) -> DataFrame:
    """Return distinct probe, source address and software version combinations, including nulls."""
    return pings.select(*DIM_PROBE.schema.names).distinct()


def dim_destination(pings: DataFrame) -> DataFrame:
    """Return distinct combinations of resolved address, protocol and IP version."""
    resolved_pings = pings.where(F.col("dst_addr").isNotNull())
    return resolved_pings.select(*DIM_DESTINATION.schema.names).distinct()


def dim_datetime(pings: DataFrame) -> DataFrame:
    """Return one row for each hour that has pings.

    Pings without a valid timestamp share a row that is null except for ``day_period``, which
    defaults to ``evening``.
    """
    event_timestamp = F.col("event_timestamp")
    date = F.col("event_date").cast("date")
    hour = F.when(
        epoch.is_valid_epoch(event_timestamp),
        epoch.period_number(event_timestamp, epoch.SECONDS_PER_HOUR),
    )
    day_period = F.get(F.lit(list(DAY_PERIODS)), (F.col("event_hour") / 6).cast("int"))
    return _with_datetime_columns(
        pings.select(hour.alias("hour")).distinct()
    ).withColumns(
        {
            "event_year": F.year(date),
            "event_month": F.month(date),
            "event_day": F.dayofmonth(date),
            "day_period": F.coalesce(day_period, F.lit(DAY_PERIODS[-1])),
        }
    )


def aggregate_quality_totals(pings: DataFrame) -> DataFrame:
    """Compute counts, sums and min/max latency per hour and path.

    Unlike averages, these aggregates can be rolled up later.
    """
    return _with_datetime_columns(
        silver.with_valid_event_time(silver.filter_complete_paths(pings))
        .groupBy("hour", *PATH_KEY)
        .agg(
            F.count("*").alias("total_measurements"),
            F.sum("is_success").alias("successful_measurements"),
            F.sum("is_failed").alias("failed_measurements"),
            F.min("min_latency_ms").alias("min_latency_ms"),
            F.max("max_latency_ms").alias("max_latency_ms"),
            *[
                F.sum(F.expr(expression)).alias(name)
                for name, expression in SUM_EXPRESSIONS.items()
            ],
            *[F.count(column).alias(name) for name, column in COUNT_COLUMNS.items()],
        )
    ).drop("event_hour")


def with_rates(totals: DataFrame) -> DataFrame:
    """Add averages and rates to the output of :func:`aggregate_quality_totals`."""
    total = F.col("total_measurements")
    return totals.withColumns(
        {
            "avg_latency_ms": F.try_divide("latency_sum", "latency_count"),
            "avg_packet_loss": F.try_divide(
                F.expr("whole_loss_sum + part_loss_sum"), "loss_count"
            ),
            "avg_packet_size": F.try_divide("size_sum", "size_count"),
            "availability_rate": F.col("successful_measurements") / total,
            "failure_rate": F.col("failed_measurements") / total,
        }
    )


def network_quality(pings: DataFrame) -> DataFrame:
    """Build hourly availability, latency, loss and packet size facts per probe and destination."""
    return with_rates(aggregate_quality_totals(pings)).select(*FACT.schema.names)


DIMENSION_BUILDERS = {
    DIM_PROBE: dim_probe,
    DIM_DESTINATION: dim_destination,
    DIM_DATETIME: dim_datetime,
}
STAR_SCHEMA_BUILDERS = DIMENSION_BUILDERS | {FACT: network_quality}


def refresh(warehouse: Warehouse) -> None:
    """Rebuild all four tables from one silver snapshot, even during concurrent streaming writes."""
    source = warehouse.table(silver.TABLE)
    if not source.exists:
        raise LookupError(f"There is no table {source.name} to build gold from.")
    pings = source.read()
    writes = [
        partial(warehouse.table(spec).replace, build(pings))
        for spec, build in STAR_SCHEMA_BUILDERS.items()
    ]
    run_concurrently(warehouse.spark, writes)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the four gold tables."""
    counts = [
        warehouse.table(spec)
        .read()
        .select(F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
        for spec in STAR_SCHEMA_BUILDERS
    ]
    return reduce(DataFrame.unionByName, counts)


def _with_datetime_columns(df: DataFrame) -> DataFrame:
    """Replace ``hour`` with datetime columns, computed once per group rather than per ping.

    The key is the date and unpadded hour, e.g. ``2025-01-01-5``, so it does not sort by time.
    """
    hour_start = F.col("hour") * epoch.SECONDS_PER_HOUR
    date = epoch.format_date(hour_start)
    hour = epoch.hour_of_day(hour_start)
    key = F.concat(date, F.lit("-"), hour.cast("string"))
    datetime_columns = {"datetime_key": key, "event_date": date, "event_hour": hour}
    return df.withColumns(datetime_columns).drop("hour")
