"""Maintain one current-state row per probe. Late-arriving results never overwrite newer values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.layers import silver
from echolake.maintenance.incremental import merge_once
from echolake.schemas import BIGINT, INT, STRING, columns
from echolake.sources.warehouse import TableSpec, Warehouse

# Unpartitioned, because each merge updates nearly every probe.
TABLE = TableSpec(
    "probe_current",
    columns(
        prb_id=BIGINT,
        first_seen=BIGINT,
        last_seen=BIGINT,
        results=BIGINT,
        fw=INT,
        mver=STRING,
        src_public_ip=STRING,
    ),
)

_ATTRIBUTES = ("fw", "mver", "src_public_ip")


def current_probes(results: DataFrame) -> DataFrame:
    """Return each probe's first and last seen times, result count and latest attributes."""
    spans = (
        silver.with_valid_event_time(results)
        .where(F.col("prb_id").isNotNull())
        .groupBy("prb_id", *_ATTRIBUTES)
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count("*").alias("results"),
        )
    )
    return _aggregate_per_probe(spans)


def build(warehouse: Warehouse, results: DataFrame) -> None:
    """Overwrite the table with the probes from the given bronze rows."""
    warehouse.table(TABLE).replace(current_probes(results))


def merge_commits(warehouse: Warehouse, commits: DataFrame) -> None:
    """Upsert the probes from new commits."""
    merge_once(warehouse.table(TABLE), commits, current_probes, _aggregate_per_probe)


def read(warehouse: Warehouse) -> DataFrame:
    """Read the current row for each probe."""
    return warehouse.table(TABLE).read()


def _aggregate_per_probe(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("prb_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("results").alias("results"),
            F.max(F.struct("last_seen", *_ATTRIBUTES)).alias("latest"),
        )
        .select("prb_id", "first_seen", "results", "latest.*")
    )
