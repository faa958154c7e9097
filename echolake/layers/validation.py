"""Stricter silver validation that quarantines incomplete or inconsistent pings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake import schemas
from echolake.functions import epoch, ping
from echolake.layers import silver
from echolake.session import run_concurrently
from echolake.sources.warehouse import TableSpec, Warehouse

VALID_PINGS = TableSpec("silver_ping_valid", schemas.SILVER_PING)
QUARANTINE = TableSpec(
    "ping_quarantine", schemas.columns(schemas.BRONZE, reasons=schemas.STRING)
)


def rule_violations() -> Column:
    """Return a bronze ping's rule violations as a comma-separated string, empty if valid."""
    sent, received = F.col("sent"), F.col("rcvd")
    min_latency, avg_latency, max_latency = (
        ping.measured_latency(F.col(name))
        for name in ("min_value", "avg_value", "max_value")
    )
    has_all_latencies = (
        min_latency.isNotNull() & avg_latency.isNotNull() & max_latency.isNotNull()
    )
    violations = {
        "no_probe": F.col("prb_id").isNull(),
        "no_destination": _is_false_or_null(F.col("dst_addr") != ""),
        "bad_time": _is_false_or_null(epoch.is_valid_epoch(F.col("event_timestamp"))),
        "bad_family": _is_false_or_null(F.col("af").isin(4, 6)),
        "nothing_sent": _is_false_or_null(sent > 0),
        "bad_received": _is_false_or_null(received >= 0) | (received > sent),
        "missing_latency": (received > 0) & ~has_all_latencies,
        "phantom_latency": (received == 0)
        & F.coalesce(min_latency, avg_latency, max_latency).isNotNull(),
        "latency_order": has_all_latencies
        & ~avg_latency.between(min_latency, max_latency),
    }
    return F.concat_ws(
        ",", *[F.when(condition, rule) for rule, condition in violations.items()]
    )


def validate_pings(bronze_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the valid and quarantine tables, routing each ping to exactly one of them."""
    validated_pings = bronze_df.where(silver.is_ping()).withColumn(
        "reasons", rule_violations()
    )
    is_valid = F.col("reasons") == ""
    writes = [
        partial(
            warehouse.table(VALID_PINGS).replace,
            silver.to_silver(validated_pings.where(is_valid)),
        ),
        partial(warehouse.table(QUARANTINE).replace, validated_pings.where(~is_valid)),
    ]
    run_concurrently(warehouse.spark, writes)


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
