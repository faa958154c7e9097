"""Row count reconciliation across layers and referential integrity checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions import epoch
from echolake.layers import bronze, feed, gold, silver
from echolake.schemas import PATH_KEY
from echolake.sources.warehouse import TableSpec

# Join key between each dimension and the fact table.
DIMENSION_JOIN_KEYS = {
    gold.DIM_PROBE: "prb_id",
    gold.DIM_DESTINATION: "dst_addr",
    gold.DIM_DATETIME: "datetime_key",
}

_PING_OUTCOMES = ("no_destination", "no_probe", "no_time", "fact_measurements")


def reconcile_layers(frames: DataFrame) -> DataFrame:
    """Per hour received, count frames reaching each layer and fact table exclusions by reason."""
    required_columns = [*PATH_KEY, "event_timestamp", "measurement_type"]
    results = bronze.with_decoded_columns(
        feed.validate_frames(frames), required_columns
    )
    outcome = (
        F.when(F.col("dst_addr").isNull(), "no_destination")
        .when(F.col("prb_id").isNull(), "no_probe")
        .when(epoch.is_valid_epoch(F.col("event_timestamp")), "fact_measurements")
        .otherwise("no_time")
    )
    hour = epoch.period_number(
        epoch.to_seconds(F.col("received_at")), epoch.SECONDS_PER_HOUR
    )
    return (
        results.withColumn("fate", F.when(silver.is_ping(), outcome))
        .groupBy(epoch.hour_start(hour).alias("received_hour"))
        .agg(
            F.count("*").alias("frames"),
            F.count_if("is_object").alias("bronze_rows"),
            F.count("fate").alias("silver_rows"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in _PING_OUTCOMES],
        )
    )


def audit_star_integrity(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Report unused rows, duplicate keys, orphan facts and join cardinality for each dimension.

    The join is never executed. Its cardinality is the sum of the per-key products of row counts.
    """
    audits = [
        _audit_dimension_join(fact, dimension, spec)
        for spec, dimension in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_dimension_join(
    fact: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    join_key = F.col(DIMENSION_JOIN_KEYS[spec])
    dim_count = F.col("members")
    fact_count = F.col("facts")

    def sum_counts(count: Column, condition: Column | None = None) -> Column:
        return F.coalesce(
            F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
        )

    return (
        fact.select(join_key, F.lit(True).alias("is_fact"))
        .unionAll(dimension.select(join_key, F.lit(False)))
        .groupBy(join_key)
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if(~F.col("is_fact")).alias("members"),
        )
        .select(
            F.lit(spec.name).alias("table_name"),
            sum_counts(dim_count).alias("dimension_rows"),
            sum_counts(dim_count, join_key.isNull()).alias("null_key_rows"),
            F.count_if(join_key.isNotNull() & (dim_count > 1)).alias("repeated_keys"),
            sum_counts(dim_count, join_key.isNull() | (fact_count == 0)).alias(
                "unused_rows"
            ),
            sum_counts(fact_count).alias("fact_rows"),
            sum_counts(fact_count, join_key.isNull() | (dim_count == 0)).alias(
                "orphan_fact_rows"
            ),
            sum_counts(dim_count * fact_count, join_key.isNotNull()).alias(
                "joined_rows"
            ),
        )
    )
