"""Audits of message payload fields and the values lost to lenient decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions.expressions import let
from echolake.functions.json_values import coerce, json_type
from echolake.layers import bronze
from echolake.operators.lineage import with_computed
from echolake.schemas import STRING
from echolake.session import configure


def count_field_outcomes(messages: DataFrame) -> DataFrame:
    """Count how often each declared field is absent, JSON null, decoded or unusable."""
    declared_fields = F.lit(list(bronze.SOURCE_FIELDS.values()))
    decoded_exprs = [
        f"nvl2(`{column}`, '{field}', NULL)"
        for column, field in bronze.SOURCE_FIELDS.items()
    ]
    undecoded_fields = F.array_except(
        declared_fields, F.expr(f"array({', '.join(decoded_exprs)})")
    )
    # A field is "lost" if it is present but decodes to null. Only those messages are parsed again.
    json_null_fields = let(
        _parse_fields(F.col("msg_value")),
        lambda fields: F.filter("lost", lambda name: F.is_variant_null(fields[name])),
    )
    pattern_counts = (
        bronze.decode(messages)
        .select("msg_value", undecoded_fields.alias("undecoded"))
        .withColumn(
            "lost", F.array_intersect("undecoded", F.json_object_keys("msg_value"))
        )
        .groupBy(
            "undecoded",
            "lost",
            F.when(F.size("lost") > 0, json_null_fields).alias("nulls"),
        )
        .count()
    )
    # Add a zero-count row so that every field appears even when the log is empty.
    placeholder = messages.sparkSession.range(1).toDF("count")

    def count_in(array_column: str) -> Column:
        return F.sum(
            F.when(
                F.array_contains(array_column, F.col("member")), F.col("count")
            ).otherwise(0)
        )

    return (
        pattern_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("member", F.explode(declared_fields))
        .groupBy("member")
        .agg(
            (count_in("undecoded") - count_in("lost")).alias("absent"),
            count_in("nulls").alias("json_null"),
            (F.sum("count") - count_in("undecoded")).alias("decoded"),
            (count_in("lost") - count_in("nulls")).alias("unusable"),
        )
    )


def build_field_inventory(messages: DataFrame) -> DataFrame:
    """List top-level fields and JSON types per measurement type, with their publish time range."""
    configure(messages.sparkSession)
    measurement_type = coerce(
        F.col("members")[bronze.SOURCE_FIELDS["measurement_type"]], STRING
    )
    return (
        with_computed(messages, "members", _parse_fields(F.col("msg_value")))
        .withColumn("measurement_type", measurement_type)
        .select(
            "measurement_type",
            "published_at",
            F.explode("members").alias("member", "value"),
        )
        .groupBy(
            "measurement_type", "member", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.col("member").isin(*bronze.SOURCE_FIELDS.values()).alias("declared"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )


def _parse_fields(payload: Column) -> Column:
    return F.try_parse_json(payload).try_cast("map<string, variant>")
