"""Silver tables for dns, http, sslcert and ntp results, each with type-specific detail columns.

A detail column is null unless its source field has the expected JSON type. The transforms require
no shuffle and all support streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.functions.expressions import built_once, let
from echolake.functions.json_values import as_integer, as_number, as_string
from echolake.layers import bronze
from echolake.schemas import BIGINT, DOUBLE, INT, STRING, VARIANT, columns
from echolake.sources.warehouse import TableSpec, Warehouse

_PASSTHROUGH_COLUMNS = ("msm_id", "prb_id", "event_timestamp")
_COMMON_SCHEMA = columns(
    log_partition=INT,
    log_offset=BIGINT,
    measurement_type=STRING,
    **dict.fromkeys(_PASSTHROUGH_COLUMNS, BIGINT),
    response_ms=DOUBLE,
)
_DETAIL_SCHEMAS = {
    "dns": columns(dns_answers=INT),
    "http": columns(http_uri=STRING, http_status=INT),
    "sslcert": columns(tls_version=STRING, cert_not_after=BIGINT),
    "ntp": columns(ntp_stratum=INT, ntp_offset_ms=DOUBLE),
}
TABLES = {
    service: TableSpec(
        f"silver_{service}", columns(_COMMON_SCHEMA, _DETAIL_SCHEMAS[service])
    )
    for service in _DETAIL_SCHEMAS
}

_PAYLOAD_FIELDS = dict.fromkeys(
    ("result", "rt", "uri", "ver", "cert", "stratum"), VARIANT
)


def decode_service_results(
    messages: DataFrame, measurement_types: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Decode results of the given types and add ``response_ms``, null if there was no response."""
    results = bronze.decode_types(
        messages, measurement_types, _PASSTHROUGH_COLUMNS, **_PAYLOAD_FIELDS
    )
    return results.withColumn("response_ms", _response_ms())


def to_silver(messages: DataFrame, measurement_type: str) -> DataFrame:
    """Decode messages into silver rows for one measurement type."""
    detail_columns = {
        name: _detail_columns()[name]
        for name in _DETAIL_SCHEMAS[measurement_type].names
    }
    return (
        decode_service_results(messages, [measurement_type])
        .withColumns(detail_columns)
        .to(TABLES[measurement_type].schema)
    )


def read_all(warehouse: Warehouse) -> DataFrame:
    """Union the four service tables, filling missing detail columns with null."""
    combined_df, *remaining_dfs = (
        warehouse.table(spec).read() for spec in TABLES.values()
    )
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


@built_once
def _response_ms() -> Column:
    measurement_type = F.col("measurement_type")
    return (
        F.when(
            measurement_type == "dns",
            _parse_duration(_get_nested_field("result", "$.rt")),
        )
        .when(
            measurement_type == "http",
            _parse_duration(_get_nested_field("result", "$[0].rt")),
        )
        .when(measurement_type == "sslcert", _parse_duration(F.col("rt")))
        .when(measurement_type == "ntp", _fastest_ntp_exchange()["rtt"] * 1000)
    )


@built_once
def _detail_columns() -> dict[str, Column]:
    return {
        "dns_answers": as_integer(_get_nested_field("result", "$.answers"), INT),
        "http_uri": as_string(F.col("uri")),
        "http_status": as_integer(_get_nested_field("result", "$[0].res"), INT),
        "tls_version": as_string(F.col("ver")),
        "cert_not_after": as_integer(
            _get_nested_field("cert", "$[0].not_after"), BIGINT
        ),
        "ntp_stratum": as_integer(F.col("stratum"), INT),
        "ntp_offset_ms": _fastest_ntp_exchange()["offset"] * 1000,
    }


def _get_nested_field(column_name: str, path: str) -> Column:
    return F.try_variant_get(column_name, path, "variant")


def _parse_duration(value: Column) -> Column:
    return let(as_number(value), lambda duration: F.when(duration >= 0, duration))


def _fastest_ntp_exchange() -> Column:
    """Return ``rtt`` and ``offset`` in seconds for the fastest NTP exchange (the first on ties)."""

    def parse_exchange(exchange: Column, index: Column) -> Column:
        rtt = _parse_duration(exchange["rtt"])
        offset = as_number(exchange["offset"])
        return F.when(
            rtt.isNotNull(), F.struct(rtt.alias("rtt"), index, offset.alias("offset"))
        )

    exchanges = F.col("result").try_cast("array<struct<rtt: variant, offset: variant>>")
    return F.array_min(F.transform(exchanges, parse_exchange))
