"""Bronze layer: measurement results of all types, leniently decoded into 23 columns.

Messages that are not JSON objects are dropped. Missing or invalid fields become null and the row
is kept. Field names are case-sensitive, and the last value is used for duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from echolake import schemas
from echolake.functions import epoch
from echolake.functions.expressions import built_once
from echolake.functions.json_values import parse_object
from echolake.operators.lineage import with_computed
from echolake.session import configure
from echolake.sources.tiered import TieredSpec
from echolake.sources.warehouse import TableSpec

EVENT_HOUR_SQL = "nvl2(event_date, event_timestamp DIV 3600, NULL)"

# The compacted tier of the bronze table.
HISTORY = TableSpec(
    "bronze_by_date",
    schemas.columns(schemas.BRONZE, event_date=schemas.STRING),
    partition_by=("event_date",),
    cluster_by=EVENT_HOUR_SQL,
)
TABLE = TieredSpec("bronze_measurements", schemas.BRONZE, history=HISTORY)
COLUMNS = tuple(schemas.BRONZE.names)

# Maps bronze columns to their source JSON fields where the names differ.
_RENAMED_FIELDS = {
    "min_value": "min",
    "max_value": "max",
    "avg_value": "avg",
    "event_timestamp": "timestamp",
    "src_public_ip": "from",
    "measurement_type": "type",
}
SOURCE_FIELDS = {column: _RENAMED_FIELDS.get(column, column) for column in COLUMNS}


def with_decoded_columns(
    messages: DataFrame, columns: Sequence[str] = COLUMNS, **extra_fields: DataType
) -> DataFrame:
    """Add ``is_object`` and the given bronze columns, decoded from ``msg_value``, to every row.

    ``extra_fields`` maps additional JSON fields to decode, such as ``result``, to their types.
    """
    configure(messages.sparkSession)
    payload_schema = schemas.columns(
        **{
            SOURCE_FIELDS[column]: schemas.BRONZE[column].dataType for column in columns
        },
        **extra_fields,
    )
    parsed = with_computed(messages, "_payload", _payload(payload_schema))
    return parsed.selectExpr(
        "* EXCEPT (_payload)",
        "_payload IS NOT NULL AS is_object",
        *[f"_payload.`{SOURCE_FIELDS[column]}` AS `{column}`" for column in columns],
        *[f"_payload.`{field}`" for field in extra_fields],
    )


def decode(
    messages: DataFrame, columns: Sequence[str] = COLUMNS, **extra_fields: DataType
) -> DataFrame:
    """Decode messages with :func:`with_decoded_columns`, keeping only JSON objects."""
    return (
        with_decoded_columns(messages, columns, **extra_fields)
        .where("is_object")
        .drop("is_object")
    )


def decode_types(
    messages: DataFrame,
    measurement_types: Sequence[str],
    columns: Sequence[str],
    **extra_fields: DataType,
) -> DataFrame:
    """Decode only messages of the given measurement types, using :func:`decode`.

    A message can match only if it contains the literal type name or a Unicode escape, so a
    substring prefilter drops all others before parsing.
    """
    text = F.col("msg_value")
    prefilters = [text.contains(f'{name}"') for name in measurement_types] + [
        text.contains("\\u")
    ]
    candidates = messages.where(reduce(or_, prefilters))
    decoded = decode(candidates, ["measurement_type", *columns], **extra_fields)
    return decoded.where(F.col("measurement_type").isin(*measurement_types))


def to_bronze(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages into bronze rows."""
    return decode(messages.select("msg_value")).drop("msg_value")


def publish_lag() -> Column:
    """Return the seconds from event time to publish time, or null if the event time is invalid."""
    event_timestamp = F.col("event_timestamp")
    return F.when(
        epoch.is_valid_epoch(event_timestamp),
        epoch.to_seconds(F.col("published_at")) - event_timestamp,
    )


@built_once
def _payload(layout: StructType) -> Column:
    return parse_object(F.col("msg_value"), layout)
