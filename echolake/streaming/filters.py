"""Bronze ingestion variants that deduplicate results or filter them by timeliness.

Each is an alternative to :func:`echolake.streaming.ingest.start_bronze`. Silver consumes the
bronze table the same way whichever is used.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolake.layers import bronze
from echolake.schemas import BIGINT, BRONZE, DOUBLE, MESSAGES, STRING, columns
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import CONTINUOUS, RunMode, start_append_stream

MAX_LAG_SECONDS = 600
MAX_LEAD_SECONDS = 60

DIVERTED = TableSpec(
    "bronze_diverted", columns(MESSAGES, BRONZE, lag_s=BIGINT, reason=STRING)
)


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Keep the first occurrence of each bronze row in a stream, however late duplicates arrive.

    The state store holds a SHA-256 digest per result rather than its 23 columns.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal values produce the same hash.
    hash_columns = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in BRONZE
    ]
    hashed = results.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct(*hash_columns)), 256))
    )
    return (
        hashed.where(_is_first_in_arrow_batch("digest"))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def start_distinct_bronze(
    messages: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> StreamingQuery:
    """Ingest messages into bronze, dropping the duplicates caused by publisher retries."""
    results = deduplicate_results(bronze.to_bronze(messages))
    return start_append_stream(
        results, warehouse.table(bronze.TABLE), "distinct-log", mode
    )


def with_timeliness(results: DataFrame) -> DataFrame:
    """Add ``lag_s`` and ``reason`` to decoded messages. ``reason`` is null for on-time rows."""
    lag = F.col("lag_s")
    reason = (
        F.when(lag.isNull(), "no_time")
        .when(lag > MAX_LAG_SECONDS, "late")
        .when(lag < -MAX_LEAD_SECONDS, "future")
    )
    return results.withColumn("lag_s", bronze.publish_lag()).withColumn(
        "reason", reason
    )


def start_timely_bronze(
    messages: DataFrame, warehouse: Warehouse, mode: RunMode = CONTINUOUS
) -> tuple[StreamingQuery, StreamingQuery]:
    """Route on-time results to bronze and all others to a side table.

    Two queries consume the log independently, each with exactly-once writes. Routing depends only
    on the message, so every result lands in exactly one table regardless of where either stops.
    """
    on_time = with_timeliness(bronze.decode(messages)).where("reason IS NULL")
    # Few messages are diverted, so decode only the timestamp to identify them.
    classified = with_timeliness(bronze.decode(messages, ["event_timestamp"]))
    diverted = bronze.decode(
        classified.where("reason IS NOT NULL").drop("event_timestamp")
    )
    bronze_query = start_append_stream(
        on_time, warehouse.table(bronze.TABLE), "timely-log", mode
    )
    try:
        return bronze_query, start_append_stream(
            diverted, warehouse.table(DIVERTED), "untimely-log", mode
        )
    except Exception:
        bronze_query.stop()
        raise


def _is_first_in_arrow_batch(key_column: str) -> Column:
    """Flag each key's first occurrence in an Arrow batch, to limit shuffle skew from duplicates.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, and append mode
    doesn't allow aggregation without a watermark. Only the key column leaves the JVM.
    """

    def is_first(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    return F.pandas_udf(is_first, "boolean").asNondeterministic()(key_column)
