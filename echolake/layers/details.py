"""Silver transforms for fields bronze omits: traceroute hops, ping packets and service responses.

These fields exist only in the raw messages. Each message is processed independently, so the
transforms require no shuffle and all support streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from echolake.functions.expressions import let, map_adjacent_pairs
from echolake.functions.json_values import as_string
from echolake.layers import bronze
from echolake.operators.lineage import with_computed
from echolake.schemas import BIGINT, DOUBLE, INT, PATH_KEY, STRING, VARIANT, columns
from echolake.sources.warehouse import TableSpec

HOPS = TableSpec(
    "silver_traceroute_hops",
    columns(
        log_partition=INT,
        log_offset=BIGINT,
        position=INT,
        prb_id=BIGINT,
        dst_addr=STRING,
        event_timestamp=BIGINT,
        hop=INT,
        attempts=INT,
        replies=INT,
        hop_addr=STRING,
        min_rtt_ms=DOUBLE,
    ),
)

MAX_HOP = 255

_LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
_RESULT_COLUMNS = (*PATH_KEY, "event_timestamp")

# Variants distinguish strings from other types, and explicit nulls from missing fields.
_ATTEMPTS_SCHEMA = ArrayType(columns(**{"from": VARIANT}, rtt=DOUBLE))
_HOP_ENTRIES_SCHEMA = ArrayType(columns(hop=BIGINT, result=_ATTEMPTS_SCHEMA))
_PACKETS_SCHEMA = ArrayType(columns(rtt=DOUBLE, dup=VARIANT, x=STRING))
_RESPONSES_SCHEMA = ArrayType(columns(res=BIGINT))
_CERT_CHAIN_SCHEMA = ArrayType(columns(subject=STRING, not_after=BIGINT))


def traces(messages: DataFrame) -> DataFrame:
    """Return one row per traceroute that has validly numbered hops, listed in order in ``hops``."""
    results = bronze.decode_types(
        messages, ["traceroute"], _RESULT_COLUMNS, result=_HOP_ENTRIES_SCHEMA
    )
    summaries = F.transform("result", _summarise_hop)
    hops = F.filter(summaries, lambda summary: summary["hop"].isNotNull())
    return (
        with_computed(results, "hops", hops)
        .where(F.size("hops") > 0)
        .select(*_LOG_POSITION_COLUMNS, *_RESULT_COLUMNS, "hops")
    )


def traceroute_hops(messages: DataFrame) -> DataFrame:
    """Return one row per hop, with the most frequent reply address and its minimum RTT."""
    return traces(messages).select("*", F.inline("hops")).select(*HOPS.schema.names)


def packet_statistics(messages: DataFrame) -> DataFrame:
    """Compute reply, duplicate and timeout counts and jitter for each ping with a packet array.

    Jitter is the mean absolute difference between the RTTs of consecutive replies.
    """
    results = bronze.decode_types(
        messages, ["ping"], _RESULT_COLUMNS, result=_PACKETS_SCHEMA
    )
    reply_packets = F.filter("result", lambda packet: packet["rtt"] >= 0)
    rtts = F.filter(reply_packets, lambda reply: reply["dup"].isNull())["rtt"]
    rtt_deltas = map_adjacent_pairs(
        F.col("times"), lambda previous, current: F.abs(current - previous)
    )
    reply_count = F.size("times")
    jitter = F.aggregate(rtt_deltas, F.lit(0.0), lambda acc, delta: acc + delta) / (
        reply_count - 1
    )
    return (
        results.where(F.col("result").isNotNull())
        .withColumn("times", rtts)
        .select(
            *_LOG_POSITION_COLUMNS,
            *_RESULT_COLUMNS,
            reply_count.alias("replies"),
            (F.size(reply_packets) - reply_count).alias("duplicates"),
            F.size(F.filter("result", lambda packet: packet["x"] == "*")).alias(
                "timeouts"
            ),
            F.when(reply_count > 1, jitter).alias("jitter_ms"),
        )
    )


def decode_http_results(messages: DataFrame) -> DataFrame:
    """Return one row per HTTP result, with its ``uri`` and the first response's ``status``."""
    passthrough_columns = ("prb_id", "event_timestamp")
    results = bronze.decode_types(
        messages, ["http"], passthrough_columns, uri=STRING, result=_RESPONSES_SCHEMA
    )
    return results.select(
        *passthrough_columns, "uri", F.get("result", 0)["res"].alias("status")
    )


def decode_certificates(messages: DataFrame) -> DataFrame:
    """Return the leaf certificate's ``subject`` and ``not_after`` for each sslcert result."""
    results = bronze.decode_types(
        messages, ["sslcert"], PATH_KEY, cert=_CERT_CHAIN_SCHEMA
    )
    return results.withColumn("own", F.get("cert", 0)).select(
        *PATH_KEY, "published_at", "own.*"
    )


def _summarise_hop(entry: Column, index: Column) -> Column:
    hop_number = entry["hop"]
    attempts = F.transform(
        F.coalesce(entry["result"], F.array()),
        lambda attempt: F.struct(
            as_string(attempt["from"]).alias("addr"), attempt["rtt"].alias("rtt")
        ),
    )

    def build_summary(replies: Column) -> Column:
        return let(
            _select_primary_reply(replies),
            lambda primary_reply: F.struct(
                (index + 1).alias("position"),
                F.when(hop_number.between(1, MAX_HOP), hop_number.cast("int")).alias(
                    "hop"
                ),
                F.coalesce(F.array_size(entry["result"]), F.lit(0)).alias("attempts"),
                F.size(replies).alias("replies"),
                primary_reply["addr"].alias("hop_addr"),
                primary_reply["rtt"].alias("min_rtt_ms"),
            ),
        )

    valid_replies = F.filter(
        attempts, lambda attempt: attempt["addr"].isNotNull() & (attempt["rtt"] >= 0)
    )
    return let(valid_replies, build_summary)


def _select_primary_reply(replies: Column) -> Column:
    """Return the fastest reply from the most frequent address, breaking ties by lowest address."""

    def build_sort_key(address: Column) -> Column:
        rtts = F.filter(replies, lambda reply: reply["addr"] == address)["rtt"]
        return F.struct(
            (-F.size(rtts)).alias("order"),
            address.alias("addr"),
            F.array_min(rtts).alias("rtt"),
        )

    return F.array_min(F.transform(F.array_distinct(replies["addr"]), build_sort_key))
