"""Test service and route analytics against hand-written expected results. All messages are synthetic."""

import ipaddress
import itertools

from pyspark.sql import functions as F

from echolake import schemas
from echolake.analytics import routes
from echolake.analytics import services as reports
from echolake.functions.addresses import canonicalize
from echolake.layers import details, services
from echolake.sources.datasets import MESSAGES
from echolake.streaming import ingest
from echolake.streaming.runtime import DRAIN, finish
from tests.support import (
    DAY,
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    write_source_file,
    make_message_rows,
    ping,
    to_frame,
    trace,
    epoch_to_utc,
)


def messages(spark, payloads):
    return to_frame(spark, make_message_rows(payloads), schemas.MESSAGES)


def test_canonicalize_normalizes_ipv6_notation(spark):
    raw_addresses = [
        ":".join(groups) for groups in itertools.product(("0", "A0"), repeat=8)
    ]
    addresses = map(ipaddress.IPv6Address, raw_addresses)
    expected = [
        (text, str(address))
        for address in addresses
        for text in (address.exploded, str(address).upper())
    ]
    expected += [
        (text, text) for text in (None, "", "192.0.2.1", "Host.example", "1::2::3", ":")
    ]
    input_df = spark.createDataFrame([(text,) for text, _ in expected], "text string")
    assert_rows_equal(input_df.select("text", canonicalize(F.col("text"))), expected)


def test_trace_outcomes_normalize_addresses_and_report_last_hop_of_loops(spark):
    traces = [
        trace(1, "2001:DB8::1", NEW_YEAR_EPOCH, ["a", "2001:db8::1"]),
        trace(2, "2001:db8::1", NEW_YEAR_EPOCH, ["a", "a", "2001:0db8:0:0:0:0:0:1"]),
        trace(3, "2001:db8::1", NEW_YEAR_EPOCH, ["a", "b", "a", "b"]),
    ]
    outcomes_df = routes.aggregate_daily_outcomes(
        details.traces(messages(spark, traces))
    )
    assert_rows_equal(outcomes_df, [("2025-01-01", "2001:db8::1", 3, 2, 1, 2, "b", 1)])


def test_daily_resolution_counts_only_hostnames_and_normalizes_targets(spark):
    targets = [("Host.example.", "2001:DB8::1"), ("host.example", "2001:db8:0::1")]
    targets += [("host.example", ""), ("host.example", None), (None, "192.0.2.1")]
    targets += [("192.0.2.1", "192.0.2.1"), ("2001:db8::1", None)]
    rows = [ping(dst_name=name, dst_addr=address) for name, address in targets]
    resolution_df = reports.aggregate_daily_resolution(
        to_frame(spark, rows, schemas.BRONZE)
    )
    assert_rows_equal(
        resolution_df, [("2025-01-01", "host.example", 4, 0.5, 1, "2001:db8::1")]
    )


def test_http_results_are_counted_by_first_status_code(spark):
    responses = [
        [{"res": status}, {"res": 200}] for status in (200, 399, 400, 503, 600, "200")
    ]
    base_payload = {"type": "http", "uri": "/", "timestamp": NEW_YEAR_EPOCH}
    payloads = [
        base_payload | {"result": result}
        for result in (*responses, [], [{"err": "refused"}])
    ]
    statuses_df = reports.count_hourly_statuses(
        details.decode_http_results(messages(spark, payloads))
    )
    assert_rows_equal(
        statuses_df, [(epoch_to_utc(NEW_YEAR_EPOCH), "/", 8, 2, 1, 1, 4, 0.25)]
    )


def test_certificate_expiry_uses_log_timestamp(spark):
    base_payload = {
        "type": "sslcert",
        "prb_id": 1,
        "dst_addr": "a",
        "timestamp": NEW_YEAR_EPOCH + 365 * DAY,
    }
    expiry_offsets = (-1, 0, 30 * DAY - 1, 30 * DAY)
    payloads = [
        base_payload
        | {"cert": [{"subject": "s", "not_after": NEW_YEAR_EPOCH + offset}]}
        for offset in expiry_offsets
    ]
    expiry_df = reports.compute_certificate_expiry(
        details.decode_certificates(messages(spark, payloads))
    )
    expected = [(-1, "expired"), (0, "renew"), (29, "renew"), (30, "valid")]
    assert_rows_equal(expiry_df.select("days_left", "state"), expected)


def test_typed_service_details_are_written_exactly_once_across_restart(
    spark, warehouse, tmp_path
):
    ntp_exchanges = [
        {"rtt": -1},
        {"x": "*"},
        {"rtt": 0.5, "offset": 2},
        {"rtt": 0.5, "offset": 1},
    ]
    payloads = [
        {"type": "dns", "result": {"rt": 4, "answers": 2}, "uri": "/other"},
        {"type": "dns", "result": {"rt": "4", "answers": 2**31}},
        {"type": "http", "uri": 7, "result": [{"rt": 9.5, "res": 404}]},
        {"type": "sslcert", "rt": 1, "ver": "1.3", "cert": [{"not_after": 2**40}]},
        {"type": "ntp", "stratum": 2.5, "result": ntp_exchanges},
        {"type": "DNS"},
        '{"type": "dns", "cut off',
    ]
    for rows in (make_message_rows(payloads)[::2], make_message_rows(payloads)[1::2]):
        write_source_file(tmp_path, MESSAGES, rows)
        finish(
            *ingest.start_services(
                MESSAGES.stream(spark, str(tmp_path)), warehouse, DRAIN
            )
        )
    rows = services.read_all(warehouse).orderBy("log_offset").collect()
    assert [[value for value in row[2:] if value is not None] for row in rows] == [
        ["dns", 4.0, 2],
        ["dns"],
        ["http", 9.5, 404],
        ["sslcert", 1.0, "1.3", 2**40],
        ["ntp", 500.0, 2_000.0],
    ]
