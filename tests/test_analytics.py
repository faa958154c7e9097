"""Test reports that have no reference SQL against brute-force results, plus handwritten edge cases."""

import ipaddress
import itertools
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from echolake import schemas
from echolake.analytics import latency, outages, probes, queries
from echolake.audits.layers import audit_star_integrity
from echolake.functions.addresses import subnet
from echolake.layers import gold
from echolake.statements import build_statement
from tests import brute_force
from tests.support import (
    HOUR,
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    failed,
    ping,
    run_sql,
    to_frame,
    to_pings,
    epoch_to_utc,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(columns, statement_name, data_dir, clauses=""):
    return run_sql(
        f"SELECT {columns} FROM ({build_statement(statement_name)}) {clauses}", data_dir
    ).fetchall()


def expected_subnet(text):
    try:
        address = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    if address.version == 4:
        return str(ipaddress.ip_network((address, 24), strict=False))
    if "%" in text or "." in text:
        return None
    return (
        ":".join(f"{int(group, 16):x}" for group in address.exploded.split(":")[:3])
        + "::/48"
    )


def test_subnets_match_standard_library(spark):
    ipv4 = [
        "0.0.0.0",
        "255.255.255.255",
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "1.2.3.４",
    ]
    edge_cases = [
        None,
        "",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1\n",
        "fe80::1%eth0",
        "::ffff:1.2.3.4",
        "12345::",
    ]
    ipv6 = [
        ":".join(groups)
        for length in range(1, 11)
        for groups in itertools.product(
            *[["", f"0A{index}"] for index in range(length)]
        )
    ]
    addresses = ipv4 + edge_cases + ipv6
    df = spark.createDataFrame([(address,) for address in addresses], "address string")
    actual_df = df.select("address", subnet(F.col("address")))
    assert_rows_equal(
        actual_df, [(address, expected_subnet(address)) for address in addresses]
    )


def test_subnet_quality(spark, data_dir):
    pings = select("src_public_ip, prb_id, is_success, latency", "pings", data_dir)
    expected = []
    for cidr, rows in brute_force.group_by_key(
        (expected_subnet(ip), row) for ip, *row in pings
    ).items():
        probe_ids, successes, latencies = zip(*rows, strict=True)
        non_null_latencies = [ms for ms in latencies if ms is not None]
        mean_latency = fmean(non_null_latencies) if non_null_latencies else None
        expected.append(
            (
                cidr,
                len(set(probe_ids) - {None}),
                len(rows),
                fmean(successes),
                mean_latency,
            )
        )
    assert_rows_equal(queries.subnet_quality(spark, data_dir), expected)


def test_probe_sites(spark, data_dir):
    probe_addresses = select(
        "DISTINCT prb_id, src_public_ip", "stored_results", data_dir
    )
    edges = [
        (probe, address or probe)
        for probe, address in probe_addresses
        if probe is not None
    ]
    expected = []
    for site in brute_force.connected_components(edges):
        probe_ids = [node for node in site if isinstance(node, int)]
        expected += [
            (n, min(probe_ids), len(probe_ids), len(site) - len(probe_ids))
            for n in probe_ids
        ]
    assert_rows_equal(queries.probe_site_groups(spark, data_dir), expected)


def test_null_and_empty_addresses_do_not_link_probes(spark):
    probe_addresses = [
        (1, "a"),
        (2, "a"),
        (2, "3"),
        (9, "3"),
        (3, ""),
        (4, ""),
        (5, None),
        (None, "a"),
    ]
    rows = [
        ping(prb_id=probe, src_public_ip=address) for probe, address in probe_addresses
    ]
    assert_rows_equal(
        probes.group_probes_by_site(to_frame(spark, rows, schemas.BRONZE)),
        [
            (1, 1, 3, 2),
            (2, 1, 3, 2),
            (9, 1, 3, 2),
            (3, 3, 1, 0),
            (4, 4, 1, 0),
            (5, 5, 1, 0),
        ],
    )


def test_outage_clusters(spark, data_dir):
    def are_linked(left, right):
        shared_endpoints = (left[1] == right[1]) + (left[2] == right[2])
        hours_apart = abs((left[0] - right[0]).total_seconds()) / HOUR
        return shared_endpoints > hours_apart

    down_path_hours = select(
        "hour_start, prb_id, dst_addr", "path_hours", data_dir, "WHERE is_down"
    )
    edges = [
        pair
        for pair in itertools.product(down_path_hours, down_path_hours)
        if are_linked(*pair)
    ]
    expected = []
    for cluster in brute_force.connected_components(edges):
        hours, probe_ids, destinations = map(set, zip(*cluster, strict=True))
        expected.append(
            (*min(cluster), max(hours), len(cluster), len(probe_ids), len(destinations))
        )
    assert_rows_equal(queries.outage_clusters(spark, data_dir), expected)


def test_latency_effects(spark, data_dir):
    clauses = (
        "WHERE prb_id NOTNULL AND dst_addr NOTNULL AND latency NOTNULL GROUP BY ALL"
    )
    paths = select("prb_id, dst_addr, min(latency)", "pings", data_dir, clauses)
    assert_rows_equal(
        queries.latency_effects(spark, data_dir), brute_force.probe_penalties(paths, 10)
    )


def create_hourly_pings(spark, latencies):
    rows = [
        ping(NEW_YEAR_EPOCH + hour * HOUR, avg_value=ms)
        for hour, ms in enumerate(latencies)
    ]
    return to_pings(spark, rows)


def test_level_shift_ties_resolve_to_earliest_hour(spark):
    shifts_df = latency.detect_level_shifts(
        create_hourly_pings(spark, [10.1] * 4 + [70.3] * 3 + [10.1] * 4)
    )
    assert_rows_equal(
        shifts_df.select("shift_hour", "hours_before"),
        [(epoch_to_utc(NEW_YEAR_EPOCH + 4 * HOUR), 4)],
    )


def test_anomaly_requires_six_hours_of_history_and_deviation_over_ten_ms(spark):
    anomalies_df = latency.detect_anomalies(
        create_hourly_pings(spark, [20.0] * 5 + [90.0, 30.0, 30.5])
    )
    assert_rows_equal(
        anomalies_df.drop("prb_id", "dst_addr", "hour_start"), [(30.5, 7, 20.0, 0.0)]
    )


def test_incident_spans_midnight_but_splits_on_missing_hour(spark):
    rows = [
        (failed if probe <= 2 else ping)(NEW_YEAR_EPOCH + hour * HOUR, prb_id=probe)
        for hour in (-1, 0, 2)
        for probe in (1, 2, 3)
    ]
    assert_rows_equal(
        outages.detect_incidents(to_pings(spark, rows)).drop("dst_addr"),
        [
            (epoch_to_utc(NEW_YEAR_EPOCH - HOUR), 2, 2, 2, 3),
            (epoch_to_utc(NEW_YEAR_EPOCH + 2 * HOUR), 1, 2, 2, 3),
        ],
    )


def test_star_schema_audit_detects_orphans_and_join_fan_out(spark):
    fact_df = gold.network_quality(to_pings(spark, [ping(prb_id=1), ping(prb_id=2)]))
    dim_rows = [
        ping(prb_id=1, fw=1),
        ping(prb_id=1, fw=2),
        ping(prb_id=3),
        ping(prb_id=None),
    ]
    audit_df = audit_star_integrity(
        fact_df, {gold.DIM_PROBE: gold.dim_probe(to_pings(spark, dim_rows))}
    )
    assert_rows_equal(audit_df, [("gold_dim_probe", 4, 1, 1, 2, 2, 1, 2)])
