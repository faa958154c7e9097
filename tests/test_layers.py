"""Edge cases for the silver and gold layers, with hand-written expected values."""

import pytest

from echolake import schemas
from echolake.functions.epoch import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from echolake.layers import gold, silver, validation
from echolake.sources.datasets import MEASUREMENTS
from tests.support import (
    HOUR,
    INF,
    NAN,
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    failed,
    ping,
    to_pings,
    epoch_to_utc,
)


def test_ping_filter_requires_exact_measurement_type(spark):
    rows = [
        ping(measurement_type=type_name)
        for type_name in ("ping", "Ping", "ping ", None, "dns")
    ]
    pings_df = to_pings(spark, rows)
    assert pings_df.schema.toNullable() == schemas.SILVER_PING
    assert pings_df.count() == 1


def test_derives_packet_loss_and_outcome_flags(spark):
    cases = [
        (3, 3, 0.0, 1, 0),
        (3, 2, 0.333333333333, 1, 0),
        (3, 1, 0.666666666667, 1, 0),
        (3, 0, 1.0, 0, 1),
        (3, 5, -0.666666666667, 1, 0),
        (8192, 8191, 0.000122070313, 1, 0),
        (8192, 8193, -0.000122070313, 1, 0),
        (1, -(2**31), 2147483649.0, 0, 0),
        (0, 0, None, 0, 1),
        (3, None, None, 0, 0),
        (None, 2, None, 1, 0),
    ]
    pings_df = to_pings(spark, [ping(sent=case[0], rcvd=case[1]) for case in cases])
    actual = pings_df.select(
        "sent", "rcvd", "packet_loss", "is_success", "is_failed"
    ).collect()
    assert set(map(tuple, actual)) == set(cases)


def test_latency_sentinels_become_null(spark):
    pings_df = to_pings(
        spark, [ping(avg_value=value) for value in (-1.0, NAN, None, 0.0, INF)]
    )
    assert_rows_equal(
        pings_df.select("avg_latency_ms"), [(None,), (None,), (None,), (0.0,), (INF,)]
    )


def test_timestamps_are_utc_and_null_when_out_of_range(spark):
    valid_epochs = {
        MIN_EPOCH_SECONDS: ("0001-01-01", 0),
        -1: ("1969-12-31", 23),
        NEW_YEAR_EPOCH + 5 * HOUR: ("2025-01-01", 5),
        MAX_EPOCH_SECONDS: ("9999-12-31", 23),
    }
    invalid_epochs = [
        None,
        MIN_EPOCH_SECONDS - 1,
        MAX_EPOCH_SECONDS + 1,
        2**63 - 1,
        -(2**63),
    ]
    pings_df = to_pings(spark, [ping(ts) for ts in (*valid_epochs, *invalid_epochs)])
    assert_rows_equal(
        pings_df.select("event_time", "event_date", "event_hour"),
        [(epoch_to_utc(ts), *parts) for ts, parts in valid_epochs.items()]
        + [(None,) * 3] * len(invalid_epochs),
    )


def test_dim_datetime_uses_unpadded_hours_and_maps_null_times_to_one_evening_row(spark):
    period_by_hour = {
        0: "night",
        5: "night",
        6: "morning",
        12: "afternoon",
        17: "afternoon",
        18: "evening",
    }
    rows = [ping(NEW_YEAR_EPOCH + hour * HOUR) for hour in period_by_hour] + [
        ping(None),
        ping(MAX_EPOCH_SECONDS + 1),
    ]
    assert_rows_equal(
        gold.dim_datetime(to_pings(spark, rows)).select("datetime_key", "day_period"),
        [(f"2025-01-01-{hour}", period) for hour, period in period_by_hour.items()]
        + [(None, "evening")],
    )


def test_unknown_outcome_lowers_success_and_failure_rates(spark):
    included_rows = [
        ping(size=40),
        ping(avg_value=20.0, size=60),
        failed(),
        ping(rcvd=None),
    ]
    excluded_rows = [ping(None), ping(prb_id=None), ping(dst_addr=None)]
    assert_rows_equal(
        gold.network_quality(to_pings(spark, included_rows + excluded_rows)),
        [
            (
                "2025-01-01-0",
                1,
                "192.0.2.1",
                4,
                2,
                1,
                40 / 3,
                9.0,
                11.0,
                1 / 3,
                0.5,
                0.25,
                50.0,
            )
        ],
    )


def test_gold_refresh_overwrites_previous_rows(spark, warehouse):
    for probe_ids in ([1, 2, 3], [4]):
        warehouse.table(silver.TABLE).replace(
            to_pings(spark, [ping(prb_id=n) for n in probe_ids])
        )
        gold.refresh(warehouse)
    assert_rows_equal(
        gold.count_table_rows(warehouse),
        [(spec.name, 1) for spec in gold.STAR_SCHEMA_BUILDERS],
    )
    assert_rows_equal(
        spark.sql(f"SELECT prb_id FROM {warehouse.database}.{gold.FACT.name}"), [(4,)]
    )


def test_gold_refresh_raises_when_silver_is_missing(warehouse):
    with pytest.raises(LookupError, match="silver_ping"):
        gold.refresh(warehouse)


def test_every_ping_is_valid_or_quarantined(spark, warehouse, odd_dir):
    measurements_df = MEASUREMENTS.read(spark, odd_dir)
    validation.validate_pings(measurements_df, warehouse)
    valid_df = warehouse.table(validation.VALID_PINGS).read()
    quarantined_df = warehouse.table(validation.QUARANTINE).read()
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows_equal(
        valid_df.union(silver.to_silver(quarantined_df)),
        silver.to_silver(measurements_df),
    )
