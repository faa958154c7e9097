"""Test that estimates and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echolake.analytics import estimates, queries
from echolake.layers import bronze
from echolake.profiling.queries import approx_column_cardinality, bronze_sample_extract
from echolake.sources.datasets import MEASUREMENTS
from echolake.statements import build_statement
from tests.support import NEW_YEAR_EPOCH, assert_rows_equal, ping, run_sql, to_pings


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def assert_estimates_match_sql(actual_df, sql, data_dir, num_exact_columns):
    """Assert that the first ``num_exact_columns`` match exactly and the rest are within tolerance."""
    actual, expected = (
        {tuple(row[:num_exact_columns]): row[num_exact_columns:] for row in rows}
        for rows in (actual_df.collect(), run_sql(sql, data_dir).fetchall())
    )
    assert actual.keys() == expected.keys()
    assert all(all(map(is_close, actual[key], expected[key])) for key in expected)


def test_active_counts(spark, data_dir):
    sql = f"""
        SELECT hour_start, count(*), count(DISTINCT prb_id), count(DISTINCT dst_addr),
               count(DISTINCT prb_id || ' ' || dst_addr)
        FROM ({build_statement("timed_results")}) WHERE hour_start IS NOT NULL GROUP BY ALL
    """
    assert_estimates_match_sql(
        queries.approx_active_counts_hourly(spark, data_dir), sql, data_dir, 2
    )


def test_counts_stay_within_tolerance_beyond_sketch_capacity(spark):
    results_df = spark.range(600_000).selectExpr(
        f"{NEW_YEAR_EPOCH} AS event_timestamp",
        "id DIV 2 AS prb_id",
        "string(id % 40000) AS dst_addr",
    )
    actual = estimates.estimate_hourly_activity(results_df).first()
    assert all(map(is_close, actual[2:], (300_000, 40_000, 600_000)))


def test_counts_are_independent_of_order_duplicates_and_partitioning(spark):
    def estimate_counts(ids_df):
        exprs = (
            f"{NEW_YEAR_EPOCH} AS event_timestamp",
            "id AS prb_id",
            "'192.0.2.1' AS dst_addr",
        )
        return estimates.estimate_hourly_activity(ids_df.selectExpr(*exprs)).first()[2:]

    asc_df = spark.range(0, 50_000, numPartitions=1)
    desc_df = spark.range(49_999, -1, -1, numPartitions=1)
    assert (
        estimate_counts(asc_df)
        == estimate_counts(desc_df)
        == estimate_counts(asc_df.union(desc_df).repartition(40))
    )


def test_column_cardinality(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT measurement_type, '{name}', count(cell), count(DISTINCT cell)
            FROM (SELECT *, nullif({name}::VARCHAR, 'nan') AS cell FROM bronze_measurements)
            GROUP BY measurement_type""" for name in bronze.COLUMNS
    )
    assert_estimates_match_sql(
        approx_column_cardinality(spark, data_dir), sql, data_dir, 3
    )


def test_destination_reach(spark, data_dir):
    sql = """
        SELECT dst_addr, strftime(make_timestamp(event_timestamp * 1000000), '%Y-%m-%d') AS day,
               count(DISTINCT floor(event_timestamp / 3600)), count(DISTINCT prb_id)
        FROM (FROM bronze_measurements UNION ALL BY NAME FROM bronze_appends)
        WHERE measurement_type = 'ping' AND rcvd > 0 AND prb_id NOTNULL AND dst_addr NOTNULL
          AND event_timestamp BETWEEN -62135596800 AND 253402300799
        GROUP BY GROUPING SETS ((dst_addr, day), (dst_addr))
    """
    assert_estimates_match_sql(
        queries.approx_destination_reach(spark, data_dir), sql, data_dir, 3
    )


def test_reach_sketch_updates_are_idempotent(spark, warehouse):
    estimates.build_reach_sketches(warehouse, to_pings(spark, [ping(prb_id=1)]))
    for _ in range(2):
        estimates.update_reach_sketches(
            warehouse, to_pings(spark, [ping(prb_id=2), ping(NEW_YEAR_EPOCH - 1)])
        )
    assert_rows_equal(
        estimates.read_reach_estimates(warehouse).drop("dst_addr"),
        [("2024-12-31", 1, 1), ("2025-01-01", 1, 2), (None, 2, 2)],
    )


def test_latency_percentiles(spark, data_dir):
    sql = f"""
        SELECT dst_addr, list_sort(list(latency)) FROM ({build_statement("pings")})
        WHERE dst_addr NOTNULL AND latency NOTNULL GROUP BY ALL
    """
    exact = dict(run_sql(sql, data_dir).fetchall())
    actual = queries.approx_latency_percentiles(spark, data_dir).collect()
    assert {row.dst_addr: row.samples for row in actual} == {
        k: len(v) for k, v in exact.items()
    }
    for destination, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            allowed = exact[destination][
                min_rank - 1 : math.ceil((probability + 0.005) * count) + 1
            ]
            assert allowed[0] <= estimate <= allowed[-1]


def assert_heavy_hitters(results_df, exact_counts):
    total = sum(exact_counts.values())
    actual = estimates.find_heavy_hitter_destinations(results_df).collect()
    assert {row.dst_addr for row in actual} >= {
        k for k, n in exact_counts.items() if n >= total / 500
    }
    for destination, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[destination] >= total / 1000
        assert abs(estimate - exact_counts[destination]) <= total / 1000


def test_heavy_hitter_destinations(spark, data_dir):
    sql = "SELECT dst_addr, count(*) FROM bronze_measurements WHERE dst_addr NOTNULL GROUP BY ALL"
    exact_counts = dict(run_sql(sql, data_dir).fetchall())
    assert_heavy_hitters(MEASUREMENTS.read(spark, data_dir), exact_counts)


def test_heavy_hitter_destinations_beyond_sketch_capacity(spark):
    address_expr = """
        CASE WHEN id % 500 = 1 THEN 'just heavy' WHEN id % 1002 = 2 THEN 'just light'
             WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS dst_addr
    """
    results_df = spark.range(0, 600_000, numPartitions=12).selectExpr(address_expr)
    assert_heavy_hitters(
        results_df, dict(results_df.groupBy("dst_addr").count().collect())
    )


def test_stratified_sample_contains_one_percent_of_each_type(spark, data_dir):
    results_df = MEASUREMENTS.read(spark, data_dir)
    sample_df = bronze_sample_extract(spark, data_dir)
    expected_sizes_df = results_df.groupBy("measurement_type").agg(
        F.ceil(F.count("*") / 100)
    )
    assert Counter(row.measurement_type for row in sample_df.collect()) == dict(
        expected_sizes_df.collect()
    )
    assert sample_df.schema == results_df.schema
    assert sample_df.exceptAll(results_df).collect() == []
