"""Check the core transforms' physical plans for scalability regressions."""

import re

import pytest

from echolake.layers import bronze, details, feed, gold, silver
from echolake.maintenance import backfill
from echolake.operators.sampling import stratified_sample
from echolake.session import configure
from echolake.sources.datasets import FRAMES, MEASUREMENTS, MESSAGES, SPREAD_OPTION
from echolake.streaming.runtime import DRAIN, finish, start
from tests.support import (
    DAY,
    get_executed_plan,
    make_frame_rows,
    write_source_file,
    options,
    epoch_to_utc,
)


@pytest.fixture
def scan(spark, odd_dir):
    return lambda dataset: dataset.read(spark, odd_dir)


def test_fact_uses_single_shuffle_with_partial_aggregation(scan):
    plan = get_executed_plan(gold.network_quality(silver.to_silver(scan(MEASUREMENTS))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_dimension_prunes_columns_and_pushes_down_ping_filter(scan):
    plan = get_executed_plan(gold.dim_probe(silver.to_silver(scan(MEASUREMENTS))))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *gold.DIM_PROBE.schema.names,
        "measurement_type",
    }
    assert "EqualTo(measurement_type,ping)" in plan


@pytest.mark.parametrize(
    "transform",
    [
        lambda messages_df: silver.to_silver(bronze.to_bronze(messages_df)),
        details.traceroute_hops,
        details.packet_statistics,
    ],
)
def test_filters_do_not_duplicate_json_parsing(scan, transform):
    plan = get_executed_plan(transform(scan(MESSAGES)))
    # One typed parse, plus a fallback parse for messages that don't match the schema.
    assert plan.count("from_json(") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_frames_are_parsed_once(scan):
    plan = get_executed_plan(feed.messages(feed.validate_frames(scan(FRAMES))))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("spread", [False, True])
def test_stream_with_small_initial_input_scales_to_all_cores(spark, tmp_path, spread):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    write_source_file(tmp_path, FRAMES, make_frame_rows(["[]"]))
    with options(spark, {SPREAD_OPTION: str(spread).lower()}):
        frames_df = FRAMES.stream(spark, str(tmp_path))
    for _ in range(1 if spread else 4 * num_cores - 1):
        write_source_file(
            tmp_path, FRAMES, make_frame_rows(["[]"] * (1_000 if spread else 1))
        )

    def record_partition_count(batch_df, _):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    finish(
        start(
            frames_df.writeStream.foreachBatch(record_partition_count),
            str(tmp_path / "progress"),
            DRAIN,
        )
    )
    assert partition_counts == [num_cores]


def test_backfill_dates_are_pushed_down_as_range_predicates(spark, scan):
    days = [*range(0, 200, 2), *range(300, 400)]
    dates = {str(epoch_to_utc(day * DAY).date()) for day in days}
    with options(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = get_executed_plan(
            scan(MEASUREMENTS).where(backfill.event_date_filter(dates))
        )
    assert plan.count("GreaterThanOrEqual(event_timestamp") == 101


def test_stratified_sample_prefilters_with_broadcast_semi_join(scan):
    plan = get_executed_plan(
        stratified_sample(scan(MEASUREMENTS), "measurement_type", 100)
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_configure_preserves_user_options(spark):
    option = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with options(spark, {option: "false"}):
        assert configure(spark).conf.get(option) == "false"
