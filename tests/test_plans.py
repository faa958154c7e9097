"""End-to-end tests for the feed-to-gold pipeline, run through the Python API and the CLI."""

import json
import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from echolake import cli
from echolake.layers import bronze, feed, gold, silver
from echolake.maintenance import dedup, probes, retention, star
from echolake.plans import medallion
from echolake.plans.settings import Settings
from echolake.registry import all_queries
from echolake.sources.datasets import FRAMES
from echolake.sources.message_log import KafkaLog
from echolake.sources.warehouse import scratch_database
from echolake.streaming import receipts
from tests.support import (
    DAY,
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    make_frame_rows,
    write_source_file,
    stop_at_commit,
)


@pytest.fixture
def settings(tmp_path):
    return Settings(
        str(tmp_path), database=scratch_database(), commit_interval="200 milliseconds"
    )


def write_ping_frames(data_dir, probe_ids, at=NEW_YEAR_EPOCH):
    result = {
        "type": "ping",
        "dst_addr": "192.0.2.1",
        "timestamp": at,
        "sent": 3,
        "rcvd": 3,
    }
    frames = [["result", result | {"prb_id": probe_id}] for probe_id in probe_ids]
    write_source_file(
        data_dir,
        FRAMES,
        make_frame_rows([*frames, ["heartbeat", {}], "cut off"], time.time_ns()),
    )


def get_probe_totals(spark, settings):
    fact_df = settings.warehouse(spark).table(gold.FACT).read()
    return fact_df.select("prb_id", "total_measurements")


def test_incremental_run_processes_only_new_frames(spark, settings, tmp_path):
    write_ping_frames(tmp_path, [1, 1, 2])
    assert medallion.run_layers(spark, settings).delivered == 4
    assert medallion.run_layers(spark, settings).delivered == 0
    assert_rows_equal(get_probe_totals(spark, settings), [(1, 2), (2, 1)])

    write_ping_frames(tmp_path, [2, 3])
    medallion.run_layers(spark, settings)
    assert_rows_equal(get_probe_totals(spark, settings), [(1, 2), (2, 2), (3, 1)])


def test_incremental_merge_matches_full_rebuild_after_crash(spark, settings, tmp_path):
    warehouse = settings.warehouse(spark)

    def run_merge():
        cli.main(["merge", "--home", settings.home, "--database", settings.database])

    write_ping_frames(tmp_path, [1, 1])
    medallion.ingest(spark, settings)
    with stop_at_commit(star.MERGED_FACT.name, after=True):
        run_merge()
    write_ping_frames(tmp_path, [1, 2])
    medallion.run_layers(spark, settings)
    run_merge()

    assert_rows_equal(
        star.read_fact(warehouse).drop("merge_action"),
        warehouse.table(gold.FACT).read(),
    )
    assert_rows_equal(
        probes.read(warehouse).select("prb_id", "results"), [(1, 3), (2, 1)]
    )
    assert_rows_equal(dedup.read(warehouse).select("prb_id"), [(1,), (2,), (None,)])


def test_pipeline_error_reports_failed_step(spark, settings, tmp_path):
    write_ping_frames(tmp_path, [1])
    (tmp_path / "feed_frames.parquet" / "torn.parquet").write_text(
        "made up: not Parquet"
    )
    with pytest.raises(medallion.StepFailed, match="publish"):
        medallion.ingest(spark, settings)
    assert not spark.streams.active


def test_live_streams_process_frames_and_drain_on_shutdown(spark, settings, tmp_path):
    stop_event = threading.Event()
    warehouse = settings.warehouse(spark)
    settings = replace(settings, upkeep_seconds=1, grace_seconds=0)

    def wait_until(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert time.monotonic() < deadline and not pipeline_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(
            medallion.follow_feed, spark, settings, stop_event
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 5)
            write_ping_frames(tmp_path, [1])
            wait_until(lambda: warehouse.table(silver.TABLE).read().count() == 1)
            wait_until(lambda: not warehouse.table(bronze.TABLE).has_all_commits())
            write_ping_frames(tmp_path, [2])
        finally:
            stop_event.set()
        pipeline_future.result()
    assert not spark.streams.active
    assert_rows_equal(get_probe_totals(spark, settings), [(1, 1), (2, 1)])
    assert warehouse.table(bronze.TABLE).read().count() == 4
    assert warehouse.table(feed.QUARANTINE).read().count() == 2
    assert warehouse.table(receipts.REPORTS).read().count() == 4


def test_explicit_settings_override_environment(spark):
    environment = {
        "ECHOLAKE_HOME": "/lake",
        "ECHOLAKE_KAFKA_SERVERS": "broker.example:9092",
    }
    settings = Settings.from_environment(environment, home="/other", database=None)
    assert settings == Settings("/other", kafka_servers="broker.example:9092")
    assert isinstance(settings.log(spark), KafkaLog)
    with pytest.raises(ValueError, match="ECHOLAKE_HOME"):
        Settings.from_environment({})


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_cli_runs_pipeline_end_to_end(
    spark, tmp_path, capsys, monkeypatch, table_format
):
    monkeypatch.setenv("ECHOLAKE_TABLE_FORMAT", table_format)
    settings = Settings.from_environment(
        home=str(tmp_path), database=scratch_database()
    )

    def run_cli(command):
        cli.main(
            [*command.split(), "--home", settings.home, "--database", settings.database]
        )

    write_ping_frames(tmp_path, [1], at=NEW_YEAR_EPOCH - DAY)
    write_ping_frames(tmp_path, [2])
    for command in (
        "publish --drain",
        "bronze --drain",
        "silver --drain",
        "replay",
        "gold",
    ):
        run_cli(command)
    assert_rows_equal(get_probe_totals(spark, settings), [(1, 1), (2, 1)])

    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.jsonl").write_text(json.dumps({"prb_id": 9}))
    for command in (
        "compact",
        "expire 2025-01-01",
        f"load {tmp_path}/archive --table old",
    ):
        run_cli(command)
    warehouse = settings.warehouse(spark)
    assert warehouse.table(bronze.TABLE).read().count() == 3
    assert spark.table(f"{settings.database}.bronze_measurements").count() == 3
    assert_rows_equal(retention.read_archive(warehouse).select("prb_id"), [(1,)])
    assert_rows_equal(spark.table(f"{settings.database}.old").select("prb_id"), [(9,)])

    run_cli("live path-status --drain")
    assert_rows_equal(
        spark.table(f"{settings.database}.path_status").select("status"), [("up",)] * 2
    )

    generation = warehouse.table(silver.TABLE).generation
    run_cli("silver --drain --fresh")
    assert warehouse.table(silver.TABLE).generation != generation
    assert warehouse.table(silver.TABLE).read().count() == 2

    run_cli("unused --grace-seconds 0")
    assert "event_date=2024-12-31" in capsys.readouterr().out
    run_cli("profile")
    assert "profile_type_null_extremes" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "gold_refresh" in capsys.readouterr().out
    cli.main(["query", "profile_columns", odd_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 23


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^### (\w+)$", guide, re.MULTILINE)) == set(all_queries())
