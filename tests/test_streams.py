"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from typing import NamedTuple
from unittest import mock

import pytest

from echolake.layers import bronze, silver
from echolake.sources.datasets import COMMITS, MEASUREMENTS, MESSAGES, Dataset
from echolake.sources.warehouse import Table
from echolake.statements import build_statement
from echolake.streaming import (
    diagnosis,
    filters,
    ingest,
    path_status,
    quality,
    sessions,
)
from echolake.streaming.runtime import DRAIN, RunMode, finish
from tests import odd_data
from tests.support import (
    DATASETS,
    DAY,
    NEW_YEAR_EPOCH,
    assert_matches_sql,
    assert_rows_equal,
    failed,
    write_source_file,
    make_message_rows,
    ping,
    stop_at_commit,
    to_pings,
)

FRESH_RUN_MODE = RunMode(drain=True, fresh=True)


class StreamingJob(NamedTuple):
    source: Dataset
    start: Callable
    table: Callable

    def run(self, warehouse, data_dir, rows=None, mode=DRAIN):
        if rows is not None:
            write_source_file(data_dir, self.source, rows)
        finish(
            self.start(
                self.source.stream(warehouse.spark, str(data_dir)), warehouse, mode
            )
        )
        return self.table(warehouse).read()


def stored(spec):
    return lambda warehouse: warehouse.table(spec)


BRONZE_JOB = StreamingJob(MESSAGES, ingest.start_bronze, stored(bronze.TABLE))
SILVER_JOB = StreamingJob(MEASUREMENTS, ingest.start_silver, stored(silver.TABLE))
DISTINCT = StreamingJob(MESSAGES, filters.start_distinct_bronze, stored(bronze.TABLE))
QUALITY_JOB = StreamingJob(MESSAGES, quality.start_hourly_quality, quality.live_fact)
LOSS_ALERTS_JOB = StreamingJob(
    MEASUREMENTS, quality.start_loss_alerts, quality.loss_alerts
)
SESSIONS_JOB = StreamingJob(
    MEASUREMENTS, sessions.start_probe_sessions, sessions.probe_sessions
)
PATH_STATUS_JOB = StreamingJob(
    MEASUREMENTS, path_status.start_path_status, path_status.status_board
)
FAILURE_TRACES_JOB = StreamingJob(
    MEASUREMENTS, diagnosis.start_failure_traces, diagnosis.failure_traces
)

JOBS = {
    "bronze_ingest_stream": BRONZE_JOB,
    "silver_ping_stream": SILVER_JOB,
    "stream_dedup_results": DISTINCT,
    "stream_hourly_quality": QUALITY_JOB,
    "stream_loss_alerts": LOSS_ALERTS_JOB,
    "stream_probe_sessions": SESSIONS_JOB,
    "stream_path_status": PATH_STATUS_JOB,
    "stream_failed_ping_traceroutes": FAILURE_TRACES_JOB,
}


def simulate_uncommitted_batch(base_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    commit_files = list(
        base_dir.glob(f"warehouse/*/*/_progress/*/*/commits/*{batch_id}*")
    )
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.fixture
def inputs(tmp_path):
    for dataset in DATASETS:
        write_source_file(tmp_path, dataset, [])
    return odd_data.generate_datasets(seed=2)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_path_status", "path_status_changes"),
        ("stream_failed_ping_traceroutes", "failed_ping_traceroutes_changes"),
    ],
)
def test_stream_recovers_from_crash_between_table_commits(
    warehouse, tmp_path, inputs, name, table
):
    job, rows = JOBS[name], inputs[MEASUREMENTS]
    job.run(warehouse, tmp_path, rows[0::2])
    with stop_at_commit(table):
        job.run(warehouse, tmp_path, rows[1::2])
    assert_matches_sql(
        job.run(warehouse, tmp_path), build_statement(name), str(tmp_path)
    )


def test_each_result_is_accepted_or_diverted_exactly_once(spark, warehouse, tmp_path):
    rows = odd_data.messages(random.Random(3), 300)
    in_window_rows = make_message_rows(
        [{"timestamp": NEW_YEAR_EPOCH + offset_s} for offset_s in (-600, 0, 60)], 10**6
    )
    out_of_window_rows = make_message_rows(
        [{"timestamp": NEW_YEAR_EPOCH + offset_s} for offset_s in (-601, 61)], 10**7
    )
    for batch_id, batch in enumerate(
        [rows[::2] + in_window_rows, rows[1::2] + out_of_window_rows]
    ):
        write_source_file(tmp_path, MESSAGES, batch)
        messages_df = MESSAGES.stream(spark, str(tmp_path))
        finish(*filters.start_timely_bronze(messages_df, warehouse, DRAIN))
        simulate_uncommitted_batch(tmp_path, batch_id)

    accepted_df = warehouse.table(bronze.TABLE).read()
    diverted_df = warehouse.table(filters.DIVERTED).read()
    expected_df = bronze.to_bronze(MESSAGES.read(spark, str(tmp_path)))
    assert_rows_equal(
        accepted_df.union(diverted_df.select(*bronze.COLUMNS)), expected_df
    )
    boundary_df = diverted_df.where("log_offset BETWEEN 1e6 AND 1e8").select(
        "lag_s", "reason"
    )
    assert_rows_equal(boundary_df, [(601, "late"), (-61, "future")])


def test_baselines_stay_fixed_across_restart(spark, warehouse, tmp_path, inputs):
    write_source_file(tmp_path, MEASUREMENTS, inputs[MEASUREMENTS])
    history_df = MEASUREMENTS.read(spark, str(tmp_path))
    for batch_id, baseline_input_df in enumerate([history_df, history_df.limit(0)]):
        write_source_file(tmp_path, COMMITS, inputs[COMMITS][batch_id::2])
        commits_df = COMMITS.stream(spark, str(tmp_path))
        finish(
            quality.start_baseline_alerts(
                commits_df, baseline_input_df, warehouse, DRAIN
            )
        )
        simulate_uncommitted_batch(tmp_path, batch_id)
    alerts_df = warehouse.table(quality.LATENCY_ALERTS).read()
    assert not alerts_df.isEmpty()
    assert_matches_sql(
        alerts_df, build_statement("stream_baseline_alerts"), str(tmp_path)
    )


def test_late_result_merges_two_sessions(warehouse, tmp_path):
    separate_df = SESSIONS_JOB.run(warehouse, tmp_path, [ping(0), ping(10_800)])
    assert_rows_equal(separate_df, [(1, 0, 0, 1, 1), (1, 10_800, 10_800, 1, 1)])
    merged_df = SESSIONS_JOB.run(
        warehouse, tmp_path, [ping(5_400, measurement_type="dns")]
    )
    assert_rows_equal(merged_df, [(1, 0, 10_800, 3, 2)])


def test_late_results_update_closed_multi_day_session(spark, warehouse, tmp_path):
    hourly_pings = [ping(ts) for ts in range(0, 4 * DAY, 3_600)]
    SESSIONS_JOB.run(
        warehouse, tmp_path, [*hourly_pings, ping(4 * DAY + 7_000), ping(9 * DAY)]
    )
    SESSIONS_JOB.run(warehouse, tmp_path, [ping(2 * DAY)])
    actual_df = SESSIONS_JOB.run(warehouse, tmp_path, [ping(4 * DAY + 1_700)])
    expected = [(1, 0, 4 * DAY + 7_000, 99, 99), (1, 9 * DAY, 9 * DAY, 1, 1)]
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(spark.table(f"{warehouse.database}.probe_sessions"), expected)


@pytest.mark.parametrize(
    "job",
    [SESSIONS_JOB, PATH_STATUS_JOB, FAILURE_TRACES_JOB],
    ids=["sessions", "status", "pairs"],
)
def test_on_time_batch_read_volume_does_not_grow_with_history(warehouse, tmp_path, job):
    original_read = Table.read
    read_stats = {1: [], 30: []}

    def read_and_record_stats(table, partitions=None):
        df = original_read(table, partitions)
        read_stats[history_days].append((len(df.inputFiles()), df.count()))
        return df

    for history_days in read_stats:
        data_dir = tmp_path / str(history_days)
        job.run(
            warehouse,
            data_dir,
            [failed(NEW_YEAR_EPOCH - day * DAY) for day in range(history_days)],
            FRESH_RUN_MODE,
        )
        write_source_file(data_dir, job.source, [failed(NEW_YEAR_EPOCH + 10)])
        with mock.patch.object(Table, "read", read_and_record_stats):
            finish(
                job.start(
                    job.source.stream(warehouse.spark, str(data_dir)), warehouse, DRAIN
                )
            )
    assert read_stats[30] == read_stats[1] != []


def test_later_pings_clear_loss_alert(warehouse, tmp_path):
    assert (
        LOSS_ALERTS_JOB.run(warehouse, tmp_path, [failed(), ping(), ping()]).count()
        == 3
    )
    assert LOSS_ALERTS_JOB.run(warehouse, tmp_path, [ping(), ping()]).count() == 3
    assert LOSS_ALERTS_JOB.run(warehouse, tmp_path, [ping()]).count() == 0


def test_late_success_clears_only_earlier_failures(warehouse, tmp_path):
    down_df = PATH_STATUS_JOB.run(
        warehouse, tmp_path, [failed(ts) for ts in (10, 20, 30, 30)]
    )
    assert_rows_equal(down_df, [(1, "192.0.2.1", 30, None, 3, "down")])
    failing_df = PATH_STATUS_JOB.run(warehouse, tmp_path, [ping(20), failed(5)])
    assert_rows_equal(failing_df, [(1, "192.0.2.1", 30, 20, 1, "failing")])


def test_traceroute_match_across_midnight_retracts_unmatched_failure(
    warehouse, tmp_path
):
    unmatched_df = FAILURE_TRACES_JOB.run(warehouse, tmp_path, [failed(DAY - 1)])
    assert_rows_equal(unmatched_df, [(1, "192.0.2.1", DAY - 1, None, None)])
    traces = [
        ping(DAY + offset_s, measurement_type="traceroute") for offset_s in (899, 900)
    ]
    assert_rows_equal(
        FAILURE_TRACES_JOB.run(warehouse, tmp_path, traces),
        [(1, "192.0.2.1", DAY - 1, DAY + 899, 900)],
    )


def test_traceroutes_at_join_window_bounds_match_in_any_arrival_order(
    warehouse, tmp_path
):
    FAILURE_TRACES_JOB.run(
        warehouse, tmp_path, [ping(0, measurement_type="traceroute")]
    )
    FAILURE_TRACES_JOB.run(warehouse, tmp_path, [failed(900)])
    matched_df = FAILURE_TRACES_JOB.run(
        warehouse, tmp_path, [ping(1_800, measurement_type="traceroute")]
    )
    assert_rows_equal(matched_df.select("offset_s"), [(-900,), (900,)])


@pytest.mark.parametrize("job", [SILVER_JOB, SESSIONS_JOB], ids=["append", "upsert"])
def test_fresh_start_resets_table_and_checkpoint(warehouse, tmp_path, job):
    job.run(warehouse, tmp_path / "old", [ping(prb_id=1)])
    job.run(warehouse, tmp_path / "new", [ping(prb_id=2)], FRESH_RUN_MODE)
    assert_rows_equal(
        job.run(warehouse, tmp_path / "new", mode=FRESH_RUN_MODE).select("prb_id"),
        [(2,)],
    )


def test_silver_does_not_resume_after_bronze_rebuild(warehouse, tmp_path):
    BRONZE_JOB.run(warehouse, tmp_path, make_message_rows([{"type": "ping"}]))
    finish(ingest.follow_bronze(warehouse, DRAIN))
    BRONZE_JOB.run(warehouse, tmp_path, mode=FRESH_RUN_MODE)
    with pytest.raises(RuntimeError, match="fresh start"):
        ingest.follow_bronze(warehouse, DRAIN)


def test_stream_rejects_table_written_by_batch_job(spark, warehouse, tmp_path):
    warehouse.table(silver.TABLE).replace(to_pings(spark, [ping()]))
    with pytest.raises(RuntimeError, match="written by a batch"):
        SILVER_JOB.run(warehouse, tmp_path, [ping()])
