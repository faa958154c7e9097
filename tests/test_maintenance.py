"""Tests that maintenance jobs are idempotent and recover from interruptions."""

import gzip
import os
from unittest import mock

import pytest
from pyspark.sql import functions as F

from echolake import schemas
from echolake.layers import bronze, gold
from echolake.maintenance import (
    backfill,
    bulk_load,
    compaction,
    dedup,
    probes,
    retention,
    star,
)
from echolake.operators import screening
from echolake.sources.datasets import COMMITS, MEASUREMENTS
from echolake.statements import build_statement
from tests.support import (
    PADDING_BYTES,
    DAY,
    NAN,
    NEW_YEAR_EPOCH,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_padded_pings,
    write_source_file,
    options,
    ping,
    stages_run,
    stop_at_commit,
    stream_into_bronze,
    to_frame,
    to_pings,
    epoch_to_utc,
)

MERGES = {
    "bronze_dedup_merge": (dedup.TABLE, dedup.build, dedup.merge_commits, dedup.read),
    "gold_fact_merge": (
        star.MERGED_FACT,
        star.build_fact,
        star.merge_fact,
        star.read_fact,
    ),
    "probe_current_upsert": (
        probes.TABLE,
        probes.build,
        probes.merge_commits,
        probes.read,
    ),
}


def results(spark, rows):
    return to_frame(spark, rows, schemas.BRONZE)


def get_partition_files(warehouse, spec, partition_value):
    return {
        path
        for path in warehouse.table(spec).read().inputFiles()
        if f"={partition_value}/" in path
    }


@pytest.mark.parametrize("name", MERGES)
def test_commits_are_merged_exactly_once_regardless_of_batching(
    spark, warehouse, odd_dir, name
):
    spec, build, merge, read = MERGES[name]
    commits_df = COMMITS.read(spark, odd_dir)
    commit_second = F.second("committed_at")
    build(warehouse, MEASUREMENTS.read(spark, odd_dir))
    with stop_at_commit(spec.name):
        merge(warehouse, commits_df.where(commit_second.isin(0, 40)))
    with stop_at_commit(spec.name, after=True):
        merge(warehouse, commits_df.where(commit_second.isin(10, 50)))
    merge(warehouse, commits_df)
    merge(warehouse, commits_df)
    assert_matches_sql(read(warehouse), build_statement(name), odd_dir)


def test_commits_are_reapplied_after_table_rebuild(spark, warehouse, odd_dir):
    for _ in range(2):
        probes.build(warehouse, MEASUREMENTS.read(spark, odd_dir))
        probes.merge_commits(warehouse, COMMITS.read(spark, odd_dir))
    assert_matches_sql(
        probes.read(warehouse), build_statement("probe_current_upsert"), odd_dir
    )


def test_dimension_merge_inserts_each_member_once(spark, warehouse):
    initial_rows = [ping(), ping(None, prb_id=None)]
    all_rows = [*initial_rows, ping(NEW_YEAR_EPOCH + DAY, prb_id=2)]
    star.merge_dimensions(warehouse, results(spark, initial_rows))
    first_stats_df, rerun_stats_df = (
        star.merge_dimensions(warehouse, results(spark, all_rows)) for _ in range(2)
    )
    assert_rows_equal(
        first_stats_df.drop("table_name"), [(2, 1, 3), (1, 0, 1), (2, 1, 3)]
    )
    assert_rows_equal(rerun_stats_df.select("rows_added"), [(0,)] * 3)
    for spec, build in gold.DIMENSION_BUILDERS.items():
        assert_rows_equal(
            warehouse.table(spec).read(), build(to_pings(spark, all_rows))
        )


def test_backfill_rewrites_only_affected_date_partitions(spark, warehouse):
    initial_rows = [ping(NEW_YEAR_EPOCH - 1), ping(NEW_YEAR_EPOCH), ping(None)]
    late_rows = [
        ping(NEW_YEAR_EPOCH + DAY - 1),
        ping(2**62),
        ping(NEW_YEAR_EPOCH - 2, measurement_type="dns"),
    ]
    backfill.build(warehouse, results(spark, initial_rows))
    files_before = get_partition_files(warehouse, backfill.TABLE, "2024-12-31")
    with stop_at_commit(backfill.TABLE.name):
        backfill.backfill(
            warehouse,
            results(spark, initial_rows + late_rows),
            results(spark, late_rows),
        )
    for _ in range(2):
        dates = backfill.backfill(
            warehouse,
            results(spark, initial_rows + late_rows),
            results(spark, late_rows),
        )
    assert dates == {"2025-01-01", None}
    assert (
        files_before
        and get_partition_files(warehouse, backfill.TABLE, "2024-12-31") == files_before
    )
    assert_rows_equal(
        warehouse.table(backfill.TABLE).read(),
        to_pings(spark, initial_rows + late_rows),
    )


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
def test_compaction_preserves_all_rows_after_crash(spark, warehouse, tmp_path, after):
    stream_into_bronze(
        spark, warehouse, tmp_path, [ping(), ping(NEW_YEAR_EPOCH - 1), {}]
    )
    compaction.compact(warehouse)
    files_before = get_partition_files(warehouse, bronze.HISTORY, "2024-12-31")
    for rows in ([ping(), {}], [ping(measurement_type="dns")]):
        stream_into_bronze(spark, warehouse, tmp_path, rows)
    with stop_at_commit(bronze.HISTORY.name, after):
        compaction.compact(warehouse)
    expected_df = results(
        spark,
        [ping(), {}] * 2 + [ping(NEW_YEAR_EPOCH - 1), ping(measurement_type="dns")],
    )
    assert_rows_equal(warehouse.table(bronze.TABLE).read(), expected_df)
    compaction.compact(warehouse)

    assert_rows_equal(
        warehouse.table(bronze.HISTORY).read().drop("event_date"), expected_df
    )
    assert_rows_equal(spark.table(warehouse.table(bronze.TABLE).name), expected_df)
    assert get_partition_files(warehouse, bronze.HISTORY, "2024-12-31") == files_before
    assert_rows_equal(
        compaction.describe(warehouse),
        [("2024-12-31", 1, 1, 1, 1), ("2025-01-01", 3, 2, 2, 1), (None, 2, 1, 0, 1)],
    )


def test_compaction_splits_large_partition_of_duplicates_evenly(
    spark, warehouse, tmp_path
):
    stream_into_bronze(
        spark, warehouse, tmp_path, [ping()] * 4_000 + [ping(NEW_YEAR_EPOCH - 1)]
    )
    file_bytes = (
        warehouse.table(bronze.TABLE).read().select("_metadata.file_size").first()[0]
    )
    compaction.compact(warehouse, target_file_bytes=file_bytes // 4 + 1)
    history_df = warehouse.table(bronze.HISTORY).read()
    rows_per_file = (
        history_df.select("_metadata.file_path").groupBy("file_path").count().collect()
    )
    min_count, *other_counts = sorted(count for _, count in rows_per_file)
    assert min_count == 1 and len(other_counts) == 4
    assert 850 < min(other_counts) and max(other_counts) < 1_150


def test_compaction_writes_one_file_when_partition_fits_target_size(spark, warehouse):
    rows = [ping(NEW_YEAR_EPOCH + second) for second in range(200)]
    bronze_df = warehouse.store(bronze.TABLE, results(spark, rows).repartition(40))
    file_bytes = bronze_df.select("_metadata.file_size").first()[0]
    compaction.compact(warehouse, target_file_bytes=4 * file_bytes)
    assert_rows_equal(
        compaction.describe(warehouse), [("2025-01-01", 200, 200, 200, 1)]
    )


def test_compaction_writes_rows_once_without_sorting(spark, warehouse):
    bronze_df = warehouse.store(
        bronze.TABLE, results(spark, make_padded_pings(400)).repartition(20)
    )
    total_bytes = sum(
        os.path.getsize(path.removeprefix("file://")) for path in bronze_df.inputFiles()
    )
    with stages_run(spark) as stages:
        # The input is just over four times the target file size, and the compacted output just under.
        compaction.compact(warehouse, target_file_bytes=total_bytes // 4 - 1)
    (write_stage,) = [stage for stage in stages if stage.outputRecords()]
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (400, 0)


def test_distinct_count_is_exact_without_full_shuffle(spark, warehouse):
    # Hashing skips nulls, so these two rows collide.
    colliding_rows = [ping(ttl=7), ping(size=7)]
    duplicate_rows = [ping(avg_value=value) for value in (0.0, -0.0, NAN, -NAN)]
    retention.build_history(
        warehouse,
        results(spark, make_padded_pings(400) + colliding_rows + duplicate_rows),
    )
    with stages_run(spark) as stages:
        assert_rows_equal(
            compaction.describe(warehouse), [("2025-01-01", 406, 404, 406, 1)]
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 400 * PADDING_BYTES / 10


def test_compaction_scans_once_to_plan_and_once_to_write(spark, warehouse):
    rows = [ping(NEW_YEAR_EPOCH + second) for second in range(400)]
    warehouse.store(bronze.TABLE, results(spark, rows).repartition(4))
    with stages_run(spark) as stages:
        compaction.compact(warehouse)
    assert sum(stage.inputRecords() for stage in stages) == 2 * 400
    assert warehouse.table(bronze.TABLE).pending().isEmpty()
    assert_rows_equal(warehouse.table(bronze.TABLE).read(), results(spark, rows))


def test_compaction_advances_watermark_to_latest_files_across_dates(spark, warehouse):
    table = warehouse.table(bronze.TABLE)
    seen_paths = set()
    for ts, mtime in [
        (NEW_YEAR_EPOCH, 1),
        (NEW_YEAR_EPOCH + DAY, 2),
        (NEW_YEAR_EPOCH, 3),
        (None, 3),
        (0, 3),
    ]:
        table.append(results(spark, [ping(ts)]))
        for path in set(table.read().inputFiles()) - seen_paths:
            os.utime(path.removeprefix("file://"), (mtime, mtime))
            seen_paths.add(path)
    expected_watermark = table.mark.past(table.pending())
    compaction.compact(warehouse)
    assert (expected_watermark.modified_at, len(expected_watermark.names)) == (3_000, 3)
    assert warehouse.table(bronze.TABLE).mark == expected_watermark


def test_describe_scans_history_twice(spark, warehouse):
    retention.build_history(
        warehouse, results(spark, [ping(prb_id=n % 390) for n in range(400)])
    )
    with stages_run(spark) as stages:
        assert_rows_equal(
            compaction.describe(warehouse), [("2025-01-01", 400, 390, 400, 1)]
        )
    assert sum(stage.inputRecords() for stage in stages) == 2 * 400


def test_describe_distinguishes_all_null_duplicates_from_unique_rows(spark, warehouse):
    compaction.compact(warehouse)
    assert_rows_equal(compaction.describe(warehouse), [])
    duplicate_rows = [
        {},
        {"measurement_type": "ping"},
        {"mver": ""},
        ping(measurement_type="Ping"),
    ]
    unique_rows = [
        {"fw": 1},
        {"fw": 2},
        ping(None),
        ping(2**62),
        ping(-1, measurement_type=None),
    ]
    warehouse.store(bronze.TABLE, results(spark, duplicate_rows * 3 + unique_rows))
    compaction.compact(warehouse)
    assert_rows_equal(
        compaction.describe(warehouse),
        [(None, 13, 7, 5, 1), ("1969-12-31", 1, 1, 0, 1), ("2025-01-01", 3, 1, 0, 1)],
    )


def test_duplicates_across_files_count_as_one_distinct_row(spark, warehouse):
    bronze_df = warehouse.store(
        bronze.TABLE, results(spark, [ping()] * 400).coalesce(1)
    )
    file_bytes = bronze_df.select("_metadata.file_size").first()[0]
    compaction.compact(warehouse, target_file_bytes=file_bytes // 4 + 1)
    assert_rows_equal(compaction.describe(warehouse), [("2025-01-01", 400, 1, 400, 4)])


def test_batch_read_returns_compacted_rows_and_newer_commits(
    spark, warehouse, tmp_path
):
    stream_into_bronze(spark, warehouse, tmp_path, [ping(NEW_YEAR_EPOCH - 1), ping()])
    (oldest_file,) = warehouse.table(bronze.TABLE).read().inputFiles()
    stream_into_bronze(spark, warehouse, tmp_path, [ping()])
    compaction.compact(warehouse)
    retention.expire(warehouse, NEW_YEAR_EPOCH)
    stream_into_bronze(spark, warehouse, tmp_path, [ping(0)])
    os.remove(oldest_file.removeprefix("file://"))
    assert_rows_equal(
        warehouse.table(bronze.TABLE).read(), results(spark, [ping(), ping(), ping(0)])
    )


def test_resent_result_rewrites_only_its_hour_partition(spark, warehouse):
    rows = [
        ping(NEW_YEAR_EPOCH),
        ping(NEW_YEAR_EPOCH + 1),
        ping(NEW_YEAR_EPOCH + DAY - 1),
    ]
    dedup.build(warehouse, results(spark, rows))
    files_before = get_partition_files(warehouse, dedup.TABLE, 23)
    rows[0] = ping(NEW_YEAR_EPOCH, lts=5, committed_at=epoch_to_utc(NEW_YEAR_EPOCH))
    dedup.merge_commits(warehouse, to_frame(spark, rows[:1], schemas.BRONZE_COMMITS))
    assert (
        files_before and get_partition_files(warehouse, dedup.TABLE, 23) == files_before
    )
    assert_rows_equal(dedup.read(warehouse), results(spark, rows))


def test_dedup_skips_ranking_and_sort_merge_join_for_single_version_rows(
    spark, warehouse
):
    rows = make_padded_pings(400)
    resent_row = ping(prb_id=0, committed_at=epoch_to_utc(NEW_YEAR_EPOCH))
    # Simulate commits with too many keys to broadcast.
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stages_run(spark) as build_stages:
            dedup.build(warehouse, results(spark, [*rows, ping(prb_id=1), rows[2]]))
        with stages_run(spark) as merge_stages:
            dedup.merge_commits(
                warehouse, to_frame(spark, [resent_row], schemas.BRONZE_COMMITS)
            )
    assert_rows_equal(dedup.read(warehouse), results(spark, [resent_row, *rows[1:]]))
    assert (
        sum(stage.shuffleWriteBytes() for stage in build_stages)
        < 1.5 * 400 * PADDING_BYTES
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in merge_stages)
        < 400 * PADDING_BYTES / 10
    )


def test_merge_scans_target_table_once(spark, warehouse):
    rows = [ping(prb_id=n) for n in range(400)]
    dedup.build(warehouse, results(spark, rows))
    rows[0] = ping(prb_id=0, lts=5, committed_at=epoch_to_utc(NEW_YEAR_EPOCH))
    with stages_run(spark) as stages:
        dedup.merge_commits(
            warehouse, to_frame(spark, rows[:1], schemas.BRONZE_COMMITS)
        )
    assert 400 <= sum(stage.inputRecords() for stage in stages) < 410
    assert_rows_equal(dedup.read(warehouse), results(spark, rows))


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["sparse_screen", "crowded_screen"]
)
def test_merge_deduplicates_edge_case_rows(spark, warehouse, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(screening, "CAPACITY", 0)
    null_key_rows = [
        {},
        ping(None),
        ping(prb_id=None, avg_value=NAN),
        ping(prb_id=None, mver=""),
    ]
    stale_rows = [ping(), ping(-1), ping(2**62)]
    dedup.build(warehouse, results(spark, (null_key_rows + stale_rows) * 2))
    new_rows = [
        row | {"lts": 5}
        for row in [*stale_rows, ping(None), ping(NEW_YEAR_EPOCH + DAY)]
    ]
    commits = [
        row | {"committed_at": epoch_to_utc(NEW_YEAR_EPOCH)}
        for row in (null_key_rows[:3] + new_rows) * 2
    ]
    for rows in ([], commits, commits):
        dedup.merge_commits(warehouse, to_frame(spark, rows, schemas.BRONZE_COMMITS))

    table = warehouse.table(dedup.TABLE)
    expected_df = results(spark, null_key_rows + new_rows)
    assert_rows_equal(dedup.read(warehouse), expected_df)
    assert_rows_equal(spark.table(table.name).select(*bronze.COLUMNS), expected_df)
    expected_partitions = {
        (None, None),
        ("1969-12-31", 23),
        ("2025-01-01", 0),
        ("2025-01-02", 0),
    }
    assert set(table.partitions()) == expected_partitions


def test_merge_retry_after_crash_preserves_staged_rows_and_leaves_no_orphan_files(
    spark, warehouse
):
    rows = [ping(), ping(prb_id=2)]
    dedup.build(warehouse, results(spark, rows))
    commit_df = to_frame(
        spark,
        [ping(lts=5, committed_at=epoch_to_utc(NEW_YEAR_EPOCH))],
        schemas.BRONZE_COMMITS,
    )
    with mock.patch.object(
        dedup, "latest_versions", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        dedup.merge_commits(warehouse, commit_df)
    assert_rows_equal(dedup.read(warehouse), results(spark, rows))

    dedup.merge_commits(warehouse, commit_df)
    warehouse.table(dedup.TABLE).free_unused()
    assert warehouse.table(dedup.TABLE).count_unread_files() == 0
    assert_rows_equal(dedup.read(warehouse), results(spark, [ping(lts=5), rows[1]]))


def test_retention_does_not_lose_or_duplicate_rows(spark, warehouse):
    cutoff = NEW_YEAR_EPOCH + 100
    expired_rows = [
        ping(ts) for ts in (-(2**63), 0, NEW_YEAR_EPOCH - 1, cutoff - 1, cutoff - 1)
    ]
    retained_rows = [ping(ts) for ts in (None, cutoff, NEW_YEAR_EPOCH + DAY, 2**63 - 1)]
    retention.build_history(warehouse, results(spark, expired_rows + retained_rows))
    files_before = get_partition_files(warehouse, bronze.HISTORY, "2025-01-02")

    with stop_at_commit(bronze.HISTORY.name):
        retention.expire(warehouse, cutoff)
    assert retention.read_archive(warehouse).isEmpty()
    for run_cutoff in (1, cutoff, cutoff):
        retention.expire(warehouse, run_cutoff)

    archive = warehouse.table(retention.ARCHIVE)
    history = warehouse.table(bronze.HISTORY)
    assert_rows_equal(
        archive.read().select(*bronze.COLUMNS), results(spark, expired_rows)
    )
    assert_rows_equal(
        history.read().select(*bronze.COLUMNS), results(spark, retained_rows)
    )
    assert get_partition_files(warehouse, bronze.HISTORY, "2025-01-02") == files_before


def test_retention_copies_rows_without_a_shuffle(spark, warehouse):
    expired_rows = [ping(NEW_YEAR_EPOCH - 1), ping(NEW_YEAR_EPOCH)]
    retained_rows = [ping(NEW_YEAR_EPOCH + 1)]
    retention.build_history(warehouse, results(spark, expired_rows + retained_rows))
    with stages_run(spark) as stages:
        retention.expire(warehouse, NEW_YEAR_EPOCH + 1)
    assert stages and not any(stage.shuffleWriteBytes() for stage in stages)
    assert_rows_equal(
        retention.read_archive(warehouse).drop("event_date"),
        results(spark, expired_rows),
    )
    assert_rows_equal(
        warehouse.table(bronze.TABLE).read(), results(spark, retained_rows)
    )


def test_bulk_load_ingests_each_archived_file_once(warehouse, tmp_path):
    archive_dir = tmp_path / "archive"
    (archive_dir / "2019").mkdir(parents=True)
    # Synthetic JSON lines, some intentionally malformed.
    (archive_dir / "new.jsonl").write_text(
        '{"prb_id": 1}\n\n[1]\n{"prb_id": \n{"prb_id": "1"}\n{}\n'
    )
    bulk_load.load_json_lines(warehouse, str(archive_dir))

    old_file = archive_dir / "2019" / "old.jsonl.gz"
    old_file.write_bytes(gzip.compress(b'{"prb_id": 2}\r\n'))
    os.utime(old_file, (1_546_300_800, 1_546_300_800))
    for _ in range(2):
        bulk_load.load_json_lines(warehouse, str(archive_dir))
    assert_rows_equal(
        warehouse.table(bronze.TABLE).read().select("prb_id"),
        [(1,), (1,), (None,), (2,)],
    )
