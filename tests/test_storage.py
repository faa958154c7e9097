"""Test that live bronze maintenance never deletes files needed by readers, downstream streams or other runs."""

import os
import time
from pathlib import Path
from unittest import mock

import pytest

from echolake import schemas
from echolake.layers import bronze, silver
from echolake.maintenance import compaction, retention, storage
from echolake.sources.files import Folder
from echolake.streaming.ingest import follow_bronze
from echolake.streaming.runtime import DRAIN, RunMode, finish
from tests.support import (
    HOUR,
    NEW_YEAR_EPOCH,
    SimulatedCrash,
    assert_rows_equal,
    ping,
    stream_into_bronze,
    to_frame,
)

EXPIRED_TIMESTAMP = NEW_YEAR_EPOCH - 1


@pytest.fixture
def commit(spark, warehouse, tmp_path):
    return lambda *rows: stream_into_bronze(spark, warehouse, tmp_path, rows)


def list_commit_files(warehouse):
    return set(
        Path(warehouse.table(bronze.TABLE).location.removeprefix("file:")).glob(
            "part-*"
        )
    )


def assert_probe_ids(warehouse, spec, expected):
    table = warehouse.table(spec).prepare()
    for df in (table.read(), warehouse.spark.table(table.name)):
        assert_rows_equal(df.select("prb_id"), [(probe_id,) for probe_id in expected])


def test_bronze_maintenance_deletes_only_files_consumed_by_silver(warehouse, commit):
    commit(ping(EXPIRED_TIMESTAMP, prb_id=1), ping(prb_id=2))
    finish(follow_bronze(warehouse, DRAIN))
    consumed_files = list_commit_files(warehouse)
    commit(ping(EXPIRED_TIMESTAMP, prb_id=3), ping(None, prb_id=4))
    pending_files = list_commit_files(warehouse) - consumed_files

    storage.run_maintenance(warehouse, NEW_YEAR_EPOCH, grace_seconds=0)
    assert (
        consumed_files
        and pending_files
        and list_commit_files(warehouse) == pending_files
    )

    commit(ping(EXPIRED_TIMESTAMP, prb_id=5))
    finish(follow_bronze(warehouse, DRAIN))
    with mock.patch.object(Folder, "remove", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        storage.vacuum(warehouse, grace_seconds=0)
    assert warehouse.table(bronze.TABLE).count_unread_files() == 1
    storage.vacuum(warehouse, grace_seconds=0)
    assert warehouse.table(bronze.TABLE).count_unread_files() == 0

    with pytest.raises(RuntimeError, match="replay"):
        follow_bronze(warehouse, RunMode(drain=True, fresh=True))
    assert_probe_ids(warehouse, bronze.TABLE, [2, 4, 5])
    assert_probe_ids(warehouse, silver.TABLE, [1, 2, 3, 4, 5])
    assert_rows_equal(retention.read_archive(warehouse).select("prb_id"), [(1,), (3,)])


def test_replaced_files_are_retained_until_grace_period_ends(warehouse, commit):
    commit(ping(EXPIRED_TIMESTAMP, prb_id=1), ping(prb_id=2))
    snapshot_df = warehouse.table(bronze.TABLE).read()
    storage.run_maintenance(warehouse, NEW_YEAR_EPOCH, grace_seconds=HOUR)
    assert storage.unused_paths(warehouse, HOUR) == []
    assert snapshot_df.count() == 2

    with mock.patch.object(storage, "time", mock.Mock(time=lambda: time.time() + HOUR)):
        (replaced_file,) = list_commit_files(warehouse)
        unused_names = {
            Path(path).name for path in storage.unused_paths(warehouse, HOUR)
        }
        assert {replaced_file.name, "event_date=2024-12-31"} <= unused_names
        storage.vacuum(warehouse, HOUR)
        assert storage.unused_paths(warehouse, HOUR) == []
    assert_probe_ids(warehouse, bronze.TABLE, [2])


def test_files_from_another_run_are_listed_but_not_deleted(warehouse, commit):
    with mock.patch("echolake.sources.warehouse._own_folders", set()):
        commit(ping())
    (file,) = list_commit_files(warehouse)
    storage.run_maintenance(warehouse, grace_seconds=0)
    assert file.exists()
    assert storage.unused_paths(warehouse, 0) == [f"file:{file}"]


def test_commit_with_same_mtime_as_compacted_commit_is_preserved(spark, warehouse):
    for probe_id in (1, 2, 3):
        warehouse.table(bronze.TABLE).append(
            to_frame(spark, [ping(prb_id=probe_id)], schemas.BRONZE)
        )
        for file in list_commit_files(warehouse):
            os.utime(file, (NEW_YEAR_EPOCH, NEW_YEAR_EPOCH))
        if probe_id < 3:
            compaction.compact(warehouse)
    storage.vacuum(warehouse, grace_seconds=0)
    assert_probe_ids(warehouse, bronze.TABLE, [1, 2, 3])


def test_replacing_bronze_drops_history_but_preserves_archive(spark, warehouse, commit):
    commit(ping(EXPIRED_TIMESTAMP, prb_id=1), ping(prb_id=2), ping(None, prb_id=3))
    storage.run_maintenance(warehouse, NEW_YEAR_EPOCH)
    warehouse.table(bronze.TABLE).replace(
        to_frame(spark, [ping(prb_id=4)], schemas.BRONZE)
    )
    assert_probe_ids(warehouse, bronze.TABLE, [4])
    storage.run_maintenance(warehouse, NEW_YEAR_EPOCH, grace_seconds=0)
    assert_probe_ids(warehouse, bronze.TABLE, [4])
    assert_rows_equal(retention.read_archive(warehouse).select("prb_id"), [(1,)])
