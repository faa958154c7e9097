"""Tests for warehouse tables: atomic commits, catalog recovery and data file retention."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from echolake.operators.lineage import materialize, release
from echolake.schemas import BIGINT, STRING, columns
from echolake.session import scratch_folder
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.upserts import UpsertTable
from tests.support import assert_rows_equal, to_frame

SCHEMA = columns(day=STRING, amount=BIGINT)
UNPARTITIONED_TABLE = TableSpec("whole", SCHEMA)
PARTITIONED_TABLE = TableSpec("divided", SCHEMA, ("day",))
MONDAY, TUESDAY = "2024-12-30", "2024-12-31"


@pytest.fixture
def rows(spark):
    return lambda *pairs: to_frame(
        spark, [{"day": day, "amount": amount} for day, amount in pairs], SCHEMA
    )


def assert_table_rows(warehouse, spec, expected):
    table = warehouse.table(spec)
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(warehouse.spark.table(table.name).select(*SCHEMA.names), expected)


@pytest.mark.parametrize("spec", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_failed_write_leaves_table_unchanged(warehouse, rows, spec):
    warehouse.table(spec).replace(rows((MONDAY, 1)))
    failing_df = rows((MONDAY, 2)).withColumn(
        "amount", F.raise_error("broken").cast("bigint")
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.table(spec).replace(failing_df)
    assert_table_rows(warehouse, spec, [(MONDAY, 1)])


def test_replace_partitions_changes_only_written_or_emptied_partitions(warehouse, rows):
    table = warehouse.table(PARTITIONED_TABLE)
    table.replace(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace_partitions(rows((None, 4), ("0001-01-01", 5)), emptied=[(TUESDAY,)])
    assert_table_rows(
        warehouse, PARTITIONED_TABLE, [(MONDAY, 1), (None, 4), ("0001-01-01", 5)]
    )
    assert [Path(path).name for path in table.unused_paths()] == [
        f"day={TUESDAY}",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_reader_snapshot_is_isolated_from_replace(warehouse, rows):
    snapshot_df = warehouse.store(UNPARTITIONED_TABLE, rows((MONDAY, 1)))
    warehouse.table(UNPARTITIONED_TABLE).replace(rows())
    assert_rows_equal(snapshot_df, [(MONDAY, 1)])
    assert_table_rows(warehouse, UNPARTITIONED_TABLE, [])


def test_prepare_restores_latest_version_after_catalog_drop(
    spark, warehouse, rows, tmp_path
):
    table = warehouse.table(PARTITIONED_TABLE)
    for step in range(6):
        table.replace_partitions(rows((MONDAY, step)), positions={"job": step})
    spark.sql(f"DROP TABLE {table.name}")

    reopened = Warehouse(spark, str(tmp_path / "warehouse"), warehouse.database)
    assert reopened.table(PARTITIONED_TABLE).prepare().position("job") == 5
    assert_table_rows(reopened, PARTITIONED_TABLE, [(MONDAY, 5)])


def test_commit_updates_only_changed_partitions_in_catalog(spark, warehouse, rows):
    warehouse.table(PARTITIONED_TABLE).replace(rows((MONDAY, 1), (TUESDAY, 2)))
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        warehouse.table(PARTITIONED_TABLE).replace_partitions(rows((TUESDAY, 3)))
    executed_sql = " ".join(call.args[0] for call in sql_spy.call_args_list)
    assert "SET LOCATION" in executed_sql
    assert not any(token in executed_sql for token in ("DROP", "CREATE", "ADD", MONDAY))
    assert_table_rows(warehouse, PARTITIONED_TABLE, [(MONDAY, 1), (TUESDAY, 3)])


def test_catalog_syncs_missed_commits(warehouse, rows):
    table = warehouse.table(PARTITIONED_TABLE)
    table.replace(rows((MONDAY, 1)))
    with mock.patch.object(table, "_update_catalog"):
        table.replace_partitions(rows((TUESDAY, 2)), emptied=[(MONDAY,)])
    table.replace_partitions(rows((None, 3)))
    assert_table_rows(warehouse, PARTITIONED_TABLE, [(TUESDAY, 2), (None, 3)])


def test_release_deletes_only_materialized_intermediate_results(warehouse, rows):
    table_df = warehouse.store(UNPARTITIONED_TABLE, rows((MONDAY, 1)))
    intermediate_df = materialize(rows((MONDAY, 2)))
    file = Path(intermediate_df.inputFiles()[0].removeprefix("file://"))
    assert file.exists()
    release(table_df, intermediate_df, intermediate_df)
    assert not file.exists()
    assert_rows_equal(table_df, [(MONDAY, 1)])


def test_conflicting_commit_from_stale_writer_is_rejected(warehouse, rows):
    first_writer = warehouse.table(UNPARTITIONED_TABLE)
    stale_writer = warehouse.table(UNPARTITIONED_TABLE)
    first_writer.replace(rows((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows((MONDAY, 2)))
    assert_table_rows(warehouse, UNPARTITIONED_TABLE, [(MONDAY, 1)])


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, rows):
    name = warehouse.table(UNPARTITIONED_TABLE).name
    rows((MONDAY, 1)).write.saveAsTable(name)
    with pytest.raises(RuntimeError, match="not an external table"):
        warehouse.table(UNPARTITIONED_TABLE).prepare()
    assert_rows_equal(spark.table(name), [(MONDAY, 1)])


def test_upserts_handle_batch_retries_and_compaction(spark, warehouse, rows):
    table = UpsertTable(warehouse, UNPARTITIONED_TABLE, ["day"], fold_after=2).prepare()
    table.write(rows((MONDAY, 0), (TUESDAY, 0), (None, 0)), batch_id=0)
    table.write(rows((TUESDAY, 1)), batch_id=1, is_deleted=F.lit(True))
    for batch_id in (2, 3, 4):
        table.write(rows((None, 99)), batch_id)
        table.write(rows((MONDAY, batch_id)), batch_id)
    assert len(table.changes.partitions()) == 2
    assert_rows_equal(table.entries(before=4), [(MONDAY, 3), (None, 0)])
    assert_rows_equal(table.read(), [(MONDAY, 4), (None, 0)])
    assert_rows_equal(
        spark.table(f"{warehouse.database}.whole"), [(MONDAY, 4), (None, 0)]
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert scratch_folder(cluster_session, "rows").startswith("hdfs:///shared/")
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")
