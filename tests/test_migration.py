"""Tests that migration preserves source rows or raises an error naming the mismatched table."""

from unittest import mock

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from echolake import schemas
from echolake.layers import bronze
from echolake.maintenance import migration
from echolake.plans.queries import warehouse_migration
from echolake.sources.warehouse import Table, Warehouse, scratch_database
from echolake.statements import has_statement, build_statement
from tests.support import (
    NAN,
    assert_rows_equal,
    options,
    ping,
    run_sql,
    stages_run,
    to_frame,
)


@pytest.fixture
def target(spark, warehouse, tmp_path):
    rows = [
        ping(),
        ping(),
        {},
        ping(avg_value=NAN, mver="", dst_name="bücher.example", fw=1),
    ]
    warehouse.table(bronze.TABLE).replace(to_frame(spark, rows, schemas.BRONZE))
    return Warehouse(
        spark, str(tmp_path / "other"), scratch_database(), "spark_catalog", "orc"
    )


def test_migration_is_idempotent_and_uses_target_format(spark, warehouse, target):
    for _ in range(2):
        migration.migrate(warehouse, target, [bronze.TABLE])
    migrated_df = spark.table(f"spark_catalog.{target.database}.bronze_measurements")
    assert_rows_equal(migrated_df, warehouse.table(bronze.TABLE).read())
    assert all(file.endswith(".orc") for file in migrated_df.inputFiles())


def test_migration_reports_mismatched_table_and_rejects_same_warehouse(
    warehouse, target
):
    original_replace = Table.replace

    def replace_with_swapped_columns(table, df):
        original_replace(table, df.withColumns({"fw": df["lts"], "lts": df["fw"]}))

    with mock.patch.object(Table, "replace", replace_with_swapped_columns):
        with pytest.raises(RuntimeError, match="bronze_measurements"):
            migration.migrate(warehouse, target, [bronze.TABLE])
    with pytest.raises(ValueError, match="must differ"):
        migration.migrate(warehouse, warehouse)


def test_migration_scans_source_and_target_once_each(spark, warehouse, target):
    with stages_run(spark) as stages:
        migration.migrate(warehouse, target, [bronze.TABLE])
    assert sum(stage.inputRecords() for stage in stages) == 2 * 4


def test_verification_scan_also_collects_column_stats(spark, warehouse, target):
    with stages_run(spark) as stages:
        counts = migration.migrate(warehouse, target, [bronze.TABLE], count=True)
        column_stats = migration.describe(target, [bronze.TABLE], counts).collect()
    assert sum(stage.inputRecords() for stage in stages) == 2 * 4
    assert_rows_equal(migration.describe(target, [bronze.TABLE]), column_stats)
    expected = {
        "prb_id": (4, 3, 1),
        "mver": (4, 1, 1),
        "lts": (4, 0, 0),
        "avg_value": (4, 3, None),
    }
    assert {
        row.column_name: row[-3:] for row in column_stats
    }.items() >= expected.items()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.distinct(),
        lambda df: df.dropna("all"),
        lambda df: df.replace("", None),
        lambda df: df.limit(0),
    ],
    ids=["lost_repeat", "lost_null_row", "lost_empty_text", "lost_all"],
)
def test_migration_detects_data_loss_with_count_enabled(warehouse, target, spoil):
    original_replace = Table.replace
    with mock.patch.object(
        Table, "replace", lambda table, df: original_replace(table, spoil(df))
    ):
        with pytest.raises(RuntimeError, match="bronze_measurements"):
            migration.migrate(warehouse, target, [bronze.TABLE], count=True)


def test_double_counted_task_metrics_do_not_fail_verification(spark, warehouse, target):
    row_count, checksum = migration.fingerprint(warehouse.table(bronze.TABLE).read())
    with mock.patch.object(
        Observation, "get", {"rows": 2 * row_count, "hashes": 2 * checksum}
    ):
        migration.migrate(warehouse, target, [bronze.TABLE])
    assert_rows_equal(
        target.table(bronze.TABLE).read(), warehouse.table(bronze.TABLE).read()
    )


def test_migration_inherits_session_conf_and_does_not_break_model_inference(
    spark, warehouse, target
):
    with options(spark, {"spark.sql.orc.compression.codec": "zlib"}):
        migration.migrate(warehouse, target, [bronze.TABLE], count=True)
    files = target.table(bronze.TABLE).read().inputFiles()
    assert files and all(file.endswith(".zlib.orc") for file in files)
    features = array_to_vector(F.array(F.col("id").cast("double")))
    train_df = spark.range(4).withColumns(
        {"label": F.col("id") % 2, "features": features}
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_migrated_column_stats_match_reference_sql_for_all_layers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for spec in migration.TABLES:
        sql = (
            build_statement(spec.name)
            if has_statement(spec.name)
            else f"FROM {spec.name}"
        )
        rows = run_sql(sql, data_dir).fetchall()
        for index, field in enumerate(spec.schema):
            data_type = field.dataType.simpleString()
            values = [row[index] for row in rows if row[index] is not None]
            counts = (
                len(rows),
                len(values),
                None if data_type == "double" else len(set(values)),
            )
            expected.append(
                (spec.name, index + 1, field.name, data_type, "orc", *counts)
            )
    assert len(expected) == 74
    assert_rows_equal(warehouse_migration(spark, data_dir), expected)
