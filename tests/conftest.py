from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from echolake.session import CALL_SITES_OPTION
from echolake.sources.warehouse import Warehouse, scratch_database
from tests import odd_data
from tests.support import DATASETS, write_source_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(CALL_SITES_OPTION, "false")
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample data."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of multi-file datasets with many nulls, duplicates, ties and extreme values."""
    data_dir = tmp_path_factory.mktemp("odd")
    for dataset, rows in odd_data.generate_datasets(seed=1).items():
        write_source_file(data_dir, dataset, rows[::2])
        write_source_file(data_dir, dataset, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty datasets."""
    data_dir = tmp_path_factory.mktemp("empty")
    for dataset in DATASETS:
        write_source_file(data_dir, dataset, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), scratch_database())
