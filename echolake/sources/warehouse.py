"""External tables in a Spark catalog, with atomic commits.

Overwriting files in place loses data if a job fails midway. Instead, each write goes to a new
directory, and the table or the affected partitions are then pointed at it. These locations are
also recorded in a small, numbered version file next to the data. Writing that file is the commit,
and it lets a new session discover its tables without a metastore.

Writes never delete data. :meth:`Table.unused_paths` lists the superseded paths.
"""

from __future__ import annotations

import copy
import hashlib
import json
import re
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from echolake.schemas import STRING
from echolake.session import configure, scratch_folder
from echolake.sources.catalog import CatalogEntry, Locations, Partition, quote
from echolake.sources.datasets import file_stream
from echolake.sources.files import Folder

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_WRITE_FOLDER_PATTERN = re.compile(r"write=(?P<version>\d+)_\w+")

# Write directories created by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partition columns."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    # SQL expression for a coarse clustering key within each partition, such as the hour.
    # Improves parallelism when there are few dates, and enables file skipping on read.
    cluster_by: str = "0"
    # Maximum rows per output file, enforced without a shuffle. 0 means no limit.
    rows_per_file: int = 0

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition and clustering key, merging small groups and splitting large ones."""
        clustered_df = rows.withColumn("_cluster", F.expr(self.cluster_by))
        return clustered_df.hint("rebalance", *self.partition_by, "_cluster").drop(
            "_cluster"
        )

    def open(self, warehouse: Warehouse, as_of: float | None = None) -> Table:
        """Open this table in the given warehouse."""
        return Table(warehouse, self, as_of)


@dataclass(frozen=True)
class StagingPartition:
    """A partition that stages rows for further processing during a write, avoiding a second scan.

    It is never committed: ``finish`` transforms any staged rows, which are added to the same write.
    """

    partition: Partition
    finish: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # Changes whenever the table is dropped and recreated; stream checkpoints are scoped to it.
    generation: str = ""
    # Maps each partition name, such as ``event_date=2025-01-01``, to its data directory.
    folders: dict[str, str] = field(default_factory=dict)
    # The committed position of each incremental job, usually its last step number.
    positions: dict[str, Any] = field(default_factory=dict)
    committed_at: float = 0.0


class Warehouse:
    """A database whose tables share a root location. It is created if it doesn't exist.

    ``catalog`` must support external tables and defaults to the session's current catalog.
    ``table_format`` is a Spark file format, such as ``parquet`` or ``orc``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str,
        catalog: str | None = None,
        table_format: str = "parquet",
    ) -> None:
        self.spark = configure(spark)
        self.database = database
        self.table_format = table_format
        self.location = Folder(spark, f"{location}/{database}").absolute()
        self._name = f"`{catalog}`.`{database}`" if catalog else f"`{database}`"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {quote(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty database in the shared scratch directory for a one-off run."""
        return cls(spark, scratch_folder(spark, "warehouse"), scratch_database())

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a handle to the same database, bound to another session."""
        warehouse = copy.copy(self)
        warehouse.spark = configure(spark)
        return warehouse

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified SQL identifier of a table or view."""
        return f"{self._name}.`{name}`"

    def table(self, spec: TableSpec, as_of: float | None = None) -> Table:
        """Open a table at its latest version, or as of a timestamp in epoch seconds."""
        return spec.open(self, as_of)

    def tables(self, as_of: float | None = None) -> list[Table]:
        """Open all tables with empty schemas, for file maintenance."""
        version_dirs = Folder(self.spark, self.location).glob("*/_versions")
        specs = [
            TableSpec(path.partition("/")[0], StructType()) for path in version_dirs
        ]
        return [self.table(spec, as_of) for spec in specs]

    def store(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()


class Table:
    """A snapshot of a table at the time it was opened, plus changes made through this instance.

    A table supports one writer at a time. A conflicting commit raises :class:`FileExistsError`
    and leaves the table unchanged. Except on HDFS, conflict detection can miss a simultaneous
    commit, so it is a best-effort check rather than a lock.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, as_of: float | None = None
    ) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.name = warehouse.qualified(spec.name)
        self._spark = warehouse.spark
        self._root = Folder(self._spark, f"{warehouse.location}/{spec.name}")
        self._format = warehouse.table_format
        self._options = (
            {"maxRecordsPerFile": spec.rows_per_file} if spec.rows_per_file else {}
        )
        self._version = self._latest_version(as_of)

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._version.number > 0

    @property
    def generation(self) -> str:
        """An ID that is stable until the table is dropped."""
        return self._version.generation

    @property
    def location(self) -> str:
        """The data directory of an unpartitioned table."""
        return f"{self._root.location}/{self._version.folders[_WHOLE_TABLE]}"

    def position(self, job: str, default: Any = -1) -> Any:
        """Return the last position committed by ``job``, or ``default`` if there is none."""
        return self._version.positions.get(job, default)

    def partitions(self) -> list[Partition]:
        """List the partitions of a partitioned table."""
        return [self._partition_values(name) for name in self._version.folders]

    def file_counts(self) -> dict[Partition, int]:
        """Count the data files in each partition without opening them."""
        return {
            self._partition_values(name): len(self._root.glob(f"{path}/[^_.]*"))
            for name, path in self._version.folders.items()
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        return self._read(self._version.folders, partitions)

    def stream(self, rate_limited: bool = True) -> DataFrame:
        """Stream a table that receives streaming appends: existing rows, then each new commit."""
        return file_stream(self._spark, self.spec.schema, rate_limited).load(
            self.location, self._format
        )

    def prepare(self, fresh: bool = False) -> Table:
        """Create the table if it doesn't exist. ``fresh`` recreates it and resets checkpoints."""
        if self.exists and not fresh:
            self._update_catalog()
        elif self.spec.partition_by:
            self._commit(_new_id(), {}, {})
        else:
            write_dir = self._new_folder()
            self._root.make(write_dir)
            self._commit(_new_id(), {_WHOLE_TABLE: write_dir}, {})
        return self

    def replace(self, rows: DataFrame) -> None:
        """Recreate the table from ``rows``. The old data stays readable until the write commits."""
        self._commit(_new_id(), self._write(rows), {})

    def replace_partitions(
        self,
        rows: DataFrame,
        emptied: Iterable[Partition] = (),
        positions: Mapping[str, Any] | None = None,
        arranged: bool = False,
        aside: StagingPartition | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions in ``emptied`` are cleared even if they receive no new rows.
        ``positions`` are committed atomically with the data. Set ``arranged`` if ``rows`` is
        already repartitioned to match the desired file layout.
        """
        dropped = {self._partition_name(partition) for partition in emptied}
        retained_dirs = {
            name: path
            for name, path in self._version.folders.items()
            if name not in dropped
        }
        self._commit(
            self.generation or _new_id(),
            retained_dirs | self._write(rows, arranged, aside),
            self._version.positions | dict(positions or {}),
        )

    def append(self, rows: DataFrame) -> None:
        """Append to an unpartitioned batch table. An interrupted write may leave partial data."""
        writer = rows.to(self.spec.schema).write.options(**self._options)
        writer.save(self.prepare().location, self._format, "append")
        self._spark.catalog.refreshTable(self.name)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to an unpartitioned table."""
        data_dir = Folder(self._spark, self.location)
        # Readers of a streaming file sink see only the files in its commit log.
        if not data_dir.exists("_spark_metadata") and data_dir.glob("part-*"):
            raise RuntimeError(
                f"{self.name} was written by a batch; a stream needs a fresh start."
            )
        writer = rows.to(self.spec.schema).writeStream.format(self._format)
        return writer.options(path=self.location, **self._options)

    def progress_folders(self) -> list[str]:
        """List the checkpoint directory of the stream writing to this table, if one has started."""
        paths = self._root.glob(f"_progress/{self.generation}/*") if self.exists else []
        return [f"{self._root.location}/{path}" for path in paths]

    def progress_folder(self, writer_name: str) -> str:
        """Return the checkpoint directory for the single stream allowed to write to this table."""
        checkpoint_dir = (
            f"{self._root.location}/_progress/{self.generation}/{writer_name}"
        )
        for existing_dir in self.progress_folders():
            if existing_dir != checkpoint_dir:
                raise RuntimeError(
                    f"{self.name} is filled by '{existing_dir.rpartition('/')[2]}', "
                    f"so '{writer_name}' needs a fresh start or a table of its own."
                )
        return checkpoint_dir

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted paths that no later version can reference."""
        return [f"{self._root.location}/{path}" for path in self._unused()]

    def free_unused(self) -> None:
        """Delete unused paths, but only within directories created by this process."""
        for path in self._unused():
            if f"{self._root.location}/{path.partition('/')[0]}" in _own_folders:
                self._root.remove(path)
                _own_folders.discard(f"{self._root.location}/{path}")

    def count_unread_files(self) -> int:
        """Count the stored data files that this table version doesn't reference."""
        active_dirs = set(self._version.folders.values())
        return sum(
            path.rpartition("/")[0] not in active_dirs
            for path, _ in self._root.data_files()
        )

    def _unused(self) -> list[str]:
        active_dirs = set(self._version.folders.values())
        depths = {path.partition("/")[0]: path.count("/") for path in active_dirs}
        write_matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._root.glob("write=*"))
        )
        return [
            path
            for match in write_matches
            if int(match["version"]) <= self._version.number
            for path in self._root.glob(match[0] + "/*=*" * depths.get(match[0], 0))
            if path not in active_dirs
        ]

    def _new_folder(self) -> str:
        write_dir = f"write={self._version.number + 1}_{_new_id()}"
        _own_folders.add(f"{self._root.location}/{write_dir}")
        return write_dir

    def _partition_name(self, partition: Partition) -> str:
        pairs = zip(self.spec.partition_by, partition, strict=True)
        return "/".join(
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in pairs
        )

    def _partition_values(self, name: str) -> Partition:
        def parse_value(column: str, text: str) -> str | int | None:
            if text == _NULL_PARTITION_VALUE:
                return None
            return text if self.spec.schema[column].dataType == STRING else int(text)

        return tuple(
            parse_value(*segment.split("=")) for segment in name.split("/") if segment
        )

    def _read(
        self, data_dirs: dict[str, str], partitions: Iterable[Partition] | None
    ) -> DataFrame:
        schema = self.spec.schema
        names = (
            data_dirs if partitions is None else map(self._partition_name, partitions)
        )
        paths = [
            f"{self._root.location}/{data_dirs[name]}"
            for name in names
            if name in data_dirs
        ]
        reader = self._spark.read.schema(schema)
        if paths and self.spec.partition_by:
            reader = reader.option("basePath", self._root.location)
        df = reader.load(paths, self._format).select(*schema.names)
        # limit(0) lets the optimizer eliminate joins and unions with a table that has no files.
        return df if paths else df.limit(0)

    def _write(
        self,
        rows: DataFrame,
        arranged: bool = False,
        aside: StagingPartition | None = None,
    ) -> dict[str, str]:
        write_dir = self._new_folder()
        data_dirs = self._add_files(write_dir, rows, arranged)
        if aside:
            processed_df = aside.finish(self._read(data_dirs, [aside.partition]))
            data_dirs = self._add_files(
                write_dir, processed_df, arranged, mode="append"
            )
            data_dirs.pop(self._partition_name(aside.partition), None)
        return data_dirs

    def _add_files(
        self, write_dir: str, rows: DataFrame, arranged: bool, mode: str = "error"
    ) -> dict[str, str]:
        partition_by = self.spec.partition_by
        rows = rows.to(self.spec.schema)
        if partition_by and not arranged:
            rows = self.spec.arrange(rows)
        writer = rows.write.options(**self._options).partitionBy(*partition_by)
        writer.save(f"{self._root.location}/{write_dir}", self._format, mode)
        output_paths = self._root.glob(write_dir + "/*=*" * len(partition_by))
        return {path.partition("/")[2]: path for path in output_paths}

    def _latest_version(self, as_of: float | None) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = 0, 1
        while step:
            if self._root.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if as_of is not None:
            numbers = range(1, number + 1)
            number = bisect_right(
                numbers, as_of, key=lambda n: self._read_version(n).committed_at
            )
        return self._read_version(number) if number else _Version()

    def _read_version(self, number: int) -> _Version:
        return _Version(**json.loads(self._root.read_text(_version_file(number))))

    def _commit(
        self, generation: str, data_dirs: dict[str, str], positions: dict[str, Any]
    ) -> None:
        version = _Version(
            self._version.number + 1, generation, data_dirs, positions, time.time()
        )
        self._root.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._version = version
        self._update_catalog()

    def _locations(self, version: _Version) -> Locations:
        return {
            self._partition_values(name): f"{self._root.location}/{path}"
            for name, path in version.folders.items()
        }

    def _update_catalog(self) -> None:
        self._register(self.name)

    def _register(self, name: str) -> None:
        """Sync missing commits to the catalog so that SQL queries see the same data."""
        schema = self.spec.schema
        latest = self._version.number
        definition = repr(
            (self._root.location, self._format, schema.json(), self.spec.partition_by)
        )
        layout_hash = hashlib.sha256(definition.encode()).hexdigest()[:16]
        entry = CatalogEntry(self._spark, name, self.spec.partition_by)
        label = entry.label()
        catalog_hash, _, catalog_version = (label or "").partition("@")
        if catalog_hash == layout_hash and int(catalog_version) <= latest:
            for old, new in pairwise(
                map(self._read_version, range(int(catalog_version), latest + 1))
            ):
                entry.repoint(
                    self._locations(old),
                    self._locations(new),
                    f"{layout_hash}@{new.number}",
                )
            return
        if label is not None:
            entry.drop()
        if self.spec.partition_by:
            entry.create(schema, self._format, f"{self._root.location}/_base", label="")
            entry.repoint({}, self._locations(self._version), f"{layout_hash}@{latest}")
        else:
            entry.create(schema, self._format, self.location, f"{layout_hash}@{latest}")


def scratch_database() -> str:
    """Generate a unique name for a scratch database."""
    return f"echolake_{_new_id()}"


def _new_id() -> str:
    return uuid.uuid4().hex[:12]


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"
