"""A table that receives streaming appends while older commits are compacted into a history table.

Batch reads union the history with the uncompacted commits, so they see each row exactly once.
Downstream streams read only the commits, so compaction never causes rows to be reprocessed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.sources.catalog import CatalogEntry, quote
from echolake.sources.files import Folder
from echolake.sources.warehouse import Table, TableSpec, Warehouse

_FILE_NAME = "_metadata.file_name"
_MODIFIED_AT = "unix_millis(_metadata.file_modification_time)"


class FileWatermark(NamedTuple):
    """A high-water mark that tracks which of a table's committed files a job has processed.

    File modification times never decrease between commits, so the watermark only needs a
    timestamp in milliseconds and, to break ties, the processed file names at that timestamp.
    """

    modified_at: int = -1
    names: Sequence[str] = ()

    @classmethod
    def of_stream(cls, spark: SparkSession, checkpoint_dir: str) -> FileWatermark:
        """Build a watermark from the last committed batch in a stream's checkpoint."""
        checkpoint = Folder(spark, checkpoint_dir)
        batch_ids = [
            name.removeprefix("commits/") for name in checkpoint.glob("commits/*")
        ]
        if (
            last_batch_id := max(map(int, filter(str.isdigit, batch_ids)), default=None)
        ) is None:
            return cls()
        offset = json.loads(
            checkpoint.read_text(f"offsets/{last_batch_id}").splitlines()[-1]
        )["logOffset"]
        source_log_glob = (
            f"{checkpoint.location}/sources/0/{{{offset},{offset}.compact}}"
        )
        files_df = (
            spark.read.schema("path string, timestamp long")
            .json(source_log_glob)
            .dropna()
        )
        return cls().past(files_df, "substring_index(path, '/', -1)", "timestamp")

    def past(
        self, df: DataFrame, name_expr: str = _FILE_NAME, time_expr: str = _MODIFIED_AT
    ) -> FileWatermark:
        """Return the watermark advanced to cover the source files of ``df``."""
        files_by_time_df = df.groupBy(F.expr(time_expr).alias("time")).agg(
            F.collect_set(F.expr(name_expr))
        )
        modified_at, names = files_by_time_df.orderBy(F.desc("time")).first() or self
        previous_names = self.names if modified_at == self.modified_at else ()
        return FileWatermark(modified_at, sorted({*names, *previous_names}))

    def covers(self, name: str, modified_at: int) -> bool:
        """Return whether the file has already been processed."""
        is_tied = modified_at == self.modified_at
        return name in self.names if is_tied else modified_at < self.modified_at

    def beyond(self) -> str:
        """Return a SQL predicate for unprocessed files. Spark prunes the others from the scan."""
        names = ", ".join(map(quote, self.names or [""]))
        is_new = f"{_MODIFIED_AT} > {self.modified_at} OR {_FILE_NAME} NOT IN ({names})"
        return f"{_MODIFIED_AT} >= {self.modified_at} AND ({is_new})"


@dataclass(frozen=True, kw_only=True)
class TieredSpec(TableSpec):
    """A spec for an unpartitioned table and the partitioned history table it is compacted into."""

    history: TableSpec

    def open(self, warehouse: Warehouse, as_of: float | None = None) -> TieredTable:
        """Open the table with both of its tiers."""
        return TieredTable(warehouse, self, as_of)


class TieredTable(Table):
    """A table whose streaming appends and history compaction run without blocking each other.

    After the first compaction, the catalog exposes the table as a view over both tiers.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TieredSpec, as_of: float | None = None
    ) -> None:
        super().__init__(warehouse, spec, as_of)
        self.history = warehouse.table(spec.history, as_of)

    @property
    def is_compacted(self) -> bool:
        """Whether the table has been compacted. History from earlier generations is ignored."""
        return self.history.position(self.generation, None) is not None

    @property
    def mark(self) -> FileWatermark:
        """The watermark of the commits compacted into the history table."""
        return FileWatermark(*self.history.position(self.generation, ()))

    def read(self) -> DataFrame:
        """Return the union of the history table and the uncompacted commits."""
        if not self.is_compacted:
            return super().read()
        columns = self.spec.schema.names
        return self.history.read().select(columns).union(self.pending().select(columns))

    def pending(self) -> DataFrame:
        """Return the uncompacted rows, including the file ``_metadata`` column."""
        return super().read().select("*", "_metadata").where(self.mark.beyond())

    def absorb(self, df: DataFrame, watermark: FileWatermark) -> None:
        """Overwrite history partitions and advance the compaction watermark in a single commit.

        ``df`` must already be repartitioned to match the desired file layout.
        """
        stale_partitions = () if self.is_compacted else self.history.partitions()
        self.history.replace_partitions(
            df, stale_partitions, {self.generation: watermark}, arranged=True
        )
        self._update_catalog()

    def has_all_commits(self) -> bool:
        """Return whether all committed files remain, so a stream can replay from the start."""
        if not self.is_compacted:
            return True
        committed_files = {
            path.rpartition("/")[2] for path in super().read().inputFiles()
        }
        return committed_files <= {
            name for name, _ in Folder(self._spark, self.location).data_files()
        }

    def count_unread_files(self) -> int:
        """Count the data files in both tiers that table reads no longer use."""
        compacted_count = len(self._commit_files([self.mark]))
        return (
            compacted_count
            + super().count_unread_files()
            + self.history.count_unread_files()
        )

    def _unused(self) -> list[str]:
        if not self.is_compacted:
            return super()._unused()
        consumer_watermarks = [
            FileWatermark.of_stream(self._spark, checkpoint_dir)
            for table in self.warehouse.tables()
            for checkpoint_dir in table.progress_folders()
            if checkpoint_dir.endswith(self.generation)
        ]
        return super()._unused() + self._commit_files([self.mark, *consumer_watermarks])

    def _commit_files(self, watermarks: Sequence[FileWatermark]) -> list[str]:
        write_dir = self.location.rpartition("/")[2]
        files = Folder(self._spark, self.location).data_files()
        return [
            f"{write_dir}/{name}"
            for name, mtime in files
            if all(w.covers(name, mtime) for w in watermarks)
        ]

    def _update_catalog(self) -> None:
        if not self.is_compacted:
            super()._update_catalog()
            return
        commits_table = self.warehouse.qualified(f"{self.spec.name}_commits")
        self._register(commits_table)
        self._spark.catalog.refreshTable(commits_table)
        columns = ", ".join(self.spec.schema.names)
        CatalogEntry(self._spark, self.name).define_view(
            f"SELECT {columns} FROM {self.history.prepare().name} UNION ALL "
            f"SELECT {columns} FROM {commits_table} WHERE {self.mark.beyond()}"
        )
