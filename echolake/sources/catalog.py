"""Spark catalog registration, which makes a table's files queryable with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Partition column values: dates, integers or null.
Partition = tuple[str | int | None, ...]
# The storage location of each partition. An unpartitioned table has the single partition ``()``.
Locations = Mapping[Partition, str]

_VERSION_PROPERTY = "echolake.version"
_OWN_VIEW = "view"


class CatalogEntry:
    """An external table in the catalog, labeled with the table version it points to."""

    def __init__(
        self, spark: SparkSession, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._name = name
        self._partition_by = partition_by

    def label(self) -> str | None:
        """Return the version label, an empty string if unset, or None if the entry is missing."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect()).get(
            _VERSION_PROPERTY, ""
        )

    def drop(self) -> None:
        """Drop the catalog entry without deleting its data files."""
        if self.label() == _OWN_VIEW:
            self._spark.sql(f"DROP VIEW {self._name}")
            return
        # Dropping a managed table would delete files that this library doesn't own.
        if self._spark.catalog.getTable(self._name).tableType != "EXTERNAL":
            raise RuntimeError(f"{self._name} exists and is not an external table.")
        self._spark.sql(f"DROP TABLE {self._name}")

    def create(
        self, schema: StructType, table_format: str, location: str, label: str
    ) -> None:
        """Create the external table. A partitioned table starts with no registered partitions."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_by)})"
            if self._partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {self._name} ({schema.toDDL()}) USING {table_format} {partition_clause} "
            f"LOCATION {quote(location)} TBLPROPERTIES ('{_VERSION_PROPERTY}' = {quote(label)})"
        )

    def define_view(self, query: str) -> None:
        """Create or replace the entry as a view over ``query``."""
        if self.label() not in (None, _OWN_VIEW):
            self.drop()
        properties = f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{_OWN_VIEW}')"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._name} {properties} AS {query}")

    def repoint(self, old: Locations, new: Locations, label: str) -> None:
        """Apply the location diff idempotently. Replaced partitions stay available throughout."""
        if added := [part for part in new if part not in old]:
            clauses = (
                f"{self._clause(part)} LOCATION {quote(new[part])}" for part in added
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        for part, location in new.items():
            if old.get(part, location) != location:
                self._alter(f"{self._clause(part)} SET LOCATION {quote(location)}")
        if removed := [part for part in old if part not in new]:
            self._alter(f"DROP IF EXISTS {', '.join(map(self._clause, removed))}")
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = {quote(label)})")

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")

    def _clause(self, partition: Partition) -> str:
        pairs = zip(self._partition_by, partition, strict=True)
        partition_spec = ", ".join(
            f"{column} = {quote(value)}" for column, value in pairs
        )
        return f"PARTITION ({partition_spec})" if partition_spec else ""


def quote(value: str | int | None) -> str:
    """Format a value as an escaped SQL literal."""
    if value is None:
        return "null"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
