"""Maintain a deduplicated bronze table with the latest version of each measurement result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake import schemas
from echolake.functions import epoch
from echolake.layers import bronze
from echolake.maintenance.incremental import with_event_date
from echolake.operators import screening
from echolake.operators.lineage import materialize, release
from echolake.operators.ranking import first_per_key
from echolake.schemas import INT, STRING, columns
from echolake.sources.warehouse import StagingPartition, TableSpec, Warehouse

_HOUR_PARTITION_COLUMNS = ("event_date", "event_hour")
TABLE = TableSpec(
    "bronze_results",
    columns(schemas.BRONZE_COMMITS, event_date=STRING, event_hour=INT),
    _HOUR_PARTITION_COLUMNS,
)

RESULT_KEY = ("msm_id", "prb_id", "event_timestamp")

# Sentinel (date, hour) that can't collide with a real partition.
_STAGING_PARTITION = (None, -1)


def latest_versions(results: DataFrame) -> DataFrame:
    """Return the latest committed row per result, breaking ties by the smallest column values.

    A row with a null key column can't be matched to its other versions, so it is deduplicated
    only against exact duplicates.
    """
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in RESULT_KEY))
    dedup_keys = [*RESULT_KEY, F.when(has_null_key, F.struct(*bronze.COLUMNS))]
    tiebreakers = [
        F.asc_nulls_last(name) for name in bronze.COLUMNS if name not in RESULT_KEY
    ]
    return first_per_key(
        results, dedup_keys, [F.desc_nulls_last("committed_at"), *tiebreakers]
    )


def build(warehouse: Warehouse, results: DataFrame) -> None:
    """Overwrite the table with deduplicated bronze rows, treated as older than any commit.

    Only candidate duplicates are ranked; the remaining rows are written unchanged.
    """
    baseline = results.withColumn("committed_at", F.lit(None).cast(schemas.TIMESTAMP))
    bloom_filter = materialize(
        screening.build_duplicate_bloom_filter(results, _key_hash())
    )
    candidates, unique = screening.split(baseline, _key_hash(), bloom_filter)
    warehouse.table(TABLE).replace(
        _with_event_hour(unique.unionByName(latest_versions(candidates)))
    )
    release(bloom_filter)


def merge_commits(warehouse: Warehouse, commits: DataFrame) -> None:
    """Upsert new and resent results. The merge is idempotent.

    Only the affected hourly partitions are rewritten. A single scan stages the rows that may match
    an incoming key for ranking, and copies the rest unchanged without a shuffle.
    """
    table = warehouse.table(TABLE)
    incoming = _with_event_hour(commits)
    bloom_filter = materialize(screening.build_bloom_filter(incoming, _key_hash()))
    counts_by_hour = {
        (date, hour): count
        for date, hour, count in incoming.groupBy(*_HOUR_PARTITION_COLUMNS)
        .count()
        .collect()
    }
    existing = screening.split(table.read(counts_by_hour), _key_hash(), bloom_filter)

    def merge_incoming(candidates: DataFrame) -> DataFrame:
        return TABLE.arrange(
            latest_versions(_with_event_hour(candidates).unionByName(incoming))
        )

    if sum(counts_by_hour.values()) <= screening.CAPACITY:
        table.replace_partitions(
            _route_to_staging(existing),
            arranged=True,
            aside=StagingPartition(_STAGING_PARTITION, merge_incoming),
        )
    else:
        # A saturated Bloom filter matches so many rows that rescanning beats writing them twice.
        candidates, unmatched = existing
        table.replace_partitions(
            unmatched.unionByName(merge_incoming(candidates)), arranged=True
        )
    release(bloom_filter)


def read(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated results with the bronze schema."""
    return warehouse.table(TABLE).read().select(*bronze.COLUMNS)


def _with_event_hour(results: DataFrame) -> DataFrame:
    hour = epoch.hour_of_day(F.col("event_timestamp"))
    return with_event_date(results).withColumn("event_hour", hour)


def _route_to_staging(existing: screening.BloomFilterSplit) -> DataFrame:
    partition_exprs = {
        name: F.when(F.col(screening.MATCH_COLUMN), value).otherwise(F.col(name))
        for name, value in zip(_HOUR_PARTITION_COLUMNS, _STAGING_PARTITION, strict=True)
    }
    return existing.marked.withColumns(partition_exprs)


def _key_hash() -> Column:
    """Hash the key shared by all versions of a result. Collisions only add rows to rank."""
    return F.xxhash64(*RESULT_KEY)
