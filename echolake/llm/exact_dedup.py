"""Exact deduplication against a persistent index of text digests, using only DataFrame operations.

The index is a Parquet table, bucketed and sorted by digest. Each batch is aggregated to one row per
digest and anti-joined with the index, and the new digests are appended. Only digests and ids are
shuffled, and the index never is. Duplicates are partially aggregated in each task before a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.llm.corpus import filter_by_keys, text_or_empty, unique_column_name
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize
from echolake.sources.files import Folder

_BUCKETS_FILE = "_buckets"


class DigestIndex:
    """Maps the SHA-256 of every text seen so far to the ``keep_id`` of the retained document.

    Opens or creates the index at ``location``. ``buckets`` applies only on creation and defaults to
    the session's number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, location)
        if not folder.exists(_BUCKETS_FILE):
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.create_text(_BUCKETS_FILE, str(buckets))
        self._spark = spark
        self.table = f"digest_index_{hashlib.sha256(folder.absolute().encode()).hexdigest()[:16]}"
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        escaped_path = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_path}'
        """)
        spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """Return each ``digest`` with its ``keep_id`` and the ``batch`` that inserted it."""
        return self._spark.table(self.table)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose digest is not in the index. Expects at most one row per ``digest``."""
        return self._merge(rows, "anti")

    def add(self, docs: DataFrame, batch: int = 0) -> DataFrame:
        """Deduplicate a batch within itself and against the index, and append its new digests.

        Returns, per row: ``doc_id``, the ``keep_id`` of the row retained for its text, the
        ``group_size`` of that text in this batch, ``kept``, and ``text_sha256``.

        Texts are compared without truncation or normalization; null is treated as empty. A text
        already in the index retains its earlier document. Among new duplicates, the largest
        ``doc_id`` is retained, with null ids ranked lowest. Rows with the same id and text are all
        counted and get the same result. Other columns are ignored.

        Each batch needs a unique number. Adding it again is idempotent: only missing digests are
        appended and the result is the same, so an interrupted job can safely be rerun.
        """
        digests = materialize(docs.select("doc_id", _text_digest().alias("digest")))
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize the groups, or Spark joins a small index to the rows before aggregating them.
        groups = materialize(groups)
        new_entries = self.unseen(groups).select("digest", "keep_id", F.lit(batch))
        new_entries.write.insertInto(self.table)
        indexed_groups = self._merge(groups.drop("keep_id"), "inner")
        return lookup_join(digests, indexed_groups, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("batch") == batch) & F.expr("doc_id <=> keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame, batch: int = 0) -> DataFrame:
        """Return the documents that ``add`` retains, with all columns and one row per id and text.

        Results are joined back by id. Only rows that share an id are hashed a second time.
        """
        results = materialize(
            self.add(docs, batch).select("doc_id", "kept", "text_sha256")
        )
        # Wrap the id in a struct to make the join key null-safe.
        join_key = F.struct("doc_id")
        id_stats = results.groupBy("doc_id").agg(
            F.count("*").alias("n_rows"), F.bool_or("kept").alias("any_kept")
        )
        flagged = materialize(id_stats.where("n_rows > 1 OR NOT any_kept"))
        unique_id_docs = filter_by_keys(
            docs, join_key, flagged.select(join_key), "anti"
        )
        shared_id_docs = filter_by_keys(
            docs, join_key, flagged.where("any_kept").select(join_key), "semi"
        )
        return unique_id_docs.union(
            _select_retained_docs(shared_id_docs, results.where("kept"))
        )

    def _merge(self, rows: DataFrame, how: str) -> DataFrame:
        """Sort-merge join the rows with the index, repartitioning them to match its buckets."""
        repartitioned = rows.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)


def _select_retained_docs(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Return one matching document per ``doc_id`` and ``text_sha256`` in ``retained``, if any."""
    key = unique_column_name(docs, "key")
    keys = retained.select(
        F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias(key)
    )
    keyed_docs = docs.withColumn(
        key, F.struct("doc_id", _text_digest().alias("digest"))
    )
    return keyed_docs.dropDuplicates([key]).join(keys.distinct(), key).drop(key)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
