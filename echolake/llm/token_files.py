"""Read and write token ids as Simple-8b encoded binary files, in ascending ``doc_id`` order.

A dataset folder contains ``shards/*.s8b`` and a Parquet ``manifest`` that lists them. A shard is a
sequence of little-endian 64-bit integers::

    words           the code words of all blocks
    block_words     blocks + 1 offsets: start of each block's code words
    block_ids       blocks + 1 offsets: start of each block's token ids
    document_ids    documents + 1 offsets: start of each document's token ids
    doc_id          one per document
    trailer         word count, block count, document count, null doc_id count, escape, MAGIC

Each task attempt streams its range partition to a uniquely named file. A shard becomes visible to
readers only when Spark commits the manifest, so failed or retried tasks are safe. Executors access
the folder through PyArrow, which supports shared file systems, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echolake.llm import simple8b, workers
from echolake.llm.ragged import Ragged, lengths_to_bounds
from echolake.llm.subwords import ID_TYPE, SubwordEncoder
from echolake.sources.files import Folder

BLOCK_IDS = 1_024
# Ids up to this value pack four to a code word. Larger ids are rarer and are escaped.
ESCAPE = 2**15 - 1
MAGIC = int.from_bytes(b"S8B-IDS1", "little")

_INT64_DTYPE = np.dtype("<i8")
_TRAILER_FIELD_COUNT = 6
_MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new folder.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates. Rows
    with a null ``doc_id`` sort first, and ties are broken by a hash of the text. Other columns are
    ignored. Empty input produces an empty manifest. The write fails if a manifest already exists.
    """
    spark = docs.sparkSession
    folder = Folder(spark, folder).absolute()
    encoder = workers.share(spark, SubwordEncoder(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"][rows],
                encoder.value.encode(batch["text"][rows]).appended(end_id),
            )
            for batch in batches
            for rows in workers.slice_texts(batch["text"])
        )
        if first_batch := next(encoded_batches, None):
            shard_id = TaskContext.get().partitionId()
            file = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.s8b"
            stats = write_shard(
                f"{folder}/{file}", chain([first_batch], encoded_batches)
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file} | stats]
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), workers.sanitize_text(F.col("text")).alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``shard`` with its ``file``, size statistics and global token offset ``start``."""
    # The unpartitioned window is small: it has one row per write task.
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.withColumn("start", running_total - F.col("n_tokens"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, and
    ``token_ids`` packed as little-endian unsigned 32-bit integers."""
    workers.prepare(spark)
    folder = Folder(spark, folder).absolute()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_location(f"{folder}/{entry['file']}")
            with fs.open_input_file(path) as file:
                yield from ShardReader(file).documents(entry["start"])

    shards = read_manifest(spark, folder)
    return shards.repartition(max(shards.count(), 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def write_shard(
    location: str, batches: Iterable[tuple[pa.Array, Ragged]]
) -> dict[str, int]:
    """Write batches of ``doc_id`` values and token ids to a shard and return its size statistics."""
    doc_id_batches, lengths = [], []
    fs, path = _resolve_location(location)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path) as file:
        for doc_ids, documents in batches:
            blocks = documents.joined([0, -1]).split(BLOCK_IDS)
            words = simple8b.encode(blocks, ESCAPE)
            file.write(words.values.astype(_INT64_DTYPE))
            doc_id_batches.append(doc_ids)
            lengths.append((words.lengths, blocks.lengths, documents.lengths))
        doc_ids = pa.concat_arrays(doc_id_batches)
        offsets = [
            lengths_to_bounds(np.concatenate(table))
            for table in zip(*lengths, strict=True)
        ]
        n_words = offsets[0][-1]
        n_blocks = len(offsets[0]) - 1
        n_tokens = int(offsets[1][-1])
        trailer = [n_words, n_blocks, len(doc_ids), doc_ids.null_count, ESCAPE, MAGIC]
        file.write(
            np.concatenate(
                [*offsets, doc_ids.fill_null(0), trailer], dtype=_INT64_DTYPE
            )
        )
        return {
            "n_documents": len(doc_ids),
            "n_tokens": n_tokens,
            "n_bytes": file.tell(),
        }


class ShardReader:
    """Random-access shard reader that fetches and decodes only the blocks a read needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        data_end = file.size() // _INT64_DTYPE.itemsize - _TRAILER_FIELD_COUNT
        trailer = self._numbers(
            max(data_end, 0), data_end + _TRAILER_FIELD_COUNT
        ).tolist()
        if trailer[_TRAILER_FIELD_COUNT - 1 :] != [MAGIC]:
            raise ValueError("This is no complete shard of token ids.")
        n_words, n_blocks, n_documents, n_null_ids, self._escape, _ = trailer
        split_points = np.cumsum([n_blocks + 1, n_blocks + 1, n_documents + 1])
        tables = np.split(self._numbers(n_words, data_end), split_points)
        self._block_words, self._block_ids, self._document_ids, doc_ids = tables
        self._doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids in the range ``[start, end)``."""
        first_block = np.searchsorted(self._block_ids, start, "right") - 1
        blocks = slice(first_block, np.searchsorted(self._block_ids, end) + 1)
        word_bounds = self._block_words[blocks]
        id_bounds = self._block_ids[blocks]
        words = self._numbers(word_bounds[0], word_bounds[-1]).astype(np.uint64)
        words = Ragged(words, word_bounds - word_bounds[0])
        ids = simple8b.decode(words, np.diff(id_bounds), self._escape)
        return ids[start - id_bounds[0] : end - id_bounds[0]].astype(
            ID_TYPE, copy=False
        )

    def documents(self, shard_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-bounded batches, adding ``shard_offset`` to each ``start``."""
        for rows in workers.slice_by_size(
            ID_TYPE.itemsize * np.diff(self._document_ids)
        ):
            bounds = self._document_ids[rows.start : rows.stop + 1]
            documents = Ragged(self.ids(bounds[0], bounds[-1]), bounds - bounds[0])
            columns = {
                "doc_id": self._doc_ids[rows],
                "start": shard_offset + bounds[:-1],
                "n_tokens": documents.lengths,
                "token_ids": documents.to_bytes(),
            }
            yield pa.record_batch(columns)

    def _numbers(self, start: int, end: int) -> np.ndarray:
        size = _INT64_DTYPE.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * size, start * size), _INT64_DTYPE
        )


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
