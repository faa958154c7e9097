"""Token counting with a finite-state transducer, run on all chunks of a text in parallel.

A chunk's entry state is not known in advance, so each chunk is converted to a map from every
possible entry state to an exit state and a token count. Map composition is associative, so a
parallel prefix scan combines a text's maps in a logarithmic number of steps. The tokens themselves
are never materialized.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echolake.llm import workers
from echolake.llm.corpus import filter_by_keys, text_or_empty, row_key
from echolake.llm.transducer import START_STATE, CountingTransducer
from echolake.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

CHUNK_CHARS = 16_384
# Each chunk carries preceding context, 1/64 of the chunk size, used to find its entry states.
_CHUNK_PER_CONTEXT = 64

_STATE_MAP = "map<string, struct<state string, tokens long>>"
_ARROW_STATE_MAP = pa.map_(
    pa.string(), pa.struct({"state": pa.string(), "tokens": pa.int64()})
)


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text size ``n_bytes``, and exact ``n_tokens`` under a
    SentencePiece BPE model, excluding BOS and EOS tokens.

    Null or empty text has zero bytes and tokens. There is one output row per input row, even for
    duplicate rows and null or duplicate ids. Other columns are ignored. The first chunk of a text
    is processed in its input partition; the remaining chunks are rebalanced across the cluster.
    """
    vocabulary = Vocabulary.load(model_path)
    transducer = workers.share(docs.sparkSession, CountingTransducer(vocabulary))
    context_chars = chunk_chars // _CHUNK_PER_CONTEXT
    chunks = _split_into_chunks(docs, vocabulary, chunk_chars, context_chars)
    maps = chunks.select(
        "key", "n_bytes", "chunk", _compute_state_map(transducer).alias("map")
    )
    maps = materialize(maps)

    state_length = F.array_max(
        F.transform(F.map_values("map"), lambda x: F.length(x.state))
    )
    last_chunk, max_state_length = (
        maps.agg(F.max("chunk"), F.max(state_length)).fillna(0).first()
    )
    totals = (
        prefix_scan(maps.dropDuplicates(["key", "chunk"]), last_chunk)
        .groupBy("key")
        .agg(F.max_by(F.col("map")[START_STATE]["tokens"], "chunk").alias("n_tokens"))
    )
    counts = lookup_join(
        maps.where("chunk = 0").select("key", "n_bytes"), totals, ["key"]
    )
    resolved = counts.where("n_tokens IS NOT NULL").select(
        "key.doc_id", "n_bytes", "n_tokens"
    )
    if max_state_length <= context_chars:
        return resolved
    # A state longer than the context is missing from the next chunk's map, giving a null count.
    # Retry those documents with larger chunks.
    retry_keys = materialize(totals.where("n_tokens IS NULL").select("key"))
    retry_docs = filter_by_keys(docs, row_key(), retry_keys, "semi")
    return resolved.union(
        count_tokens(retry_docs, model_path, chunk_chars * _CHUNK_PER_CONTEXT)
    )


def prefix_scan(maps: DataFrame, last_chunk: int) -> DataFrame:
    """Compose the ``map`` of each ``chunk`` with all preceding maps for the same ``key``.

    This is a Hillis-Steele scan: each step doubles the number of chunks a map covers. All steps
    share one shuffle, and each window partition is bounded by the chunk count of a single text.
    """
    window = Window.partitionBy("key").orderBy("chunk")
    for step in range(last_chunk.bit_length()):
        maps = maps.withColumn("earlier", F.lag("map", 2**step).over(window))
        maps = maps.withColumn(
            "map",
            F.coalesce(_compose_state_maps(F.col("earlier"), F.col("map")), "map"),
        )
    return maps.drop("earlier")


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(_: Column, left: Column) -> Column:
        right = second[left.state]
        return F.struct(
            right.state.alias("state"), (left.tokens + right.tokens).alias("tokens")
        )

    return F.transform_values(first, compose_transition)


def _split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int, context_chars: int
) -> DataFrame:
    normalized_text = F.replace(
        workers.sanitize_text(F.col("text")), F.lit(WORD_BOUNDARY_MARKER), F.lit(" ")
    )
    base_columns = [
        row_key().alias("key"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        vocabulary.prefixed(normalized_text).alias("all"),
    ]
    first_chunks = docs.select(base_columns).select(
        "key",
        "n_bytes",
        F.lit(0).alias("chunk"),
        F.lit("").alias("context"),
        F.substring("all", 1, chunk_chars).alias("text"),
        (F.length("all") <= chunk_chars).alias("is_last"),
    )

    def with_context(text: Column, chunk_index: Column) -> Column:
        context = F.right(F.get("parts", chunk_index - 1), F.lit(context_chars))
        return F.struct(chunk_index, context, text, chunk_index == F.size("parts") - 1)

    parts = F.regexp_extract_all("all", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    remaining_chunks = (
        docs.where(F.octet_length("text") >= chunk_chars)
        .select(base_columns)
        .select("key", "n_bytes", parts.alias("parts"))
        .select("key", "n_bytes", F.inline(F.transform("parts", with_context)))
        .toDF(*first_chunks.columns)
        .where("chunk > 0")
    )
    return first_chunks.union(remaining_chunks.hint("rebalance", "key", "chunk"))


def _compute_state_map(transducer: Broadcast[CountingTransducer]) -> Column:
    def build_state_maps(
        contexts: pa.Array, texts: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        maps = []
        for rows in workers.slice_texts(texts):
            maps += transducer.value.state_maps(
                contexts[rows], texts[rows], is_last[rows].tolist()
            )
        return pa.array(maps, _ARROW_STATE_MAP)

    return F.arrow_udf(build_state_maps, _STATE_MAP)("context", "text", "is_last")
