"""Queries that run each operator on a full corpus with production parameters.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolake.llm import (
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    unigram,
)
from echolake.llm.corpus import DOCUMENTS, LABELS, text_or_empty
from echolake.llm.exact_dedup import DigestIndex
from echolake.session import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4_096
FILE_END_ID = 0
SEQUENCE_END_ID = 2


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as its most likely pieces and check that decoding restores the text."""
    model_file = get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return unigram.round_trip(DOCUMENTS.read(spark, data_dir), model_file).select(
        "doc_id",
        "piece_ids",
        "n_pieces",
        "n_byte_pieces",
        "log_score",
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, using a new digest index."""
    index = DigestIndex(spark, scratch_folder(spark, "digests"))
    return index.add(DOCUMENTS.read(spark, data_dir))


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_file = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    token_files.write_tokens(
        DOCUMENTS.read(spark, data_dir), output_dir, tokenizer_file, FILE_END_ID
    )
    return with_checksums(token_files.read_tokens(spark, output_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles and return each document's counts, distances and rule results."""
    docs = DOCUMENTS.read(spark, data_dir)
    profiles = quality_rules.fit_language_profiles(docs)
    return quality_rules.assess_documents(docs.select("doc_id", "text"), profiles).drop(
        "text"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, in which the smallest id is canonical."""
    return near_dedup.find_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    model_file = get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    counts = token_counts.count_tokens(DOCUMENTS.read(spark, data_dir), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and count the lines removed per text."""
    cleaned = line_dedup.remove_duplicate_lines(DOCUMENTS.read(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    model = train_quality_model(spark, data_dir)
    return quality_classifier.score(DOCUMENTS.read(spark, data_dir), model).select(
        "doc_id",
        quality_classifier.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.SCORE_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a training sequence and its checksum."""
    return chunk_and_pack(DOCUMENTS.read(spark, data_dir), tokenizer_dir)


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.RuleEnsemble:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = LABELS.read(spark, data_dir).where(
        ~quality_classifier.is_held_out(F.col("doc_id"))
    )
    return quality_classifier.fit(DOCUMENTS.read(spark, data_dir), labels)


def chunk_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack documents, shuffling the chunks' checksums instead of their token ids."""
    chunks = packing.chunk_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), SEQUENCE_END_ID
    )
    return packing.pack(with_checksums(chunks))


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace the binary ``token_ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
