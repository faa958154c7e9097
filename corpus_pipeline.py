"""From raw documents to packed training sequences: filter, deduplicate and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last filters rows and preserves the schema. Empty input produces empty output. Null,
empty and duplicate texts are handled as documented by each operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from echolake.llm import near_dedup, quality_classifier, quality_rules, queries
from echolake.llm.corpus import DOCUMENTS
from echolake.llm.exact_dedup import DigestIndex
from echolake.operators.lineage import materialize, release
from echolake.session import build_session, scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or match no language profile of the input."""
    return quality_rules.drop_rejected(docs, quality_rules.fit_language_profiles(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The model is trained on the labelled raw documents, as few negative examples pass the rules.
    """
    return quality_classifier.drop_rejected(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return DigestIndex(spark, scratch_folder(spark, "digests")).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents and pack the chunks into sequences. Null text yields only the end token."""
    return queries.chunk_and_pack(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir).write.parquet(arguments.output_dir)
