"""Near-duplicate detection using b-bit MinHash, with every match verified on the full shingle sets.

1. Sketch every text in one pass. All texts with the same shingle set collapse into one node.
2. Select the nodes that share an LSH band key as candidates.
3. Within each LSH bucket, estimate similarity with a popcount over 64-byte signatures, and connect
   likely matches into clusters.
4. Reread only the texts of clustered nodes, and check exact Jaccard similarity within each cluster.

No step enumerates all pairs or collects a whole bucket in one task; see ``group_links``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.llm import workers
from echolake.llm.corpus import filter_by_keys
from echolake.llm.group_links import build_spanning_edges
from echolake.llm.minhash import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, MinHash
from echolake.operators.components import connected_components
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

DEFAULT_MINHASH = MinHash()


def find_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component of near duplicates) and ``kept`` (true if that id is its own).

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set
    holds its distinct word 5-grams, or one shingle of all its words if it has fewer than five.
    Texts are never truncated. Two texts match if their Jaccard similarity is at least the threshold.
    Null, empty and blank texts have empty sets and no matches. Each row is matched on its own text,
    so duplicate rows get the same result. Rows with a null id have no matches and no component, and
    are kept. Other columns are ignored.
    """
    workers.prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = workers.map_texts(minhash.sketch, SKETCH_SCHEMA, F.col("text"))
    sketches = docs.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    # Materialize so that the generated node ids are stable across task retries.
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = eligible.groupBy("set_digest").agg(
        *(F.min(name).alias(name) for name in ("node", "doc_id")),
        *(F.first(name).alias(name) for name in ("bands", "signature")),
    )

    candidates = materialize(_find_candidates(nodes))
    bucket_members = candidates.select(
        F.explode("groups").alias("group"),
        "node",
        "centrality",
        F.col("signature").alias("payload"),
    )
    clusters = connected_components(
        build_spanning_edges(bucket_members, minhash.may_be_similar)
    )
    clustered = materialize(candidates.drop("groups").join(clusters, "node"))
    cluster_members = materialize(_with_shingle_sets(docs, clustered, minhash))
    components = connected_components(
        build_spanning_edges(cluster_members, minhash.are_similar)
    )

    labeled_nodes = nodes.join(components, "node", "left")
    labeled_nodes = labeled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = labeled_nodes.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    min_id_by_digest = lookup_join(labeled_nodes, min_ids, ["component"]).select(
        "set_digest", "smallest"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return lookup_join(sketches, min_id_by_digest, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate group, with its columns unchanged."""
    duplicate_ids = materialize(
        find_duplicate_groups(docs, minhash).where("NOT kept").select("doc_id")
    )
    return filter_by_keys(docs, F.col("doc_id"), duplicate_ids, "anti")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their ``groups`` and ``centrality``.

    Near duplicates collide in most of their buckets, so a bucket's group id is a hash of its members
    and buckets with identical members are processed once. The original of many edited copies falls
    in the largest bucket of every band, which gives it the highest centrality.
    """
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    return (
        lookup_join(entries, buckets.where("size > 1"), ["bucket"])
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"), F.sum("size").alias("centrality"))
        .join(nodes.drop("bands"), "node")
    )


def _with_shingle_sets(
    docs: DataFrame, clustered: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the cluster members, each with its signature and shingle set as the payload."""
    texts = filter_by_keys(docs, F.col("doc_id"), clustered.select("doc_id"), "semi")
    sets = texts.select(
        workers.map_texts(minhash.full_set, SHINGLE_SET_SCHEMA, F.col("text")).alias(
            "set"
        )
    )
    sets = sets.select("set.*").dropDuplicates(["set_digest"])
    # A plain join would push down a null check on the digest, computing it before texts are filtered.
    return lookup_join(clustered, sets, ["set_digest"]).select(
        F.col("component").alias("group"),
        "node",
        "centrality",
        F.concat("signature", "shingles").alias("payload"),
    )
