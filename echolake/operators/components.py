"""Connected components of a graph of any size and diameter, by iterative random contraction.

In each iteration, every task contracts the nodes connected by its local edges into one leader
node. When tasks assign different leaders to a node, those leaders form an edge in the next, smaller
graph. Leaders are chosen by a hash that is reseeded each iteration, so even a long chain shrinks by
a constant fraction each time, and the number of iterations is logarithmic in its length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

# Number of Arrow batches a task holds in memory at once: about two million edges by default.
BLOCK_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Nodes must be non-null integers or strings.
    """
    mappings = []
    for seed in itertools.count():
        # After the first contraction, a node has one edge per block regardless of its degree, so
        # high-degree nodes don't skew the shuffle.
        contracted = _contract_edges(edges, seed).repartition("a")
        leaders = materialize(
            _contract_edges(contracted, seed)
            .groupBy("a")
            .agg(F.collect_set("b").alias("leaders"))
        )
        min_leader = F.array_min("leaders")
        mappings.append(
            leaders.select(F.col("a").alias("node"), min_leader.alias("component"))
        )
        edges = leaders.select(
            F.explode(F.array_remove("leaders", min_leader)).alias("a"),
            min_leader.alias("b"),
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "merged_into")
        components = lookup_join(mapping, next_mapping, ["component"], "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each block's edges with node-to-leader edges, preserving connectivity."""

    def find_leaders(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        parent = np.arange(num_nodes)
        while (is_unmerged := a != b).any():
            a, b = a[is_unmerged], b[is_unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            a, b = parent[a], parent[b]
        return parent

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(itertools.islice(batches, BLOCK_BATCHES)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in block]
            )
            encoded = endpoints.dictionary_encode()
            hashes = pd.util.hash_array(
                encoded.dictionary.to_numpy(False), categorize=False
            )
            hash_order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
            nodes = encoded.dictionary.take(hash_order)
            a, b = np.split(np.argsort(hash_order)[encoded.indices.to_numpy()], 2)
            yield pa.record_batch(
                {"a": nodes, "b": nodes.take(find_leaders(a, b, len(nodes)))}
            )

    # Sorting keeps a node's edges together and makes the blocks deterministic across task retries.
    edges = edges.select("a", "b").sortWithinPartitions("a", "b")
    return edges.mapInArrow(contract_blocks, edges.schema.toNullable())
