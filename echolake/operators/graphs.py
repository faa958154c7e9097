"""PageRank and shortest paths in a directed graph, given as distinct edges ``(source, target)``.

Each iteration is one join and one aggregation. Map-side partial aggregation handles nodes with a
high in-degree, and skew join splitting handles those with a high out-degree.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.operators.joins import lookup_join
from echolake.operators.lineage import iterate, materialize, release

DAMPING = 0.85

# The search compacts its materialized parts once it has this many, to keep query plans small.
_MAX_PARTS = 10


def page_rank(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each ``node`` with ``in_links``, ``out_links`` and its ``score``. Scores sum to 1.

    Teleportation and dangling-node mass is distributed uniformly over all nodes. The per-node share
    is tracked as the score of a virtual null node, so that no iteration waits for a global sum.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(
            F.posexplode(F.array("source", "target")).alias("is_target", "node")
        )
        .groupBy("node")
        .agg(
            F.sum("is_target").alias("in_links"),
            F.sum(1 - F.col("is_target")).alias("out_links"),
        )
    )
    num_nodes = nodes.count() or 1
    transitions = materialize(_transition_weights(edges, nodes, num_nodes))

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            lookup_join(transitions, scores.toDF("source", "score"), ["source"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("sum(weight * score) AS score"))
        )

    initial_scores = transitions.where("source IS NULL").select(
        "target", F.col("weight") / num_nodes
    )
    return nodes.join(
        iterate(initial_scores.toDF("node", "score"), update_scores, iterations), "node"
    )


def shortest_paths(edges: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and ``next_node`` for each ``node`` that reaches ``destination``.

    Ties are broken by the smallest next node. The search is breadth-first: each iteration follows
    only the incoming edges of the current frontier.
    """
    edges = materialize(edges)
    start = destination.select(
        "node", F.lit(0).alias("hops"), F.nullif("node", "node").alias("next_node")
    )
    # Visited nodes, split over a few materialized DataFrames. The last one is the frontier.
    visited_parts = [materialize(start)]
    for hops in itertools.count(1):
        visited = reduce(DataFrame.union, visited_parts)
        if visited_parts[-1].isEmpty():
            release(edges)
            return visited
        frontier = materialize(
            edges.join(
                visited_parts[-1].select(F.col("node").alias("target")),
                "target",
                "left_semi",
            )
            .groupBy(F.col("source").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("target").alias("next_node"))
            .join(visited, "node", "left_anti")
        )
        if len(visited_parts) == _MAX_PARTS:
            old_parts = visited_parts
            visited_parts = [materialize(visited)]
            release(*old_parts)
        visited_parts.append(frontier)


def _transition_weights(
    edges: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Return the ``weight`` of each source's score in each target's next score."""
    out_degrees = nodes.select(F.col("node").alias("source"), "out_links")
    edge_weights = lookup_join(edges, out_degrees, ["source"]).select(
        "source", "target", (DAMPING / F.col("out_links")).alias("weight")
    )
    to_real_nodes = edge_weights.union(nodes.select(F.lit(None), "node", F.lit(1.0)))

    teleport_probability = F.when(F.col("out_links") == 0, 1.0).otherwise(1 - DAMPING)
    to_virtual_node = (
        lookup_join(to_real_nodes, out_degrees.toDF("target", "out_links"), ["target"])
        .groupBy("source")
        .agg(
            (F.sum(F.col("weight") * teleport_probability) / num_nodes).alias("weight")
        )
    )
    return to_real_nodes.unionByName(to_virtual_node, allowMissingColumns=True)
