"""Find which members of a group are connected by a match function, without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size. A task processes a tile of one or two
blocks, compares only members not yet known to be connected, and returns one edge per member.

1. Each block is compared within itself and against the group's pivot, its most central member. This
   fully resolves a small group, and connects nearly all of a large group of similar members.
2. Unmatched members, those still not connected to the pivot, are compared against all other blocks.

Any two members that are never compared are both connected to the pivot, so connectivity is
preserved. The second pass costs O(unmatched * members), distributed evenly across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.llm import workers
from echolake.llm.ragged import Ragged
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

# Takes the payloads as 64-bit words, a row index and candidate indices. Returns those that match.
Test = Callable[[Ragged, int, np.ndarray], np.ndarray]

BLOCK_BYTES = 8 * 2**20
# A group of up to this many members is one block. Beyond that, the number and the size of blocks
# both grow with the square root of the group size, which balances parallelism and row replication.
BLOCK_MEMBERS = 128

_TILE = ["group", "block", "stray_block"]


def build_spanning_edges(members: DataFrame, match_fn: Test) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components formed by matches within groups.

    Each member has integer ``group``, ``node`` and ``centrality`` columns and a binary ``payload``,
    all non-null. ``members`` is read several times, so it should be materialized.

    The edges are materialized too. Pipelining them into another Python UDF would need a second
    worker per task, and executors keep every worker alive, along with whatever later jobs load.
    """
    workers.prepare(members.sparkSession)
    members = members.withColumn("size", F.octet_length("payload"))
    pivot = F.max(F.struct("centrality", "node", "payload")).alias("pivot")
    large_groups = (
        members.groupBy("group")
        .agg(_n_blocks().alias("blocks"), pivot)
        .where("blocks > 1")
    )
    large_groups = materialize(large_groups)
    all_blocks = _explode_range("blocks").alias("block")

    def assign_member_blocks(how: str) -> DataFrame:
        joined = lookup_join(
            members, large_groups.select("group", "blocks"), ["group"], how
        )
        return joined.withColumn("block", _assign_block(F.coalesce("blocks", F.lit(1))))

    pivots = large_groups.select("group", all_blocks, "pivot.node", "pivot.payload")
    pivots = pivots.withColumns({"is_guest": F.lit(True), "is_tested": F.lit(True)})
    targets = assign_member_blocks("left").withColumns(
        {"is_guest": F.lit(False), "is_tested": F.lit(True)}
    )
    tiles = pivots.union(targets.select(pivots.columns)).withColumn(
        "stray_block", F.lit(0)
    )
    first_pass = materialize(_connect_tiles(tiles, match_fn))
    edges = first_pass.select("node", "leader")

    unmatched = first_pass.where("is_stray")
    if not unmatched.isEmpty():
        unmatched_block_counts = unmatched.groupBy("group").agg(
            _n_blocks().alias("stray_blocks")
        )
        unresolved = lookup_join(
            assign_member_blocks("inner"), unmatched_block_counts, ["group"]
        )
        probes = (
            unresolved.join(unmatched, ["group", "node"], "semi")
            .withColumnRenamed("block", "home")
            .select(
                "*",
                all_blocks,
                _assign_block(F.col("stray_blocks")).alias("stray_block"),
            )
            .where("block != home")
            .withColumns({"is_guest": F.lit(True), "is_tested": F.lit(True)})
        )
        targets = unresolved.withColumn("stray_block", _explode_range("stray_blocks"))
        targets = targets.withColumns(
            {"is_guest": F.lit(False), "is_tested": F.lit(False)}
        )
        tiles = probes.select(tiles.columns).union(targets.select(tiles.columns))
        second_pass = (
            _connect_tiles(tiles, match_fn)
            .select("node", "leader")
            .where("node != leader")
        )
        edges = edges.union(materialize(second_pass))
    return edges.where("node != leader").toDF("a", "b")


def _n_blocks() -> Column:
    blocks_by_count = F.sqrt(F.count("*") / BLOCK_MEMBERS)
    return F.ceil(F.greatest(blocks_by_count, F.sum("size") / BLOCK_BYTES))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "payload"), n_blocks)


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _connect_tiles(tiles: DataFrame, match_fn: Test) -> DataFrame:
    """Find the connected components of each tile and return each member's root as ``leader``.

    Probe rows (``is_guest``) are the pivots or unmatched members replicated into a tile. In tiles
    that have probe rows, ``is_stray`` flags the members not connected to any of them.
    """

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _rebatch_by_tile(batches):
            payloads = Ragged.of_bytes(rows["payload"], np.uint64)
            is_probe = np.asarray(rows["is_guest"])
            is_tested = np.asarray(rows["is_tested"])
            roots = np.arange(len(rows))
            for start, end in pairwise(bounds.tolist()):
                tile_roots = roots[start:end]
                for row in range(np.count_nonzero(is_tested[start:end])):
                    candidates = np.flatnonzero(tile_roots[row:] != tile_roots[row]) + (
                        start + row
                    )
                    if len(candidates) and len(
                        matches := match_fn(payloads, start + row, candidates)
                    ):
                        is_merged = np.zeros(len(tile_roots), bool)
                        is_merged[
                            np.append(roots[matches], tile_roots[row]) - start
                        ] = True
                        tile_roots[is_merged[tile_roots - start]] = (
                            start + is_merged.argmax()
                        )
            has_probes = np.repeat(is_probe[bounds[:-1]], np.diff(bounds))
            columns = {name: rows[name] for name in ("group", "node", "size")}
            columns["leader"] = rows["node"].take(roots)
            columns["is_stray"] = has_probes & ~is_probe[roots]
            yield pa.record_batch(columns)

    sorted_tiles = tiles.repartition(*_TILE).sortWithinPartitions(
        *_TILE, F.desc("is_guest"), "node"
    )
    return sorted_tiles.withColumn("size", F.octet_length("payload")).mapInArrow(
        find_components,
        "group long, node long, size int, leader long, is_stray boolean",
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with its tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any([np.diff(rows[key].to_numpy()) for key in _TILE], axis=0)
        starts = np.flatnonzero(np.append(True, key_changed))
        if starts[-1]:
            yield rows[: starts[-1]], starts
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
