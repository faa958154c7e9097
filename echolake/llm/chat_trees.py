"""Format chats as prefix trees, so that shared leading turns are trained on only once.

Conversations are sorted by their turn digests. This is the depth-first order of the prefix tree,
so a task builds trees in a single pass and holds only the current one in memory. Range partitioning
handles skew: even a first turn or conversation that makes up a third of the data spans many tasks.
A conversation with a unique first turn forms its own tree, so its texts skip the sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from echolake.llm import chat_template, workers
from echolake.llm.corpus import filter_by_keys
from echolake.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from echolake.llm.subwords import SubwordEncoder
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

MAX_TREE_TOKENS = 8_192

_TREES_PER_BATCH = 128
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_TYPE = pa.struct(
    _SPAN_FIELDS
    | {"parent": pa.int32(), "ancestors": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)


class _Turn(NamedTuple):
    digest: bytes
    ids: np.ndarray
    loss_mask: np.ndarray


def build_trees(
    turns: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TREE_TOKENS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one training example per tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    - ``token_ids``: the tree's turns in the chat template, once each, in depth-first order.
    - ``position_ids``: each token's position within its own conversations.
    - ``loss_mask``: true for the text of ``trained_role`` turns.
    - ``nodes``: for each turn, its token span from ``start`` to ``end`` (exclusive), its ``parent``
      node (null for the root), and the spans of its ``ancestors``. A token attends to the ancestor
      spans, and causally within its own turn.
    - ``conversations``: each ``conv_id`` with the ``node`` at which it ends.

    ``max_tokens`` limits both the tokens and the conversations in a tree. A new tree starts when
    either limit would be exceeded, and trees never span tasks. Conversations are never truncated:
    one over the limit forms its own tree and, like a document, must fit in a single row.

    Null roles and texts are treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    encoder = workers.share(turns.sparkSession, SubwordEncoder(tokenizer_file))

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _merge(_tokenize_conversations(batches, encoder.value), max_tokens)
        while chunk := list(islice(trees, _TREES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [tree.as_row() for tree in chunk], _TREE_SCHEMA
            )

    role, text = (
        workers.sanitize_text(F.col(name)).alias(name) for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(F.struct("conv_id").alias("key"), "turn", role, text)
    shared_keys = materialize(_find_shared_first_turn_keys(turns))
    standalone, shared_prefix = (
        _conversations(
            filter_by_keys(turns, F.col("key"), shared_keys, how), trained_role
        )
        for how in ("anti", "semi")
    )
    sort_cols = ["path", "conv_id"]
    depth_first = shared_prefix.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return standalone.union(depth_first).mapInArrow(
        build_tree_batches, from_arrow_schema(_TREE_SCHEMA)
    )


def decode_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to. Returns ``conv_id``,
    the ``formatted`` text, its ``turns``, and the unescaped ``loss_text`` under the loss mask.
    """
    encoder = workers.share(trees.sparkSession, SubwordEncoder(tokenizer_file))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder.value.decode
        for batch in batches:
            for conv_ids, token_ids, loss_mask in _iter_conversation_batches(batch):
                texts = {
                    "all": decode(token_ids),
                    "trained": decode(token_ids.where(loss_mask)),
                }
                yield pa.record_batch({"conv_id": conv_ids} | texts)

    encoded = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return encoded.mapInArrow(
        decode_batches, "conv_id long, all string, trained string"
    ).select(
        "conv_id",
        F.col("all").alias("formatted"),
        chat_template.parse(F.col("all")).alias("turns"),
        chat_template.unescape(F.col("trained")).alias("loss_text"),
    )


class _TreeBuilder:
    """Builds a prefix tree from conversations added in depth-first order."""

    def __init__(self) -> None:
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._conversations: list[dict] = []
        # Nodes of the most recent conversation, the only ones the next conversation can share.
        self._path: list[int] = []
        self._size = 0

    def admits(self, turns: list[_Turn], limit: int) -> bool:
        prefix_len = self._shared(turns)
        new_size = self._size + sum(len(turn.ids) for turn in turns[prefix_len:])
        return prefix_len > 0 and new_size <= limit and len(self._conversations) < limit

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        prefix_len = self._shared(turns)
        del self._path[prefix_len:]
        for turn in turns[prefix_len:]:
            parent = self._path[-1] if self._path else None
            span = {"start": self._size, "end": self._size + len(turn.ids)}
            ancestors = (
                [] if parent is None else _get_attention_spans(self._nodes[parent])
            )
            self._path.append(len(self._nodes))
            self._nodes.append(span | {"parent": parent, "ancestors": ancestors})
            self._turns.append(turn)
            self._size = span["end"]
        self._conversations.append({"conv_id": conv_id, "node": self._path[-1]})

    def as_row(self) -> dict:
        depths = [
            sum(s["end"] - s["start"] for s in node["ancestors"])
            for node in self._nodes
        ]
        offsets = np.subtract(depths, [node["start"] for node in self._nodes])
        positions = np.arange(self._size) + np.repeat(
            offsets, [len(t.ids) for t in self._turns]
        )
        return {
            "token_ids": np.concatenate([turn.ids for turn in self._turns]).astype(
                np.int32
            ),
            "position_ids": positions.astype(np.int32),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self._conversations,
        }

    def _shared(self, turns: list[_Turn]) -> int:
        pairs = zip(self._path, turns, strict=False)
        matches = [self._turns[node].digest == turn.digest for node, turn in pairs]
        return [*matches, False].index(False)


def _find_shared_first_turn_keys(turns: DataFrame) -> DataFrame:
    """Return the keys of conversations that may share their first turn, based on its hash.

    All turns tied for first are considered. A false positive only costs a shuffle of its texts.
    """
    turn_rank = F.rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("turn"))
    )
    hashed = turns.select("key", "turn", F.xxhash64("role", "text").alias("opening"))
    first_turns = hashed.withColumn("place", turn_rank).where("place = 1")
    shared_hashes = first_turns.groupBy("opening").count().where("count > 1")
    return lookup_join(first_turns, shared_hashes, ["opening"]).select("key")


def _conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Return one row per conversation with its formatted turns, byte size and path of turn digests."""
    turn = F.struct(F.col("turn").isNull(), "turn", "role", "text")
    formatted = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted = formatted.select(
        "key.conv_id",
        F.transform("turns.role", chat_template.header).alias("headers"),
        F.transform("turns.text", chat_template.escape).alias("bodies"),
        F.transform("turns.role", lambda role: role == trained_role).alias("trained"),
    )
    path = F.zip_with(
        "headers", "bodies", lambda a, b: F.unhex(F.sha2(F.concat(a, b), 256))
    )
    size = F.octet_length(F.concat_ws("", "headers", "bodies"))
    return formatted.withColumns({"path": path, "size": size})


def _tokenize_conversations(
    batches: Iterable[pa.RecordBatch], encoder: SubwordEncoder
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize the parts of each turn separately, so that no token crosses a loss mask boundary."""
    close_ids = encoder.encode(pa.array([chat_template.CLOSE])).values
    for batch in batches:
        for chunk in (
            batch[rows] for rows in workers.slice_by_size(batch["size"].to_numpy())
        ):
            headers, bodies = (
                encoder.encode(chunk[c].flatten()) for c in ("headers", "bodies")
            )
            digests, is_trained = (
                chunk[c].flatten().tolist() for c in ("path", "trained")
            )
            turns = []
            for index, digest in enumerate(digests):
                parts = headers.row(index), bodies.row(index), close_ids
                loss_mask = np.repeat(
                    [False, is_trained[index], False], list(map(len, parts))
                )
                turns.append(_Turn(digest, np.concatenate(parts), loss_mask))
            turn_iter = iter(turns)
            turn_counts = chunk["path"].value_lengths().tolist()
            for conv_id, n_turns in zip(
                chunk["conv_id"].tolist(), turn_counts, strict=True
            ):
                yield conv_id, list(islice(turn_iter, n_turns))


def _merge(
    conversations: Iterable[tuple[int | None, list[_Turn]]], limit: int
) -> Iterator[_TreeBuilder]:
    tree = None
    for conv_id, turns in conversations:
        if tree and not tree.admits(turns, limit):
            yield tree
            tree = None
        tree = tree or _TreeBuilder()
        tree.add(conv_id, turns)
    if tree:
        yield tree


def _get_attention_spans(node: dict) -> list[dict]:
    """Return the token spans of a node and its ancestors, merging adjacent spans."""
    spans = list(node["ancestors"])
    start = node["start"]
    if spans and spans[-1]["end"] == start:
        start = spans.pop()["start"]
    return [*spans, {"start": start, "end": node["end"]}]


def _iter_conversation_batches(
    trees: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, Ragged, np.ndarray]]:
    """Yield batches of conversation ids, the tokens they attend to, and the loss mask."""
    tokens, loss_mask = (
        Ragged.of_lists(trees[name]) for name in ("token_ids", "loss_mask")
    )
    last_nodes = Ragged.of_lists(trees["conversations"], "node")
    tree_indices = last_nodes.owners()
    ancestors = trees["nodes"].flatten().field("ancestors")

    def get_span_bounds(field: str) -> Ragged:
        node_offsets = Ragged.of_lists(trees["nodes"], field)
        nodes = node_offsets.bounds[tree_indices] + last_nodes.values
        return (
            Ragged.of_lists(ancestors, field)
            .take(nodes)
            .appended(node_offsets.values[nodes])
        )

    starts = get_span_bounds("start")
    ends = get_span_bounds("end")
    lengths = ends.values - starts.values
    flat_starts = starts.values + tokens.bounds[tree_indices][starts.owners()]
    token_counts = starts.fold(np.add, lengths)
    conv_ids = trees["conversations"].flatten().field("conv_id")
    for chunk in workers.slice_by_size(token_counts, workers.SLICE_BYTES // 4):
        spans = slice(starts.bounds[chunk.start], starts.bounds[chunk.stop])
        token_indices = concat_ranges(flat_starts[spans], lengths[spans])
        token_ids = Ragged(
            tokens.values[token_indices], lengths_to_bounds(token_counts[chunk])
        )
        yield conv_ids[chunk], token_ids, loss_mask.values[token_indices]
