"""SentencePiece unigram encoding (Viterbi search over a trie of pieces) and decoding.

Both are narrow transformations that need no shuffle and also work on streaming DataFrames. The
model is broadcast; its size depends on the vocabulary and is a few megabytes.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolake.llm import workers
from echolake.llm.corpus import with_struct_fields
from echolake.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from echolake.llm.trie import DoubleArrayTrie
from echolake.llm.vocabulary import Vocabulary
from echolake.llm.words import Words

# Out-of-vocabulary characters score this much below the lowest piece score, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_UNKNOWN_ID = -1
_ENCODED_SCHEMA = (
    "piece_ids array<int>, n_pieces long, n_byte_pieces long, log_score double"
)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each ``text`` with its most likely segmentation, adding or replacing the columns
    ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``log_score``.

    Out-of-vocabulary characters use UTF-8 byte fallback. So does a literal word boundary marker,
    which is therefore preserved on decoding. Null or empty text has no pieces and scores 0. Each
    row is encoded independently and without truncation, and duplicate rows are kept. Ties between
    equally likely paths are broken in favor of the longest final piece.
    """
    vocabulary = Vocabulary.load(model_path)
    model = workers.share(docs.sparkSession, UnigramModel(vocabulary))
    text = vocabulary.prefixed(F.col("text"))
    return with_struct_fields(
        docs, workers.map_texts(lambda t: model.value.encode(t), _ENCODED_SCHEMA, text)
    )


def decode(rows: DataFrame, model_path: str, output: str = "text") -> DataFrame:
    """Decode each row's ``piece_ids`` to text, adding or replacing the column named by ``output``.

    Word boundary markers become spaces, and the dummy prefix added by encoding is removed. Control
    pieces, null ids and out-of-vocabulary ids are skipped, and a null list decodes to an empty
    string. Byte pieces that form invalid UTF-8 become U+FFFD.
    """
    decoder = workers.share(
        rows.sparkSession, PieceDecoder(Vocabulary.load(model_path))
    )
    decode_udf = F.arrow_udf(lambda id_lists: decoder.value.decode(id_lists), "string")
    return rows.withColumn(output, decode_udf("piece_ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Add the ``encode`` columns and a ``decoded`` column with the result of decoding the ids.

    Both steps run in one Python worker, so the ids are sent to the JVM only once and no task waits
    on two workers.
    """
    vocabulary = Vocabulary.load(model_path)
    models = workers.share(
        docs.sparkSession, (UnigramModel(vocabulary), PieceDecoder(vocabulary))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        model, decoder = models.value
        encoded = pa.RecordBatch.from_struct_array(model.encode(texts))
        decoded = decoder.decode(encoded["piece_ids"])
        return encoded.append_column("decoded", decoded).to_struct_array()

    text = vocabulary.prefixed(F.col("text"))
    return with_struct_fields(
        docs,
        workers.map_texts(
            encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string", text
        ),
    )


def log_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the log probability of each piece.

    A BPE model only ranks its pieces, so probabilities are approximated with Zipf's law: the piece
    of rank ``r`` is ``1 / r`` times as likely as the first. These scores are rounded to multiples
    of 2**-10 so that their sums are exact.
    """
    if not vocabulary.is_bpe:
        return vocabulary.scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(vocabulary.ids) + 1))
    ranked = enumerate(sorted(vocabulary.ids, key=vocabulary.ids.get), 1)
    return {
        piece: -round(1024 * math.log(rank * harmonic_sum)) / 1024
        for rank, piece in ranked
    }


class UnigramModel:
    """Viterbi segmentation, vectorized over the distinct words in a batch of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._trie = DoubleArrayTrie.build(
            {p.encode(): i for p, i in vocabulary.ids.items()}
        )
        scores = log_scores(vocabulary)
        # The last entry is the score for unknown characters.
        self._scores = np.full(
            vocabulary.size + 1, min(scores.values()) - UNKNOWN_PENALTY
        )
        self._scores[[vocabulary.ids[piece] for piece in scores]] = list(
            scores.values()
        )
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._unjoined = vocabulary.unjoined_pairs()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's best segmentation. Word splits are safe because no piece spans one."""
        codes, distinct_words = Words.cut(texts, self._unjoined.take)
        words = Ragged.of_bytes(distinct_words)
        starts, lengths, pieces = self._best_paths(words)

        ids = np.full(len(words.values), _UNKNOWN_ID, np.int32)
        scores = np.zeros(len(words.values))
        is_byte = np.zeros(len(words.values), bool)
        ids[starts], scores[starts] = pieces, self._scores[pieces]
        is_byte[
            concat_ranges(starts[pieces == _UNKNOWN_ID], lengths[pieces == _UNKNOWN_ID])
        ] = True
        ids[is_byte] = self._byte_ids[words.values[is_byte]]

        ids_by_word = Ragged(ids, words.bounds).where(ids != _UNKNOWN_ID)
        ids_by_text = ids_by_word.take(codes.values).joined(codes.bounds)
        columns = {
            "piece_ids": ids_by_text.to_lists(),
            "n_pieces": ids_by_text.lengths,
            "n_byte_pieces": codes.fold(np.add, words.count(is_byte)[codes.values]),
            "log_score": codes.fold(np.add, words.fold(np.add, scores)[codes.values]),
        }
        return pa.record_batch(columns).to_struct_array()

    def _lattice(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return the start offset, length and id of every matching piece and unknown character."""
        char_starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        unknown_width = np.zeros(len(words.values), np.intp)
        unknown_width[char_starts] = np.diff(char_starts, append=len(words.values))
        edges = []
        for length, starts, pieces in self._trie.matches(words):
            edges.append((starts, np.full_like(starts, length), pieces))
            unknown_width[starts[unknown_width[starts] == length]] = 0
        unknown = np.flatnonzero(unknown_width)
        edges.append(
            (unknown, unknown_width[unknown], np.full_like(unknown, _UNKNOWN_ID))
        )
        return tuple(map(np.concatenate, zip(*edges, strict=True)))

    def _best_paths(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return the lattice edges on the Viterbi path through each word."""
        starts, lengths, pieces = self._lattice(words)
        offsets = concat_ranges(np.zeros_like(words.lengths), words.lengths)
        edge_offsets = offsets[starts]
        order = np.argsort(
            edge_offsets.astype(np.min_scalar_type(offsets.max(initial=0))),
            kind="stable",
        )

        # For each byte: the score of the best path ending there, and that path's final edge.
        best_scores = np.full(len(offsets), -np.inf)
        backpointers = np.zeros(len(offsets), np.intp)
        for lo, hi in pairwise(lengths_to_bounds(np.bincount(edge_offsets)).tolist()):
            edges = order[lo:hi]
            scores = self._scores[pieces[edges]] + (
                best_scores[starts[edges] - 1] if lo else 0
            )
            ends = starts[edges] + lengths[edges] - 1
            better = scores > best_scores[ends]
            best_scores[ends[better]], backpointers[ends[better]] = (
                scores[better],
                edges[better],
            )

        on_path = np.zeros(len(starts), bool)
        ends = words.bounds[1:] - 1
        while len(ends):
            edges = backpointers[ends]
            on_path[edges] = True
            ends = starts[edges[edge_offsets[edges] > 0]] - 1
        return starts[on_path], lengths[on_path], pieces[on_path]


class PieceDecoder:
    """Decodes lists of piece ids with a vectorized lookup of their bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # The last entry is used for out-of-vocabulary ids.
        piece_bytes = [b""] * (vocabulary.size + 1)
        for piece, piece_id in vocabulary.ids.items():
            piece_bytes[piece_id] = piece.encode()
        self._is_prefixed = (
            np.array([p[:1] == b" " for p in piece_bytes]) & vocabulary.dummy_prefix
        )
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._pieces = Ragged.of_bytes(pa.array(piece_bytes))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        slices = workers.slice_by_size(sizes, workers.SLICE_BYTES // 4)
        return pa.concat_arrays(
            [self._spell(id_lists[rows], sizes[rows]) for rows in slices]
        )

    def _spell(self, id_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        oov_id = len(self._is_prefixed) - 1
        ids = id_lists.flatten().fill_null(oov_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < oov_id), ids, oov_id)
        ids, bounds = Ragged(ids, lengths_to_bounds(sizes)).where(
            self._pieces.lengths[ids] > 0
        )
        texts = self._pieces.take(ids).joined(bounds).to_bytes().to_pylist()
        prefix_lengths = self._is_prefixed[np.append(ids, oov_id)[bounds[:-1]]].tolist()
        stripped = (
            text[offset:] for text, offset in zip(texts, prefix_lengths, strict=True)
        )
        return pa.array(
            [text.decode(errors="replace") for text in stripped], pa.string()
        )
