"""Compute shingle sets and b-bit MinHash signatures (Li and König) for arrays of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echolake.llm.ragged import Ragged
from echolake.llm.words import Words, mix_hash, window_hashes

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, bands array<long>, signature binary"
)
SHINGLE_SET_SCHEMA = "set_digest binary, shingles binary"


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and MinHash LSH parameters used to find similar texts.

    With the defaults, a pair exactly at the threshold shares no band, or fails the estimate, with a
    probability of about 3e-6. At a similarity of 0.8, this false negative rate is below 1e-8.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    # Number of bits retained from each MinHash value.
    bits: int = 2
    # How many standard errors an estimate may fall below the threshold and still be verified.
    tolerance: float = 5.0

    @cached_property
    def n_minima(self) -> int:
        """The number of MinHash values needed for all bands, rounded up to fill 64-bit words."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def signature_words(self) -> int:
        """The number of 64-bit words in a packed signature."""
        return self.bits * self.n_minima // 64

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be compared exactly."""
        collision_prob = 2.0**-self.bits
        threshold = self.min_similarity_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return threshold - self.tolerance * std_error

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = Words.between_blanks(pc.ascii_lower(texts)).hashes()
        padding = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        shingles = window_hashes(words.appended(0, padding), self.shingle_words)
        for row in range(len(texts)):
            shingles.row(row).sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.bounds] = True
        return shingles.where(is_first[:-1])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest, band keys and signature."""
        sets = self.shingles(texts)
        # Mix the hashes so that the low bits of different minima collide only by chance.
        minima = mix_hash(
            self._minima(sets) | np.arange(self.n_minima, dtype=np.uint64) << 32
        )
        bands = minima[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, -1
        )
        # A signature is stored as bit planes: the lowest bit of all minima, then the next, and so on.
        bit_planes = [minima.astype(np.uint8) >> bit & 1 for bit in range(self.bits)]
        columns = {
            "n_shingles": sets.lengths,
            "set_digest": _compute_set_digests(sets),
            "bands": _rows(bands.sum(axis=2).view(np.int64)).to_lists(),
            "signature": _rows(np.packbits(np.hstack(bit_planes), axis=1)).to_bytes(),
        }
        return pa.record_batch(columns).to_struct_array()

    def full_set(self, texts: pa.Array) -> pa.Array:
        """Return each text's set digest and full shingle set."""
        sets = self.shingles(texts)
        columns = {
            "set_digest": _compute_set_digests(sets),
            "shingles": sets.to_bytes(),
        }
        return pa.record_batch(columns).to_struct_array()

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each candidate signature, correcting for collisions."""
        diff_bits = (candidates ^ signature).reshape(len(candidates), self.bits, -1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(
            axis=1
        )
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.n_minima - collision_prob) / (
            1 - collision_prob
        )

    def may_be_similar(
        self, signatures: Ragged, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose estimated similarity to ``row`` is at least ``least_estimate``."""
        matrix = signatures.values.reshape(-1, self.signature_words)
        return candidates[
            self.estimate(matrix[row], matrix[candidates]) >= self.least_estimate
        ]

    def are_similar(
        self, payloads: Ragged, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass both the estimated and exact Jaccard checks against ``row``.

        Each payload holds a signature followed by a shingle set.
        """
        sig_len = self.signature_words
        signature = payloads.row(row)[:sig_len]
        shingles = payloads.row(row)[sig_len:]
        signatures = payloads.values[
            payloads.bounds[candidates, None] + np.arange(sig_len)
        ]
        candidates = candidates[
            self.estimate(signature, signatures) >= self.least_estimate
        ]
        sets = payloads.take(candidates, skip=sig_len)
        nearest = shingles.take(np.searchsorted(shingles, sets.values), mode="clip")
        intersection_sizes = sets.count(nearest == sets.values)
        union_sizes = len(shingles) + sets.lengths - intersection_sizes
        return candidates[
            100 * intersection_sizes >= self.min_similarity_percent * union_sizes
        ]

    def _minima(self, sets: Ragged) -> np.ndarray:
        """Compute the MinHash values. Each odd multiplier permutes the odd 32-bit integers."""
        values = sets.values.astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.bounds[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(sets.lengths), self.n_minima), np.uint64)
        for column, multiplier in enumerate(
            mix_hash(np.arange(self.n_minima)).astype(np.uint32) | 1
        ):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return minima


def _compute_set_digests(sets: Ragged) -> pa.Array:
    digest_halves = [
        sets.fold(np.add, hashes) for hashes in (sets.values, mix_hash(sets.values))
    ]
    return _rows(np.column_stack(digest_halves)).to_bytes()


def _rows(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
