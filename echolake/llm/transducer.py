"""A BPE vocabulary compiled into a deterministic transducer that counts tokens.

BPE has a useful property: splitting a text at a token boundary and tokenizing each side separately
gives the same tokens. Once a boundary is stable, meaning no further input can change it, the tokens
before it can be counted and discarded. A state is the text since the last stable boundary. Each
transition consumes one character and outputs the number of tokens it finalizes.

The full transition table would have billions of entries, but a corpus uses few of them. As in a
lazy DFA regex engine, each transition is compiled on first use and then cached.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from echolake.llm.vocabulary import Vocabulary
from echolake.llm.words import WordCache, Words

START_STATE = ""
# Maximum number of compiled transitions cached per worker (about 100 MB).
MAX_TRANSITIONS = 1_000_000

# Maps each possible entry state of a chunk to its exit state and finalized token count.
StateMap = dict[str, tuple[str, int]]


class CountingTransducer:
    """Counts the tokens that SentencePiece BPE produces for a text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.is_bpe:
            raise ValueError("Only a BPE model can be compiled into a transducer.")
        self._scores = vocabulary.scores
        self._openings = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._unjoined = vocabulary.unjoined_pairs()
        # Transitions are keyed by the state concatenated with the input character.
        self._transitions: dict[str, tuple[str, int]] = {}
        self._targets: dict[tuple[str, int], tuple[str, int]] = {}
        self._known_borders: dict[str, int] = {}
        self._word_counts = WordCache(pa.int64())

    def run(self, state: str, text: str) -> tuple[str, int]:
        """Consume ``text`` from ``state`` and return the exit state and finalized token count."""
        transitions, total = self._transitions, 0
        for character in text:
            buffer = state + character
            state, n_tokens = transitions.get(buffer) or self._compile(buffer)
            total += n_tokens
        return state, total

    def count(self, text: str, state: str = START_STATE) -> int:
        """Count the tokens through the end of ``text``, including those still pending."""
        state, n_tokens = self.run(state, text)
        return n_tokens + self._tokens(state, self._borders(state))

    def state_maps(
        self, contexts: pa.Array, chunks: pa.Array, last_flags: list[bool]
    ) -> list[StateMap]:
        """Build each chunk's state map for the entry states that are suffixes of its context.

        Every state resets to the start state between two bytes that are never adjacent in a piece.
        Only a chunk's first word therefore depends on the entry state, and each interior word is
        processed only once.
        """
        words, context_words = (
            Words.cut(texts, self._unjoined.take) for texts in (chunks, contexts)
        )
        counts = self._word_counts.recall(words.distinct, self._count_words).to_numpy()
        maps = []
        for row, is_last in enumerate(last_flags):
            codes = words.codes.row(row)
            head, tail = _join_words(words, codes[:1]), _join_words(
                words, codes[1:][-1:]
            )
            entry_states = self._states_ending(
                _join_words(context_words, context_words.codes.row(row)[-1:])
            )
            if tail or is_last:
                state, n_tokens = (
                    (START_STATE, self.count(tail))
                    if is_last
                    else self.run(START_STATE, tail)
                )
                n_tokens += int(counts[codes[1:-1]].sum())
                maps.append(
                    {s: (state, self.count(head, s) + n_tokens) for s in entry_states}
                )
            else:
                maps.append({s: self.run(s, head) for s in entry_states})
        return maps

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self.count, words.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _states_ending(self, text: str) -> list[str]:
        suffixes = (text[start:] for start in range(len(text) + 1))
        return [
            suffix for suffix in suffixes if self.run(START_STATE, suffix)[0] == suffix
        ]

    def _compile(self, buffer: str) -> tuple[str, int]:
        if len(self._transitions) >= MAX_TRANSITIONS:
            for cache in (self._transitions, self._targets, self._known_borders):
                cache.clear()
        # For any further input, a token starts either at the end of the buffer or at a position
        # where the rest of the buffer is a prefix of a piece.
        stable_mask = self._merge(buffer)
        for start in range(len(buffer)):
            if buffer[start:] in self._openings:
                stable_mask &= self._borders(buffer[:start])
        last_boundary = stable_mask.bit_length() - 1
        target = buffer[last_boundary:], self._tokens(
            buffer[:last_boundary], stable_mask
        )
        self._transitions[buffer] = self._targets.setdefault(target, target)
        return target

    def _tokens(self, text: str, boundary_mask: int) -> int:
        """Count tokens from a boundary bitmask. Out-of-vocabulary characters count once per byte."""
        extra_bytes = sum(len(c.encode()) - 1 for c in text if c not in self._scores)
        return boundary_mask.bit_count() - 1 + extra_bytes

    def _borders(self, text: str) -> int:
        if text not in self._known_borders:
            self._known_borders[text] = self._merge(text)
        return self._known_borders[text]

    def _merge(self, text: str) -> int:
        """Return token boundaries as a bitmask. Merges apply by highest score, leftmost on ties."""
        bounds = list(range(len(text) + 1))
        get_score = self._scores.get
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(text)
        ]
        while (best_score := max(pair_scores, default=-math.inf)) > -math.inf:
            merge_index = pair_scores.index(best_score)
            del pair_scores[merge_index], bounds[merge_index + 1]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_scores))
            ):
                pair_scores[i] = get_score(text[bounds[i] : bounds[i + 2]], -math.inf)
        return sum(1 << boundary for boundary in bounds)


def _join_words(words: Words, codes: np.ndarray) -> str:
    return "".join(words.distinct[code].as_py() for code in codes)
