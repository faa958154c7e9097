"""Word, character, line and repetition counts used by the quality filters."""

from __future__ import annotations

import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echolake.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from echolake.llm.words import Words, window_hashes

# Characters that indicate markup or spam, and ordinary sentence punctuation.
SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:'\"()-?¿‘’“”„«»–—、。，"

# Caseless letters and combining marks count as lowercase.
CLASSES = ("lower", "upper", "digit", "blank", "sentence_mark", "symbol", "other")
_CATEGORY_TO_CLASS = dict.fromkeys(("Ll", "Lm", "Lo", "Mn", "Mc"), "lower")
_CATEGORY_TO_CLASS |= {"Lu": "upper", "Lt": "upper", "Nd": "digit"}
# Higher code points are clipped to this ideograph, as nearly all assigned ones are ideographs too.
_LAST_CODE_POINT = 0x20000

REPEAT_WINDOW_WORDS = 8


class TextStats:
    """Statistics for a batch of texts, each returned as an array with one entry per text.

    Words are delimited by ASCII whitespace and lines by line feeds.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self.words = Words.between_blanks(texts)
        self.n_words = self.words.codes.lengths

    @cached_property
    def class_counts(self) -> np.ndarray:
        """The number of code points in each character class in ``CLASSES``."""
        concatenated = Ragged.of_bytes(self._texts).values.tobytes().decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        bins = np.arange(len(self._texts)) * len(CLASSES)
        bins = np.repeat(bins, pc.utf8_length(self._texts).to_numpy())
        bins += _build_char_class_table().take(code_points, mode="clip")
        counts = np.bincount(bins, minlength=len(self._texts) * len(CLASSES))
        return counts.reshape(-1, len(CLASSES))

    def word_chars(self) -> np.ndarray:
        """Count the code points in each text, excluding ASCII whitespace."""
        return (
            self.class_counts.sum(axis=1) - self.class_counts[:, CLASSES.index("blank")]
        )

    def n_symbols(self) -> np.ndarray:
        """Count the characters that belong to ``SYMBOLS``."""
        return self.class_counts[:, CLASSES.index("symbol")]

    @cached_property
    def lines(self) -> Ragged:
        """The dictionary-encoded non-blank lines of each text. Identical lines share a code."""
        lines = pc.split_pattern(self._texts, "\n")
        encoded = lines.flatten().dictionary_encode()
        non_blank = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = encoded.indices.to_numpy()
        return Ragged(codes, lengths_to_bounds(lines.value_lengths().to_numpy())).where(
            non_blank[codes]
        )

    def n_dup_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        return self.lines.lengths - count_values_per_row(self.lines).lengths

    def n_repeat_words(self) -> np.ndarray:
        """Count the words covered by a text's repeated 8-grams, including first occurrences."""
        codes = self.words.codes
        ngrams = window_hashes(self.words.local_hashes(), REPEAT_WINDOW_WORDS)
        keys = ngrams.values + ngrams.owners().astype(np.uint64)
        sorted_keys = np.sort(keys)
        dup_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        starts = concat_ranges(codes.bounds[:-1], ngrams.lengths)[
            np.asarray(pc.is_in(keys, dup_keys))
        ]
        is_covered = np.zeros(len(codes.values), bool)
        for offset in range(REPEAT_WINDOW_WORDS):
            is_covered[starts + offset] = True
        return codes.count(is_covered)


def count_values_per_row(codes: Ragged) -> Ragged:
    """Count the occurrences of each distinct value in each row of 32-bit codes."""
    keys, counts = np.unique(codes.owners() << 32 | codes.values, return_counts=True)
    return Ragged(counts, np.searchsorted(keys >> 32, np.arange(len(codes.bounds))))


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(_LAST_CODE_POINT + 1)))
    table = np.array(
        [CLASSES.index(_CATEGORY_TO_CLASS.get(c, "other")) for c in categories],
        np.uint8,
    )
    overrides = {
        "blank": " \t\n\v\f\r",
        "sentence_mark": SENTENCE_MARKS,
        "symbol": SYMBOLS,
    }
    for class_name, characters in overrides.items():
        table[list(map(ord, characters))] = CLASSES.index(class_name)
    return table
