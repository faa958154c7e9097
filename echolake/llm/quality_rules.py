"""Divergence-based quality rules that check whether a text resembles prose in a known language.

``fit_language_profiles`` learns each language's distributions of character classes and common
words. ``assess_documents`` computes a text's Jensen-Shannon distance from both. Each makes a
single pass over the texts, and neither shuffles them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echolake.llm import workers
from echolake.llm.corpus import with_struct_fields
from echolake.llm.text_stats import CLASSES, SENTENCE_MARKS, TextStats
from echolake.operators.joins import lookup_join
from echolake.operators.lineage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Common words must be short and alphabetic, like articles, pronouns and prepositions.
COMMON_WORD_LETTERS = 6
# Texts with more symbols per word than this are excluded when fitting language profiles.
_MAX_SYMBOLS_PER_WORD = 0.1
# Each language profile is the median over this many folds of the corpus.
_NUM_FOLDS = 7

_TERM_COUNTS_SCHEMA = "lang string, fold long, is_word boolean, term string, count long"
_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, class_distance double,
    word_distance double, reason string"""


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of the character ``CLASSES`` and common words in a language."""

    lang: str
    class_shares: dict[str, float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance allowed for a text: ``sqrt(distance**2 + leeway**2 / n_words)``.

    Sampling noise adds to the squared distance in inverse proportion to text length. Below
    ``min_words`` the noise dominates, so the threshold is not applied.
    """

    distance: float
    leeway: float
    min_words: int

    def is_exceeded(self, distances: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a mask of texts that have at least ``min_words`` and exceed the threshold."""
        max_distances = np.sqrt(
            self.distance**2 + self.leeway**2 / np.maximum(n_words, 1)
        )
        return (n_words >= self.min_words) & (distances > max_distances)


CHAR_CLASS_THRESHOLD = DistanceThreshold(distance=0.2, leeway=2.5, min_words=20)
WORD_THRESHOLD = DistanceThreshold(distance=0.2, leeway=2.5, min_words=50)


def fit_language_profiles(
    docs: DataFrame, n_words: int = 20, n_languages: int = 256
) -> list[LanguageProfile]:
    """Fit profiles for the ``n_languages`` largest languages, with ``n_words`` common words each.

    All documents are read, but those that fail the base rules or have too many symbols are ignored.
    A null ``lang`` is treated as ``und``. Documents are assigned to folds by a MinHash of their
    words, and each share is the median across folds. Duplicates and near-duplicates land in the
    same fold, so even large numbers of them don't skew a profile. Returns an empty list if no
    documents qualify.
    """
    workers.prepare(docs.sparkSession)
    lang = workers.sanitize_text(F.coalesce("lang", F.lit("und")))
    texts = docs.select(
        lang.alias("lang"), workers.sanitize_text(F.col("text")).alias("text")
    )
    counts = texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).groupBy(
        "lang", "fold", "is_word", "term"
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))

    histogram_keys = ["lang", "is_word"]
    totals = counts.groupBy(*histogram_keys, "fold").agg(F.sum("count").alias("total"))
    totals = totals.withColumn(
        "folds", F.count("*").over(Window.partitionBy(histogram_keys))
    )
    top_languages = totals.groupBy("lang").agg(F.sum("total").alias("size"))
    top_languages = top_languages.orderBy(F.desc("size"), "lang").limit(n_languages)
    # A fold without the term has no row. Sorting descending puts these implicit zero shares last.
    sorted_shares = F.sort_array(
        F.collect_list(F.col("count") / F.col("total")), asc=False
    )
    median = F.get(sorted_shares, F.expr("int((folds - 1) div 2)"))
    rank = F.row_number().over(
        Window.partitionBy(histogram_keys).orderBy(F.desc("share"), "term")
    )
    shares = (
        lookup_join(
            counts.dropna(),
            totals.join(F.broadcast(top_languages), "lang"),
            [*histogram_keys, "fold"],
        )
        .groupBy(*histogram_keys, "term", "folds")
        .agg(median.alias("share"))
        .dropna()
        .withColumn("rank", rank)
        .where(F.col("rank") <= max(n_words, len(CLASSES)))
    )
    shares_by_lang = defaultdict(lambda: ({}, {}))
    for row in sorted(shares.collect(), key=lambda row: (row.lang, row.rank)):
        if row.rank <= n_words or not row.is_word:
            shares_by_lang[row.lang][row.is_word][row.term] = row.share
    return [
        LanguageProfile(lang, *histograms)
        for lang, histograms in shares_by_lang.items()
    ]


def assess_documents(
    docs: DataFrame, profiles: Sequence[LanguageProfile], **limits: DistanceThreshold
) -> DataFrame:
    """Add the fields from ``assess_text`` to each document, replacing columns of the same names."""
    return with_struct_fields(
        docs, assess_text(docs.sparkSession, F.col("text"), profiles, **limits)
    )


def drop_rejected(
    docs: DataFrame, profiles: Sequence[LanguageProfile], **limits: DistanceThreshold
) -> DataFrame:
    """Return the documents that pass all quality rules, with their columns unchanged."""
    return docs.where(
        assess_text(docs.sparkSession, F.col("text"), profiles, **limits).kept
    )


def assess_text(
    spark: SparkSession,
    text: Column,
    profiles: Sequence[LanguageProfile],
    class_limit: DistanceThreshold = CHAR_CLASS_THRESHOLD,
    word_limit: DistanceThreshold = WORD_THRESHOLD,
) -> Column:
    """Return a struct of the full text's counts (see ``TextStats``), distances and rule results.

    ``base_failed`` is true if the text has under 20 words, or over 30% of them in repeated windows.
    Null and empty texts have no words and therefore fail. Distances range from 0 to 1 and are
    measured against ``reference_lang``, the language whose common words match best, regardless of
    the text's label. Ties go to the first profile. Without profiles, the distances are null and only
    the base rules apply. ``reason`` is the first failed rule, or null if the text is ``kept``.
    Duplicate rows get the same result.
    """
    evaluator = workers.share(
        spark, _QualityEvaluator(profiles, class_limit, word_limit)
    )
    return workers.map_texts(
        lambda texts: evaluator.value.verdicts(texts), _ASSESSMENT_SCHEMA, text
    )


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute the row-wise, base-2 Jensen-Shannon distance between two arrays of histograms."""
    p, q = (h / np.maximum(h.sum(axis=1, keepdims=True), 1e-12) for h in (p, q))

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


class _QualityEvaluator:
    def __init__(
        self, profiles: Sequence[LanguageProfile], *limits: DistanceThreshold
    ) -> None:
        self._class_limit, self._word_limit = limits
        self._languages = [profile.lang for profile in profiles]
        self._words = sorted({word for p in profiles for word in p.word_shares})
        class_shares = [
            [p.class_shares.get(name, 0) for name in CLASSES] for p in profiles
        ]
        word_shares = [
            [p.word_shares.get(word, 0) for word in self._words] for p in profiles
        ]
        self._class_shares = np.array(class_shares, float)
        self._word_shares = np.array(word_shares, float)

    def verdicts(self, texts: pa.Array) -> pa.Array:
        stats = TextStats(texts)
        n_repeat_words = stats.n_repeat_words()
        languages, class_distance, word_distance = self._distances(stats)
        failures = _find_base_rule_failures(stats.n_words, n_repeat_words)
        base_failed = np.any(list(failures.values()), axis=0)
        failures["character_classes"] = self._class_limit.is_exceeded(
            class_distance, stats.n_words
        )
        failures["common_words"] = self._word_limit.is_exceeded(
            word_distance, stats.n_words
        )
        reasons = np.select(list(failures.values()), list(failures), "")
        columns = {
            "n_words": stats.n_words,
            "word_chars": stats.word_chars(),
            "n_symbols": stats.n_symbols(),
            "n_dup_lines": stats.n_dup_lines(),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": reasons == "",
            "reference_lang": languages,
            "class_distance": pa.array(class_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
            "reason": pa.array(reasons, mask=reasons == ""),
        }
        return pa.record_batch(columns).to_struct_array()

    def _distances(self, stats: TextStats) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        n_texts = len(stats.n_words)
        vocab_size = len(self._words)
        if not self._languages:
            return pa.nulls(n_texts, pa.string()), *np.full((2, n_texts), np.nan)
        bins = pc.index_in(
            _normalize_words(stats.words.distinct), pa.array(self._words, pa.string())
        )
        codes = stats.words.codes
        flat_indices = (
            codes.owners() * (vocab_size + 1)
            + bins.fill_null(vocab_size).to_numpy()[codes.values]
        )
        counts = np.bincount(
            flat_indices, minlength=n_texts * (vocab_size + 1)
        ).reshape(n_texts, -1)[:, :vocab_size]

        nearest = np.einsum(
            "tw,lw->tl", np.sqrt(counts), np.sqrt(self._word_shares)
        ).argmax(axis=1)
        expected = self._word_shares[nearest]
        counts = counts * (expected > 0)
        # Add an out-of-vocabulary bin for all words that are not common in the matched language.
        word_distance = jensen_shannon_distance(
            np.column_stack([counts, stats.n_words - counts.sum(axis=1)]),
            np.column_stack([expected, (1 - expected.sum(axis=1)).clip(0)]),
        )
        class_distance = jensen_shannon_distance(
            stats.class_counts, self._class_shares[nearest]
        )
        return pa.array(self._languages).take(nearest), class_distance, word_distance


def _find_base_rule_failures(
    n_words: np.ndarray, n_repeat_words: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "too_short": n_words < MIN_WORDS,
        "repetitive": 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words,
    }


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, SENTENCE_MARKS))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count character classes and words per language and fold. Uncommon words get a null term."""
    for batch in batches:
        for rows in workers.slice_texts(batch["text"]):
            stats = TextStats(batch["text"][rows])
            codes = stats.words.codes
            hashes = stats.words.hashes()
            languages = batch["lang"][rows].dictionary_encode()
            folds = (hashes.fold(np.minimum, hashes.values) % _NUM_FOLDS).astype(
                np.int64
            )
            group_ids = languages.indices.to_numpy() * _NUM_FOLDS + folds
            failures = _find_base_rule_failures(stats.n_words, stats.n_repeat_words())
            is_valid = ~np.any(list(failures.values()), axis=0)
            is_valid &= stats.n_symbols() <= _MAX_SYMBOLS_PER_WORD * stats.n_words

            normalized = _normalize_words(stats.words.distinct)
            is_short = pc.less_equal(pc.utf8_length(normalized), COMMON_WORD_LETTERS)
            terms = pc.if_else(
                pc.and_(is_short, pc.utf8_is_alpha(normalized)), normalized, None
            )
            terms = terms.dictionary_encode(null_encoding="encode")
            keys = (
                np.repeat(group_ids << 32, codes.lengths)
                | terms.indices.to_numpy()[codes.values]
            )
            word_counts = np.unique(
                keys[np.repeat(is_valid, codes.lengths)], return_counts=True
            )

            keys = group_ids[is_valid, None] << 32 | np.arange(len(CLASSES))
            keys, inverse = np.unique(keys.ravel(), return_inverse=True)
            class_counts = keys, np.bincount(
                inverse, stats.class_counts[is_valid].ravel()
            )

            histograms = {
                True: (terms.dictionary, *word_counts),
                False: (pa.array(CLASSES), *class_counts),
            }
            for is_word, (names, keys, counts) in histograms.items():
                columns = {
                    "lang": languages.dictionary.take((keys >> 32) // _NUM_FOLDS),
                    "fold": (keys >> 32) % _NUM_FOLDS,
                    "is_word": np.full(len(keys), is_word),
                    "term": names.take(keys & 0xFFFFFFFF),
                    "count": counts.astype(np.int64),
                }
                yield pa.record_batch(columns)
