"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from echolake.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE, get_tokenizer_path

BPE_FILE = get_tokenizer_path(BYTE_BPE_FILE)
PIECES_FILE = get_tokenizer_path(SENTENCEPIECE_FILE)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces, a tab\tand a blank at the end ",
    "it's they'll 'quoted' don't 3.14 x2y",
    "no-break  space   wide　 \u0085 blanks \x1c\x00",
    "日本語のテキストには空白がありません。",
    "emoji 🙂🙂 and rare 𝔘𝔫𝔦 ꙮ characters",
    "été à Köln ¿qué? ÉTÉ",
    "a literal ▁ marker▁▁",
    "<|endoftext|> two  <|endoftext|>x<|endoftext|> <s> </s> <unk> <0x41>",
    "line\r\nline\r\n\r\n \nline\r\n\x0b\x0c",
    "a" * 700,
    " " * 100 + "=" * 101,
]

_FRAGMENTS = [
    *"abest'.,!-<|>01 \n\t é中🙂▁",
    "  ",
    " the",
    "ing",
    "'ll",
    "<|endoftext|>",
]
_COMMON_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und in den von zu das mit sich".split(),
}


def generate_fuzz_texts(count: int, seed: int = 1) -> list[str]:
    """Generate random strings from characters that tokenizers treat specially."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random words mixed with the stop words of ``lang``."""
    rng = random.Random(seed)
    words = [
        (
            rng.choices(_COMMON_WORDS[lang], range(11, 1, -1))[0]
            if rng.random() < 0.4
            else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 9)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> dict[str, str]:
    """Generate four low-quality variants of a text, keyed by corruption type."""
    words = generate_prose(seed, 300).split()
    return {
        "symbols": " ".join(f"{word}###" for word in words),
        "shouting": " ".join(f"{word.upper()}!!" for word in words),
        "keywords": " ".join(word for word in words if len(word) > 5),
        "stutter": " ".join(words[:10] * 30),
    }


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    texts = list(texts)
    columns = {"text": texts, "lang": ["en"] * len(texts)} | columns
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and some output columns."""
    internal_names = "key record spans lines statistics digest rank slot lane lot size node map".split()
    return df.withColumns(
        {name: F.lit("mine") for name in (*internal_names, "a.b", *extra_names)}
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"], strict=True)))


def load_sample_labels(data_dir: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["quality"], strict=True))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(BPE_FILE)


def reference_token_ids(text: str | None, *suffix_ids: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, *suffix_ids]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def has_python_udf(plan: str) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
