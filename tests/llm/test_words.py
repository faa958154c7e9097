import pickle

import pyarrow as pa
import pyarrow.compute as pc

from echolake.llm import words
from echolake.llm.subwords import SubwordEncoder
from tests.llm.support import BPE_FILE, reference_token_ids


def test_word_cache_computes_only_misses_and_evicts_newest_entries(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 3)
    cache, computed = words.WordCache(pa.string()), []

    def to_upper(misses):
        computed.append("".join(misses.to_pylist()))
        return pc.utf8_upper(misses)

    for letters in ("", "ab", "ba", "", "cbda", "dca"):
        results = cache.recall(pa.array(list(letters), pa.string()), to_upper)
        assert results.to_pylist() == list(letters.upper())
    assert computed == ["ab", "cd", "d"]


def test_encoder_size_is_bounded_after_many_long_words():
    encoder = SubwordEncoder(BPE_FILE)
    initial_size = len(pickle.dumps(encoder))
    # Synthetic texts with no spaces, so each is a single long word.
    texts = [f"{number}{'𝔘ꙮ1' * 500}" for number in range(1_200)]
    for start in range(0, len(texts), 200):
        ids = encoder.encode(pa.array(texts[start : start + 200]))
        assert ids.row(199).tolist() == reference_token_ids(texts[start + 199])
    assert len(pickle.dumps(encoder)) - initial_size < 20 * 2**20
