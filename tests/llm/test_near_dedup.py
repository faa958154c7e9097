import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from echolake.llm import group_links, near_dedup, queries
from echolake.llm.minhash import MinHash
from echolake.llm.ragged import Ragged
from echolake.operators.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    has_python_udf,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan, options

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_dedup(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (a, len(shingle_sets[a]), min(group), a == min(group))
        for a, group in groups.items()
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(bits=bits)
    for shift, similarity in [(0, 1.0), (20, 0.75), (70, 1 / 3), (140, 0.0)]:
        starts = [1_000 * pair + offset for pair in range(300) for offset in (0, shift)]
        sketches = minhash.sketch(
            pa.array([make_numbered_words(start, start + 144) for start in starts])
        )
        pairs = Ragged.of_bytes(sketches.field("signature"), np.uint64).values.reshape(
            300, 2, -1
        )
        estimates = np.concatenate(
            [minhash.estimate(pair[0], pair[1:]) for pair in pairs]
        )
        bands = sketches.field("bands").flatten().to_numpy().reshape(300, 2, -1)
        assert pairs.shape[2] == 4 * bits
        assert estimates.mean() == pytest.approx(similarity, abs=0.015)
        assert (bands[:, 0] == bands[:, 1]).mean() == pytest.approx(
            similarity**5, abs=0.015
        )
        assert similarity < 0.75 or estimates.min() > minhash.least_estimate


def test_threshold_transitive_and_edge_cases_match_brute_force(spark):
    at_threshold = [make_numbered_words(0, 104), make_numbered_words(0, 79)]
    below_threshold = [make_numbered_words(200, 304), make_numbered_words(200, 278)]
    chain = [
        make_numbered_words(1_000 + 10 * step, 1_104 + 10 * step)
        for step in range(30, 0, -1)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É a",
        "é a",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    long_texts = [generate_prose(1, 100_000), generate_prose(1, 90_000)]
    texts = (
        at_threshold
        + below_threshold
        + chain
        + short_texts
        + long_texts
        + 2 * EDGE_CASE_TEXTS
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "kept", "bands", "set_digest"
    )
    assert_rows_equal(
        near_dedup.find_duplicate_groups(docs_df),
        brute_force_near_dedup(dict(enumerate(texts))),
    )


def test_large_near_duplicate_group_is_tiled_without_losing_edges(spark, monkeypatch):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 4)
    rng = random.Random(1)
    texts = [generate_prose(1, 150)] * 3

    for i in range(400):
        words = rng.choice([texts[0], rng.choice(texts)]).split()
        for pos in rng.sample(range(150), rng.randrange(8)):
            words[pos] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_prose(2, 60)} {generate_prose(seed, 10 + seed % 30)}"
        for seed in range(100, 200)
    ]
    rng.shuffle(texts)

    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert 150 < sum(row[3] for row in expected) < 400
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_rows_equal(
            near_dedup.find_duplicate_groups(documents(spark, texts)), expected
        )


def test_edges_between_unmatched_members_are_read_without_a_second_python_worker(
    spark, monkeypatch
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 2)
    members_df = spark.range(40).selectExpr(
        "0L AS group",
        "id AS node",
        "id AS centrality",
        "unhex(lpad(id div 2, 16, 0)) AS payload",
    )

    def find_equal_payloads(payloads, row, candidates):
        return candidates[payloads.values[candidates] == payloads.values[row]]

    edges_df = group_links.build_spanning_edges(members_df, find_equal_payloads)
    components = dict(connected_components(edges_df).collect())
    assert {node: component_id // 2 for node, component_id in components.items()} == {
        node: node // 2 for node in range(40)
    }
    assert len(set(components.values())) == 20
    assert not has_python_udf(get_executed_plan(edges_df))


def test_deduplication_keeps_smallest_id_and_unmatchable_rows(spark):
    texts = [
        generate_prose(1),
        generate_prose(1) + " more",
        generate_prose(1),
        generate_prose(2),
        generate_prose(2),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [5, 3, None, 7, 7, 8, 9]), "kept"
    )
    assert_rows_equal(
        near_dedup.drop_near_duplicates(docs_df), docs_df.where("NOT doc_id <=> 5")
    )


def test_sample_matches_brute_force(spark, sample_dir):
    assert_rows_equal(
        queries.near_copies(spark, sample_dir),
        brute_force_near_dedup(load_sample_texts(sample_dir)),
    )
