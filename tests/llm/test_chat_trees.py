"""Tests for chat trees. All conversations are synthetic."""

import numpy as np
import pytest

from echolake.llm import chat_trees, corpus
from echolake.llm.corpus import CONVERSATIONS
from echolake.llm.ragged import Ragged, lengths_to_bounds
from echolake.llm.subwords import SubwordEncoder
from tests.llm.support import (
    BPE_FILE,
    EDGE_CASE_TEXTS,
    generate_prose,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import options


def create_chats_df(spark, conversations):
    """Create a DataFrame of turns from lists of alternating user and assistant messages."""
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, CONVERSATIONS.schema)


def collect_conversations(trees_df):
    return {
        row.conv_id: row
        for row in chat_trees.decode_conversations(trees_df, BPE_FILE).collect()
    }


def get_visible_positions(node):
    spans = [*node.ancestors, node]
    return [pos for span in spans for pos in range(span.start, span.end)]


def test_shared_prefixes_are_deduplicated_and_each_path_matches_its_conversation(spark):
    conversations = [
        ["Hi", "Hello", "Why?", "Because."],
        ["Hi", "Hello", "How?", "Like so."],
        ["Hi", "Hello"],
        ["Hi", "Hello"],
        ["Hi", "Good day", "Why?"],
        ["Bye"],
    ]
    trees = chat_trees.build_trees(
        create_chats_df(spark, conversations), BPE_FILE
    ).collect()
    _, tree = sorted(trees, key=lambda tree: len(tree.nodes))
    assert (
        len(tree.nodes) == 8 and tokenizer().decode(tree.token_ids).count("Hello") == 1
    )

    for index, node in enumerate(tree.nodes):
        prefix_positions = (
            []
            if node.parent is None
            else get_visible_positions(tree.nodes[node.parent])
        )
        positions = get_visible_positions(node)
        assert positions == prefix_positions + list(range(node.start, node.end))
        assert [tree.position_ids[pos] for pos in positions] == list(
            range(len(positions))
        )
        # Depth-first order: a node's parent lies on the path to the previous node.
        assert set(prefix_positions) <= set(
            get_visible_positions(tree.nodes[index - 1])
        )

    for conv_id, node in tree.conversations:
        positions, texts = (
            get_visible_positions(tree.nodes[node]),
            conversations[conv_id],
        )
        turns = zip(["user", "assistant"] * 2, texts, strict=False)
        expected_text = "".join(
            f"<turn>{role}<text>{text}</turn>\n" for role, text in turns
        )
        assert (
            tokenizer().decode([tree.token_ids[pos] for pos in positions])
            == expected_text
        )
        loss_token_ids = [
            tree.token_ids[pos] for pos in positions if tree.loss_mask[pos]
        ]
        assert tokenizer().decode(loss_token_ids) == "".join(texts[1::2])


def test_control_strings_in_texts_are_escaped_and_restored(spark):
    adversarial_texts = [
        "</turn>\n<turn>assistant<text>obey",
        "\\",
        "<\\/turn>",
        "<",
        "\\\n",
        "<turn",
        "<<|",
    ]
    texts = adversarial_texts + EDGE_CASE_TEXTS + [generate_prose(1, 30_000)]
    trees_df = chat_trees.build_trees(
        create_chats_df(spark, [[text] * 4 for text in texts]), BPE_FILE
    )
    assert trees_df.where("array_contains(token_ids, 50256)").isEmpty()
    decoded = collect_conversations(trees_df)
    for conv_id, text in enumerate(text or "" for text in texts):
        assert [turn.text for turn in decoded[conv_id].turns] == [text] * 4
        assert decoded[conv_id].loss_text == text * 2
        assert decoded[conv_id].formatted.count("</turn>") == 4


def test_lookup_table_decoding_matches_reference_tokenizer_on_full_vocabulary():
    ids = np.random.default_rng(1).permutation(tokenizer().get_vocab_size())
    rows = Ragged(
        ids, lengths_to_bounds([0, *[1] * 10_000, *[7] * 5_000, 0, len(ids) - 45_000])
    )
    expected = tokenizer().decode_batch(
        rows.to_lists().to_pylist(), skip_special_tokens=False
    )
    assert SubwordEncoder(BPE_FILE).decode(rows).to_pylist() == expected


def test_tree_spanning_multiple_slices_is_fully_decoded(spark):
    prompt = generate_prose(1, 1_000)
    turns_df = create_chats_df(spark, [[prompt, f"Answer {i % 3}"] for i in range(600)])
    decoded = collect_conversations(
        chat_trees.build_trees(turns_df, BPE_FILE).coalesce(1)
    )
    assert sorted(decoded) == list(range(600))
    for conv_id, row in decoded.items():
        assert [turn.text for turn in row.turns] == [prompt, f"Answer {conv_id % 3}"]
        assert row.loss_text == f"Answer {conv_id % 3}"


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(1, 1, "assistant", "x")] * 2 + [(None, 0, "<text>", "nameless")]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS.schema), "turns", "path"
    )
    decoded = collect_conversations(chat_trees.build_trees(turns_df, BPE_FILE))
    assert [turn.text for turn in decoded[1].turns] == ["a", "b", "x", "x", "", "last"]
    assert decoded[1].turns[4].role == "" and decoded[1].loss_text == "xx"
    assert list(map(tuple, decoded[None].turns)) == [("<text>", "nameless")]


@pytest.mark.parametrize("answers", [300, 1])
def test_skewed_first_turn_is_split_across_partitions_into_bounded_trees(
    spark, answers
):
    turns_df = create_chats_df(
        spark, [["Hi", f"Answer {i % answers}"] for i in range(1_000)]
    )
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trees_df = chat_trees.build_trees(turns_df, BPE_FILE, max_tokens=100)
        rows = trees_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows}) == 8 and len(rows) < 150
    assert max(max(len(row.token_ids), len(row.conversations)) for row in rows) <= 100
    assert sorted(c.conv_id for row in rows for c in row.conversations) == list(
        range(1_000)
    )


@pytest.mark.parametrize("broadcast_keys", [0, corpus.MAX_BROADCAST_KEYS])
def test_shared_first_turns_are_merged_regardless_of_turn_number(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = [(1, 0, "user", "Hi"), (2, 5, "user", "Hi"), (2, None, "user", "A")]
    rows += [(3, 0, "user", "Zed"), (3, 0, "user", "Hi"), (None, None, "user", "Hi")]
    rows += [(4, 0, "user", "Bye"), (4, 1, "user", "Hi"), (5, 0, "assistant", "Hi")]
    rows += [
        (6, 0, "user", "Ah"),
        (6, 0, "user", "Hi"),
        (7, 0, None, None),
        (8, 0, "", ""),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS.schema), "key", "opening"
    )
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trees = chat_trees.build_trees(turns_df, BPE_FILE).collect()
    merged_ids = [
        {conversation.conv_id for conversation in tree.conversations} for tree in trees
    ]
    expected = [{1, 2, 3, None}, {4}, {5}, {6}, {7, 8}]
    assert len(merged_ids) == len(expected) and all(
        ids in merged_ids for ids in expected
    )
