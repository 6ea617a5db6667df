"""Test the prefix trie against a pure-Python reference, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from realmscope.llm import prefixes
from realmscope.operators import timelines
from tests.llm.corpora import prose, sort_rows

CONFLICTING_COLUMNS = (
    "node parent depth weight words high low chunk brood turn_id n_convs count".split()
)


def create_conversations_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    )
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def reference_report(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected trie report from each conversation's (role, text) turns."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    rows, leaf_counts, saved_tokens = [], {}, {}
    for node in sorted(conv_ids, key=len, reverse=True):
        child_nodes = [(*node, turn) for turn in children[node]]
        word_count = len(node[-1][1].encode().split()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = (
            sum(saved_tokens[child] for child in child_nodes)
            + (len(conv_ids[node]) - 1) * word_count
        )
        terminal_ids = ",".join(
            str(n) for n in conv_ids[node] if len(conversations[n]) == len(node)
        )
        node_key = (
            conv_ids[node][0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
        )
        metrics = (
            len(conv_ids[node]),
            len(child_nodes),
            leaf_counts[node],
            saved_tokens[node],
        )
        rows.append(
            (*node_key, *metrics, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sort_rows(rows)


def test_small_trie_matches_hand_computed_values(spark):
    hello = ("user", "hello there you")
    thanks = ("bot", "thank you")
    bye = ("bot", "bye")
    conversations = {
        1: [hello, thanks],
        2: [hello, thanks],
        3: [hello],
        4: [hello, bye],
    }
    rows = [
        (n, *fields)
        for n, turns in conversations.items()
        for fields in zip((None, 7), *zip(*turns))
    ]
    trie = prefixes.build_prefix_trie(create_conversations_df(spark, rows))
    nodes_df = trie.nodes.join(trie.turns, "turn_id", "left").join(
        trie.ends, "node", "left"
    )
    result_df = nodes_df.select(
        "text", "n_convs", "n_children", "n_leaves", "saved_tokens", "conv_ids"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [
            (None, 4, 1, 2, 11, None),
            ("hello there you", 4, 2, 2, 11, [3]),
            ("thank you", 2, 0, 1, 2, [1, 2]),
            ("bye", 1, 0, 1, 0, [4]),
        ]
    )


@pytest.mark.parametrize("slice_rows", [timelines.MIN_SLICE_ROWS, 20])
def test_skewed_groups_and_edge_case_turns_match_reference(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(prefixes, "CHUNK_BITS", 4)
    rng = random.Random(0)
    sample_turns = [
        ("user", "a b"),
        ("use", "ra b"),
        ("bot", "a b"),
        (None, None),
        ("", ""),
        ("x", " \t"),
    ]
    sample_turns += [("bot", "no\xa0break \x1c日本語\x0bend")]
    conversations = {
        n: rng.choices(sample_turns, k=rng.randrange(6)) for n in range(-60, 200)
    }
    conversations |= {n: sample_turns[:3] for n in range(-100, 300, 3)}
    long_conversation = rng.choices(sample_turns, k=600)
    long_turn = ("user", prose(1, 30_000))
    conversations |= {
        2**63 - 1: long_conversation,
        -(2**63): long_conversation[:450],
        500: [long_turn],
        501: [long_turn],
    }
    rows = [
        (n, 5 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    turns_df = create_conversations_df(spark, [*rows, (None, 0, "user", "of nobody")])
    conv_ids_df = spark.createDataFrame(
        [(n,) for n in [*conversations, None] * 2], "conv_id bigint"
    )
    actual = prefixes.build_trie_report(
        prefixes.build_prefix_trie(turns_df, conv_ids_df)
    ).collect()
    normalized = {
        n: [(r or "", text or "") for r, text in turns]
        for n, turns in conversations.items()
    }
    assert sort_rows(actual) == reference_report(normalized)


def test_tied_turns_sort_deterministically_and_duplicates_are_kept(spark):
    turns = [("a", "one"), ("a", "one"), ("b", "two"), ("b", "too")]
    rows = [(1, 0, *turn) for turn in turns] + [
        (2, None, *turn) for turn in reversed(turns)
    ]
    actual = prefixes.build_trie_report(
        prefixes.build_prefix_trie(create_conversations_df(spark, rows))
    ).collect()
    assert sort_rows(actual) == reference_report({1: turns, 2: turns})


def test_empty_input_has_no_root_node(spark):
    trie = prefixes.build_prefix_trie(create_conversations_df(spark, []))
    assert prefixes.build_trie_report(trie).collect() == []
