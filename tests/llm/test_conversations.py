"""Test the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postsieve.llm.conversations import build_trie, hash_turns, prefix_trie
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_turns_by_conversation(rows):
    """Map each conversation ID to its ordered list of (role, text) turns."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def expected_nodes(conversations):
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_words = defaultdict(int)
    for path in sorted(ids_by_path, key=len, reverse=True):
        ids, n_words = ids_by_path[path], (
            len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        )
        leaf_counts[path] += not child_counts[path]
        saved_words[path] += (len(ids) - 1) * n_words
        end_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        counts = (
            len(ids),
            child_counts[path],
            leaf_counts[path],
            saved_words[path],
            n_words,
        )
        yield ids[0], len(path), (
            ids_by_path[path[:-1]][0] if path else None
        ), *counts, sha256(end_ids.encode()).hexdigest()
        child_counts[path[:-1]] += 1
        leaf_counts[path[:-1]] += leaf_counts[path]
        saved_words[path[:-1]] += saved_words[path]


def generate_edge_case_conversations(seed=2):
    """Generate conversations that branch and end at arbitrary depths.

    Includes missing and tied turn numbers, nulls, duplicate rows and a few long conversations.
    """
    rng, rows = random.Random(seed), []
    texts = ["hi there", "hi there", "hi there", "how are\tyou", None, ""]
    for conv_id in rng.sample(range(-30, 130), 120):
        for turn in range(rng.choice([1, 2, 3, 6, 9])):
            turn_number = rng.choice([2 * turn] * 12 + [None, 0])
            row = (
                conv_id,
                turn_number,
                rng.choice(["user"] * 8 + ["", None]),
                rng.choice(texts),
            )
            rows += [row] * rng.choice([1] * 15 + [2])
    rows += [(1000 + n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (2000, 0, "a", "b:c"),
        (2001, 0, "a:b", "c"),
        (None, 0, "user", "lost"),
        (2**63 - 1, 0, "user", "one"),
    ]
    for conv_id, length, branch_depth in (
        (3000, 70, 70),
        (3001, 70, 41),
        (3002, 40, 70),
        (2999, 55, 50),
    ):
        rows += [
            (
                conv_id,
                n,
                "user",
                f"step {n}" if n < branch_depth else f"aside {conv_id}",
            )
            for n in range(length)
        ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("shard_turns", [8192, 20, 1])
def test_nodes_match_brute_force_for_any_shard_size(spark, request, shard_turns):
    if shard_turns == 20:
        request.getfixturevalue("as_if_large")
    rows = generate_edge_case_conversations()
    trie = prefix_trie(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), shard_turns
    )
    assert_same_rows(
        trie.with_end_digests(), expected_nodes(group_turns_by_conversation(rows))
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "joined"])
def test_trie_paths_reconstruct_conversations(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = generate_edge_case_conversations()
    conversations_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    trie = prefix_trie(conversations_df, shard_turns=50)
    node_rows = trie.with_texts(conversations_df).collect()
    nodes = {(node.conv_id, node.depth): node for node in node_rows}

    def reconstruct_turns(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert len(node_rows) == len(
        list(expected_nodes(group_turns_by_conversation(rows)))
    )
    assert {
        conv_id: reconstruct_turns(*node)
        for *node, ids in collect_rows(trie.ends)
        for conv_id in ids
    } == group_turns_by_conversation(rows)


def test_ids_of_heavily_duplicated_conversation_are_split_into_bounded_chunks(spark):
    turns_df = spark.range(3000).select(
        F.col("id").alias("conv_id"),
        F.lit(0).alias("turn"),
        F.lit("user").alias("role"),
    )
    trie = prefix_trie(
        turns_df.withColumn("text", F.lit("hello again")), shard_turns=200
    )
    id_chunks = sorted(ids for _, _, ids in collect_rows(trie.ends))
    assert max(map(len, id_chunks)) <= 100 and sum(id_chunks, []) == list(range(3000))
    assert_same_rows(
        trie.with_end_digests(),
        expected_nodes({n: [("user", "hello again")] for n in range(3000)}),
    )


def test_conversation_without_turns_ends_at_root(spark):
    turns_df = hash_turns(spark.createDataFrame([(5, 0, "user", "a b")], SCHEMA))
    combined_df = turns_df.unionByName(
        spark.createDataFrame([(3,), (5,)], "conv_id bigint"), allowMissingColumns=True
    )
    assert_same_rows(
        build_trie(combined_df).with_end_digests(),
        expected_nodes({3: [], 5: [("user", "a b")]}),
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        prefix_trie(spark.createDataFrame([], SCHEMA)).with_end_digests().count() == 0
    )
