"""Compare the prefix trie with a brute-force reference built from all prefixes. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from callfloor.llm import prefix_trie
from callfloor.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix:
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)
    for prefix, conv_ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                sum(len(node) == len(prefix) + 1 for node in subtrees[prefix]),
                sum(len(subtrees[node]) == 1 for node in subtrees[prefix]),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                    for node in subtrees[prefix]
                    if node
                ),
                sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def generate_branching_turns(num_conversations):
    rng = random.Random(3)
    return [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "assistant"]),
            rng.choices(["chào", "😀", ""], [6, 2, 1])[0],
        )
        for conv_id in rng.sample(range(-500, 10**6), num_conversations)
        for turn in range(rng.randint(1, 7))
    ]


def test_trie_matches_hand_computed_example(spark):
    turns = [
        (7, 0, "user", "hi"),
        (7, 1, "bot", "é"),
        (3, 0, "user", "hi"),
        (9, 0, "user", "hi"),
        (9, 1, "bot", "é"),
    ]
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, [*turns, (5, 0, "bot", "hi")]),
        make_df(spark, "conv_id int", [(4,)]),
    )
    assert values(trie.nodes) == [
        (3, 0, None, 5, 2, 2, 6),
        (3, 1, 3, 3, 1, 1, 6),
        (5, 1, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    ]
    assert values(trie.endings) == [
        (3, 0, [4]),
        (3, 1, [3]),
        (5, 1, [5]),
        (7, 2, [7, 9]),
    ]


@pytest.mark.parametrize(
    "shard_size, sample_bytes", [(10**6, 10**6), (20, 10**6), (20, 20_000), (20, 0)]
)
def test_nodes_match_reference_regardless_of_shard_boundaries(
    spark, monkeypatch, shard_size, sample_bytes
):
    monkeypatch.setattr(prefix_trie, "_SAMPLE_BYTES", sample_bytes)
    turns = generate_branching_turns(600)
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, turns).repartition(3), shard_size=shard_size
    )
    assert values(trie.with_ending_digests()) == reference_trie_nodes(
        group_sorted_turns(turns)
    )


def test_duplicate_conversations_are_split_across_shards(spark):
    duplicate_turns = [
        (2 * 10**6 + i, turn, "user", "again") for i in range(1500) for turn in range(2)
    ]
    turns = [*duplicate_turns, *generate_branching_turns(500)]
    trie = build_prefix_trie(make_df(spark, TURNS_SCHEMA, turns), shard_size=100)
    assert values(trie.with_ending_digests()) == reference_trie_nodes(
        group_sorted_turns(turns)
    )
    assert max(map(len, values(trie.endings, "conv_ids"))) < 250


def test_handles_edge_case_rows(spark):
    turns = [
        (1, None, "user", "b"),
        (1, None, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "a"),
    ]
    turns += [
        (2, 5, "user", "a"),
        (2, 6, "user", "b"),
        (2, 7, "", ""),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
    ]
    turns += [
        (4, 0, "use", "ra"),
        (5, 0, "user", "x" * 10**6 + "a"),
        (6, 0, "user", "x" * 10**6 + "b"),
    ]
    turns += [
        (conv_id, turn, "user", "on")
        for conv_id in (7, 8)
        for turn in range(140 + conv_id)
    ]
    trie = build_prefix_trie(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, turns), "digest", "size", "steps", "depth"
        )
    )
    assert values(trie.with_ending_digests()) == reference_trie_nodes(
        group_sorted_turns(turns)
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, []))
        .with_ending_digests()
        .isEmpty()
    )
