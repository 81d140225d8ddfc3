"""Test the prefix trie against an in-memory reference implementation, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from meetmill.llm import prefix_trie
from meetmill.llm.prefix_trie import (
    build_trie,
    number_turns,
    with_terminal_digests,
    with_last_turns,
)
from tests.llm.corpora import table
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
    "ends_sha256",
]


def get_conversation_paths(rows) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def build_trie_brute_force(paths: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    nodes = []
    for node, ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        leaf_count = sum(not children[prefix] for prefix in subtree)
        saved_bytes = sum(
            (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        position = (ids[0], len(node), members[node[:-1]][0] if node else None)
        nodes.append(
            (
                *position,
                len(ids),
                len(children[node]),
                leaf_count,
                saved_bytes,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return nodes


def make_branching_rows() -> list[tuple]:
    rng, paths = random.Random(5), [[]]
    for _ in range(120):
        prefix = rng.choice(paths)[: rng.choice([0, 1, 3, 8, 9, 16, 40])]
        paths.append(
            prefix
            + [
                (rng.choice("ua"), rng.choice(["sim", "não", "😀"]))
                for _ in range(rng.randrange(12))
            ]
        )
    paths += [max(paths, key=len)] * 60
    ids = rng.sample(range(-50, 1500), len(paths))
    return [
        (conv_id, 3 * n - 7, *turn)
        for conv_id, path in zip(ids, paths)
        for n, turn in enumerate(path)
    ]


@pytest.mark.parametrize(("block_turns", "stretch_bits"), [(8, 12), (3, 1), (1, 2)])
def test_trie_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, block_turns, stretch_bits
):
    monkeypatch.setattr(prefix_trie, "_STRETCH_BITS", stretch_bits)
    rows = make_branching_rows()
    trie = build_trie(
        number_turns(table(spark, rows, TURNS_SCHEMA).repartition(5)),
        block_turns=block_turns,
    )
    assert_rows_equal(
        with_terminal_digests(trie).select(NODE_COLUMNS),
        build_trie_brute_force(get_conversation_paths(rows)),
    )


def test_edge_case_rows_round_trip_through_trie_nodes(spark):
    long_text = "longo " * 500_000
    rows = [
        (1, None, None, "a"),
        (1, 0, "user", None),
        (2, 5, "", "a"),
        (2, 2**62, "user", ""),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", long_text + "b"),
        (5, 0, "user", long_text + "a"),
    ]
    rows += [(6, 1, "user", long_text + "a")] * 2 + [
        (7, None, "b", "x"),
        (7, None, "a", "y"),
        (7, -(2**63), "a", "a"),
    ]
    conversations = table(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["depth", "size", "said", "place"], lit(9))
    )
    paths = {**get_conversation_paths(rows), 0: (), 8: ()}
    trie = build_trie(
        number_turns(conversations),
        table(spark, [(0,), (1,), (8,), (8,), (None,)], "conv_id long"),
    )
    assert_rows_equal(
        with_terminal_digests(trie).select(NODE_COLUMNS), build_trie_brute_force(paths)
    )

    nodes = {
        row["node_id"]: row
        for row in with_last_turns(trie.nodes, conversations).collect()
    }

    def rebuild_path(node):
        return (
            (*rebuild_path(nodes[node["parent_id"]]), (node["role"], node["text"]))
            if node["depth"]
            else ()
        )

    assert {
        conv_id: rebuild_path(nodes[node_id])
        for conv_id, node_id in trie.endings.collect()
    } == paths


@pytest.mark.parametrize("turnless", [[], [4, 10]])
def test_no_turns(spark, turnless):
    trie = build_trie(
        number_turns(table(spark, [], TURNS_SCHEMA)),
        table(spark, zip(turnless), "conv_id long"),
    )
    assert_rows_equal(
        with_terminal_digests(trie).select(NODE_COLUMNS),
        build_trie_brute_force(dict.fromkeys(turnless, ())),
    )
