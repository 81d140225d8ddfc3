"""Test the collaboration graph, connected components and PageRank against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meetmill.operators import collaboration
from meetmill.queries import insights, insights_sql
from tests.samples import make_call, make_df, make_participants
from tests.support import assert_rows_equal, assert_dataframes_equal, load_duckdb_tables


def make_participants_df(spark, rosters):
    calls_df = make_df(
        spark, "stored_calls", [make_call(n) for n in range(len(rosters))]
    )
    rows = [
        participant
        for n, names in enumerate(rosters)
        for participant in make_participants(n, *names)
    ]
    return collaboration.call_attendance(
        calls_df, make_df(spark, "call_participants", rows)
    )


def shared_calls(rosters):
    return Counter(
        pair
        for names in rosters
        for pair in itertools.combinations(sorted(set(names)), 2)
    )


def make_random_rosters():
    rng = random.Random(7)
    return [
        ["hub"] * (n % 3 == 0)
        + [f"p{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 3, 9]))]
        for n in range(70)
    ]


def assert_page_rank(actual_df, weights):
    names = sorted({name for pair in weights for name in pair})
    node_index = {name: n for n, name in enumerate(names)}
    adjacency = np.zeros((len(names), len(names)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = weight
    expected_ranks = np.linalg.solve(
        np.eye(len(names)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(names), 0.15 / len(names)),
    )
    rows = sorted(actual_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(names, (adjacency > 0).sum(axis=0), adjacency.sum(axis=0))
    )
    assert [row["influence"] for row in rows] == pytest.approx(expected_ranks, rel=0.01)


def test_tiling_does_not_change_edges(spark):
    attendance_df = make_participants_df(spark, make_random_rosters())
    tiled_df = collaboration.build_collaboration_edges(attendance_df, tile_side=2)
    assert_dataframes_equal(
        tiled_df, collaboration.build_collaboration_edges(attendance_df)
    )
    assert {row[:2]: row["shared_calls"] for row in tiled_df.collect()} == shared_calls(
        make_random_rosters()
    )


@pytest.mark.parametrize(("min_shared", "one_in"), [(1, 4), (2, 10), (3, 5)])
def test_frequent_edges_meet_count_and_ratio_thresholds(spark, min_shared, one_in):
    rosters = make_random_rosters()
    call_counts = Counter(name for names in rosters for name in set(names))
    expected = [
        pair
        for pair, n in shared_calls(rosters).items()
        if n >= min_shared and n * one_in >= max(map(call_counts.get, pair))
    ]
    assert expected
    assert_rows_equal(
        collaboration.frequent_edges(
            make_participants_df(spark, rosters), min_shared, one_in
        ),
        expected,
    )


def test_connected_components_label_long_chains_with_min_node_id(spark):
    nodes = random.Random(9).sample(range(600), 600)
    chains = [nodes[:500], sorted(nodes[500:])]
    edges = [sorted(pair) for chain in chains for pair in itertools.pairwise(chain)]
    components_df = collaboration.connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert_rows_equal(
        components_df,
        [
            (min(chain), node)
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_influence_on_stars_chains_and_disconnected_components(spark):
    star = [["hub", f"leaf{n}"] for n in range(40)]
    chain = [[f"c{n}", f"c{n + 1}"] for n in range(25)] + [["c0", "c1"]] * 200
    rosters = [*star, *chain, ["x", "y", "x"], ["alone"], ["hub", "c25", "leaf1"]]
    assert_page_rank(
        collaboration.influence(make_participants_df(spark, rosters)),
        shared_calls(rosters),
    )


def test_influence_on_generated_tables(spark, data_dir):
    edges = (
        load_duckdb_tables(data_dir)
        .execute(insights_sql.COLLABORATION_NETWORK)
        .fetchall()
    )
    assert_page_rank(
        insights.collaboration_influence(spark, data_dir),
        {row[:2]: row[2] for row in edges},
    )


def test_large_call_avoids_pairwise_expansion(spark):
    large_call_df = spark.range(200_000).select(
        lit(0).alias("call_id"), col("id").cast("string").alias("name")
    )
    participants_df = large_call_df.union(spark.sql("VALUES (1, '7'), (1, '8')"))
    attendance_df = collaboration.call_attendance(
        make_df(spark, "stored_calls", [make_call(0), make_call(1)]), participants_df
    )
    assert_rows_equal(
        collaboration.groups(attendance_df).filter("group_size > 1"),
        [("7", "7", 2), ("8", "7", 2)],
    )


def test_repeated_large_roster_avoids_pairwise_expansion(spark):
    participants_df = spark.range(40_000).selectExpr(
        "id % 2 AS call_id", "string(id DIV 2) AS name"
    )
    attendance_df = collaboration.call_attendance(
        make_df(spark, "stored_calls", [make_call(0), make_call(1)]), participants_df
    )
    assert_rows_equal(
        collaboration.groups(attendance_df).drop("name").distinct(), [("0", 20_000)]
    )
    assert_rows_equal(
        collaboration.influence(attendance_df).groupBy("contacts", "strength").count(),
        [(19_999, 39_998, 20_000)],
    )


def test_participants_with_identical_calls_are_counted_individually(spark):
    rosters = [
        [*names, *(f"{name} too" for name in names if name.endswith(("1", "2")))]
        for names in make_random_rosters()
    ]
    attendance_df = make_participants_df(spark, rosters)
    shared_counts = shared_calls(rosters)
    assert_page_rank(collaboration.influence(attendance_df), shared_counts)
    call_counts = Counter(name for names in rosters for name in set(names))
    group_by_name = {name: {name} for name in call_counts}
    for (src, dst), count in shared_counts.items():
        if count >= 2 and count * 10 >= max(call_counts[src], call_counts[dst]):
            merged_group = group_by_name[src] | group_by_name[dst]
            group_by_name |= dict.fromkeys(merged_group, merged_group)
    assert_rows_equal(
        collaboration.groups(attendance_df),
        [(name, min(group), len(group)) for name, group in group_by_name.items()],
    )


def test_influence_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(collaboration, "MAX_RANK_STEPS", 1)
    with pytest.raises(ArithmeticError):
        collaboration.influence(make_participants_df(spark, make_random_rosters()))
