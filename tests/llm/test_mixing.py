import random
from collections import Counter
from fractions import Fraction

import pytest

from meetmill.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    plan_mix_counts,
    plan_mix,
    allocate_sainte_lague,
    materialize_mix,
)
from tests.llm.corpora import assert_no_python, generate_text, table, words
from tests.support import assert_rows_equal, assert_dataframes_equal, sum_plan_metric

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(7)
    party_votes = []
    expected = []
    for group in range(40):
        total_seats, votes = rng.choice([0, 1, 3, 17, 400]), rng.choices(
            [1, 1, 3, 5, 40, 999], k=rng.randint(1, 12)
        )
        seats = [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda n: (Fraction(votes[n], 2 * seats[n] + 1), -n),
                )
            ] += 1
        party_votes += [
            (group, party, num_votes, total_seats)
            for party, num_votes in enumerate([*votes, 0])
        ]
        expected += [(group, party, num_seats) for party, num_seats in enumerate(seats)]
    party_votes = table(
        spark, party_votes, "area int, party int, votes long, house long"
    )
    assert_rows_equal(allocate_sainte_lague(party_votes, ["area"], "party"), expected)


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_sources_reach_target_word_counts(spark, monkeypatch):
    monkeypatch.setattr("meetmill.llm.mixing.shard_rows", lambda num_rows: 40)
    rng = random.Random(8)
    sources = rng.choices(
        ["B", "a", "b", "c", "d", "é", None], [1, 12, 4, 8, 5, 6, 2], k=500
    )
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 150)), source, 7)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *rows[:5],
        (None, generate_text(rng, 9000), "a", 7),
        (900, None, "a", 7),
        (901, " ", "wordless", 7),
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, quota int")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert_no_python(mix_plan)
    assert_rows_equal(
        mix_plan.select(*docs.columns, "size"),
        [(*row, len(words(row[1]))) for row in rows],
    )

    plan_rows = mix_plan.collect()
    source_sizes = Counter()
    allocated_words = Counter()
    output_words = Counter()
    for row in plan_rows:
        source_sizes[row["source"]] += row["size"]
        allocated_words[row["source"]] += row["taken"]
    targets = compute_redistributed_targets(source_sizes)
    for row in plan_rows:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert (
            abs(allocated_words[row["source"]] - row["target"])
            <= MixConfig().block_words
        )
    texts_by_id = {doc_id: text for doc_id, text, _, _ in rows}
    for row in materialize_mix(mix_plan).collect():
        assert texts_by_id[row["doc_id"]].startswith(row["text"])
        output_words[row["source"]] += len(words(row["text"]))
    assert output_words == allocated_words
    assert_dataframes_equal(
        plan_mix(docs.repartition(3), assign_cyclic_weights(docs, (3, 1, 2))), mix_plan
    )


def test_plan_mix_matches_plan_mix_counts_without_shuffling_text(spark, monkeypatch):
    monkeypatch.setattr("meetmill.llm.mixing.shard_rows", lambda num_rows: 150)
    rng = random.Random(26)
    rows = [
        (
            n or None,
            generate_text(rng, rng.choice([0, 5, 400])),
            rng.choice(["a", "b", None]),
        )
        for n in range(300)
    ]
    docs = table(spark, rows * 3, DOCS_SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    mix_counts = plan_mix_counts(docs, weights)
    mix_plan = plan_mix(docs, weights)
    assert_no_python(mix_counts)
    assert_dataframes_equal(mix_plan.select(*mix_counts.columns), mix_counts)
    assert 0 < sum_plan_metric(mix_plan, "shuffleRecordsWritten") < 3 * len(rows) / 10


def test_missing_weights_and_budget_exceeding_all_caps(spark):
    docs = table(
        spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")], DOCS_SCHEMA
    )
    weights = table(
        spark,
        [("x", 1), ("x", 1), ("z", None), ("absent", 5)],
        "source string, weight int",
    )
    assert_rows_equal(
        plan_mix(docs, weights).select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_mix_smaller_than_one_block_is_allocated_per_word(spark):
    docs = table(
        spark, [(1, "w " * 9, "x"), (2, "w " * 5, "y"), (3, "w " * 7, "z")], DOCS_SCHEMA
    )
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert_rows_equal(
        mix_plan.select("target", "taken"), [(15.75, 16), (5.25, 5), (10.5, 11)]
    )


def test_meets_small_target_with_skewed_weights(spark):
    docs = table(spark, [(1, "w " * 9000, "x"), (2, "w " * 1000, "y")], DOCS_SCHEMA)
    weights = table(spark, [("x", 999), ("y", 1)], "source string, weight int")
    assert_rows_equal(
        plan_mix(docs, weights).select("source", "taken"), [("x", 14_985), ("y", 15)]
    )


def test_empty_table(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert (
        materialize_mix(plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
