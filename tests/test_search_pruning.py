"""Tests that index pruning returns the same results as exhaustive scoring. All call text is synthetic."""

import itertools
import math
import random
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark import Accumulator
from pyspark.sql.functions import lit, raise_error, udf

from meetmill.functions import scores
from meetmill.operators import keys, search
from meetmill.operators.search import Clause, match_calls, prepare_search, rank_calls
from meetmill.operators.search_index import (
    BUCKET,
    in_search_order,
    index_calls,
    index_rows,
    vocabulary,
)
from meetmill.session import materialize, scratch_tables, session_settings
from meetmill.sources.datasets import save_table
from tests.samples import make_call, make_df
from tests.support import assert_rows_equal, sum_plan_metric


def _generate_calls():
    """Yield ``(id, (date, title, transcript))``. All calls contain ``comum``, most ``p`` or ``q``, and few ``raro``."""
    rng = random.Random(9)
    for call_id in range(1500):
        words = [
            "comum",
            *rng.choices("pqx", [1, 1, 8], k=rng.randrange(20)),
            *["raro"] * (call_id % 50 == 0),
        ]
        rng.shuffle(words)
        yield call_id, (
            date(2024, 1, rng.randint(1, 3)),
            rng.choices("pqx", [1, 1, 30], k=2),
            words,
        )


CALLS = dict(_generate_calls())


def get_expected_hits(call_id, words):
    _, title, transcript = CALLS[call_id]
    weighted_tokens = enumerate(
        [*((word, 1.0) for word in title), *((word, 0.1) for word in transcript)]
    )
    return [
        (position, word, weight)
        for position, (word, weight) in weighted_tokens
        if word in words
    ]


def frequency(call_id, words):
    hit_scores = (
        weight / j**2
        for word in words
        for j, (*_, weight) in enumerate(get_expected_hits(call_id, [word]), start=1)
    )
    return sum(hit_scores) / scores.SERIES_LIMIT / len(words)


def proximity(call_id, words):
    pairs = itertools.combinations(get_expected_hits(call_id, words), 2)
    pair_scores = (
        v * w / (1.005 + 0.05 * math.exp((b - a) / 1.5 - 2))
        for (a, x, v), (b, y, w) in pairs
        if x != y
    )
    return 1 - math.prod(1 - math.sqrt(value) for value in pair_scores)


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rows = [
        make_call(n, " ".join(words), title=" ".join(title), call_date=day)
        for n, (day, title, words) in CALLS.items()
    ]
    calls = materialize(make_df(spark, "stored_calls", rows), "calls")
    folder = tmp_path_factory.mktemp("index") / "rows"
    return save_table(in_search_order(index_rows(calls)), str(folder), BUCKET), calls


@pytest.mark.parametrize("few", [100, 0], ids=["filter", "broadcast"])
def test_and_query_shuffles_only_calls_matching_the_rare_term(
    spark, indexed, monkeypatch, few
):
    monkeypatch.setattr(keys, "FEW_KEYS", few)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = match_calls(*indexed, prepare_search(spark, "comum raro"))
        assert 0 < sum_plan_metric(result, "shuffleRecordsWritten") <= 4 * 30
    assert_rows_equal(result.select("id"), zip(range(0, 1500, 50)))


@pytest.mark.parametrize(
    ("query", "limit", "score", "words", "matches"),
    [
        ("comum", 20, frequency, ["comum"], lambda tokens: True),
        ("p", 150, frequency, ["p"], lambda tokens: "p" in tokens),
        (
            [Clause(["p"]), Clause(["raro"])],
            20,
            frequency,
            ["p", "raro"],
            lambda tokens: tokens & {"p", "raro"},
        ),
        ("p q", 20, proximity, ["p", "q"], lambda tokens: tokens >= {"p", "q"}),
        (
            "p q comum",
            3,
            proximity,
            ["p", "q", "comum"],
            lambda tokens: tokens >= {"p", "q"},
        ),
        (
            "comum raro",
            40,
            proximity,
            ["comum", "raro"],
            lambda tokens: "raro" in tokens,
        ),
        (
            [Clause(["p comum"], excluded=["x"])],
            5,
            proximity,
            ["p", "comum"],
            lambda tokens: tokens & {"p", "x"} == {"p"},
        ),
        (
            [Clause(["p comum"], excluded=["q"])],
            9,
            proximity,
            ["p", "comum"],
            lambda tokens: tokens & {"p", "q"} == {"p"},
        ),
    ],
)
def test_ranking_matches_exhaustive_scoring_and_looks_up_only_top_k(
    spark, indexed, query, limit, score, words, matches
):
    index, calls = indexed
    scored = [
        (n, day, round(score(n, words), 6))
        for n, (day, title, transcript) in CALLS.items()
        if matches({*title, *transcript})
    ]
    expected = sorted(scored, key=lambda row: (-row[2], -row[1].toordinal(), row[0]))[
        :limit
    ]

    def find_calls(ids):
        assert ids.pick(calls, "id").count() == len(expected)
        return ids.pick(calls, "id")

    unreadable_calls = calls.filter(raise_error(lit("all calls were read")).isNull())
    result = rank_calls(
        index, unreadable_calls, prepare_search(spark, query), limit, find_calls
    )
    assert_rows_equal(
        result.drop("title"),
        [(rank, *row) for rank, row in enumerate(expected, start=1)],
    )


def test_stored_upper_bounds_are_valid_and_prune_most_matches(spark, indexed):
    postings = indexed[0].filter("lexeme IN ('p', 'q')")
    bounds = (
        postings.groupBy("call_id")
        .agg(scores.proximity_upper_bound().alias("bound"))
        .filter("bound > 0")
        .collect()
    )
    assert all(proximity(call_id, "pq") <= bound + 1e-12 for call_id, bound in bounds)
    with scratch_tables(spark) as materialize_scratch:
        candidates = search._candidate_keys(
            postings, indexed[1], prepare_search(spark, "p q"), 10, materialize_scratch
        )
        assert candidates.pick(indexed[1], "id").count() < len(bounds) / 5


def test_only_phrase_matching_reads_positions(spark, indexed, capsys):
    for clause, needs_positions in [
        (Clause(["p comum"], excluded=["q"]), False),
        (Clause(phrases=["p q"]), True),
    ]:
        match_calls(*indexed, prepare_search(spark, [clause])).explain("formatted")
        assert ("positions" in capsys.readouterr().out) == needs_positions


@dataclass(frozen=True)
class CountingAnalyzer:
    analyzed: Accumulator

    def lexeme(self, token):
        counter = self.analyzed
        return udf(
            lambda word: counter.add(1) or {"x": None, "q": "p"}.get(word, word)
        )(token)


def test_each_distinct_token_is_analyzed_once(spark, indexed):
    analyzer = CountingAnalyzer(spark.sparkContext.accumulator(0))
    with scratch_tables(spark) as materialize_scratch:
        merged = (
            index_calls(indexed[1], analyzer, materialize_scratch)
            .filter("lexeme = 'p'")
            .select("call_id", "positions")
        )
        expected = (
            (n, [position + 1 for position, *_ in get_expected_hits(n, "pq")])
            for n in CALLS
        )
        assert_rows_equal(merged, [row for row in expected if row[1]])
    assert analyzer.analyzed.value == len({"comum", "raro", "p", "q", "x"})
