"""Tests for search matching, ranking and stemming."""

import itertools
import math
import random

import pytest

from meetmill.functions.lexemes import DEFAULT_ANALYZER, PluralFolding
from meetmill.functions.stemming import Stemming
from meetmill.operators.search import Clause, match_calls, prepare_search, rank_calls
from meetmill.operators.search_index import build_postings, index_rows, vocabulary
from meetmill.sources.parquet import read_calls
from tests.samples import make_call, make_df
from tests.support import assert_rows_equal


def make_calls_with_transcripts(spark, *transcripts):
    return make_df(
        spark,
        "stored_calls",
        [make_call(n, text, title="") for n, text in enumerate(transcripts, start=1)],
    )


def get_ranked_results(calls, query, analyzer=DEFAULT_ANALYZER, limit=20):
    ranked = rank_calls(
        index_rows(calls, analyzer),
        calls,
        prepare_search(calls.sparkSession, query, analyzer),
        limit,
    )
    return [(row["id"], row["score"]) for row in ranked.collect()]


def test_postings_number_positions_across_fields_and_omit_stop_words(spark):
    calls = make_df(
        spark,
        "stored_calls",
        [
            make_call(
                1,
                "As REUNIÕES",
                title="Reunião do mês",
                host_name="Ana",
                summary_data={"purpose": "mês"},
            )
        ],
    )
    assert_rows_equal(
        build_postings(calls),
        [(1, "reunião", [1, 7], "AD"), (1, "mês", [3, 5], "AC"), (1, "ana", [4], "B")],
    )
    assert build_postings(calls, PluralFolding((), ())).count() == 6


def test_scores_match_known_values(spark):
    calls = make_df(
        spark,
        "stored_calls",
        [
            make_call(1, title="Piloto"),
            make_call(2, "piloto"),
            make_call(3, "piloto novo pilotos"),
        ],
    )
    assert get_ranked_results(calls, "PILOTOS") == [
        (1, 0.607927),
        (3, 0.075991),
        (2, 0.060793),
    ]
    assert get_ranked_results(calls, [Clause(["novo"]), Clause(["velho"])]) == [
        (3, 0.030396)
    ]
    assert get_ranked_results(
        make_calls_with_transcripts(
            spark, "bom dia", "dia " + "x " * 100 + "bom", "bom"
        ),
        "dia bom",
    ) == [(1, 0.099103), (2, 0.0)]


def test_proximity_score_matches_brute_force_over_all_pairs(spark):
    rng = random.Random(5)
    texts = [
        ["p", "q", "r", *rng.choices("pqrx", [1, 1, 1, filler_weight], k=400)]
        for filler_weight in (0, 30, 60, 100, 300)
    ]

    def compute_expected_score(words):
        hits = [(position, word) for position, word in enumerate(words) if word != "x"]
        gaps = [
            b - a
            for (a, word_a), (b, word_b) in itertools.combinations(hits, 2)
            if word_a != word_b and b - a <= 100
        ]
        return round(
            1
            - math.prod(
                1 - math.sqrt(0.01 / (1.005 + 0.05 * math.exp(gap / 1.5 - 2)))
                for gap in gaps
            ),
            6,
        )

    assert dict(
        get_ranked_results(
            make_calls_with_transcripts(spark, *map(" ".join, texts)), "p q r"
        )
    ) == {n: compute_expected_score(t) for n, t in enumerate(texts, 1)}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ([Clause(phrases=["o fim do mês"])], {1: 1, 2: 1}),
        (
            [Clause(["fim"], excluded=["deste mês"]), Clause(["deste"])],
            {1: 1, 2: 2, 3: 1},
        ),
        ([Clause(excluded=["fim"])], {4: 1, 5: 1}),
        ([Clause(["de a"]), Clause(["outro"])], {4: 2}),
        ("fim' OR 1=1 --", {}),
        ("", {}),
        ([], {}),
    ],
)
def test_clause_matching(spark, query, expected):
    calls = make_calls_with_transcripts(
        spark, "fim do mês", "fins deste mês", "mês do fim", "outro", None
    )
    prepared = prepare_search(spark, query)
    result = match_calls(index_rows(calls, only=prepared.lexemes), calls, prepared)
    assert {row["id"]: row["first_clause"] for row in result.collect()} == expected


def test_every_token_starts_with_its_lexeme_root(spark, data_dir):
    for analyzer in (DEFAULT_ANALYZER, Stemming()):
        vocab_rows = (
            vocabulary(read_calls(spark, data_dir), analyzer).dropna().collect()
        )
        assert vocab_rows and all(
            row["token"].startswith(analyzer.root(row["lexeme"])) for row in vocab_rows
        )


def test_stemming_matches_inflected_forms_and_drops_more_stop_words(spark):
    calls = make_calls_with_transcripts(
        spark, "Vamos negociar a contratação", "Eles negociaram", "negócio"
    )
    assert get_ranked_results(calls, "estamos negociando") == []
    assert [
        call_id
        for call_id, _ in get_ranked_results(calls, "estamos negociando", Stemming())
    ] == [1, 2]
