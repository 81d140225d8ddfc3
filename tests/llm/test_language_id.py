import math
import random
import re
from collections import Counter

import pytest

from meetmill.llm.language_id import (
    NgramSpace,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import generate_text, table
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "lang string, text string"


def get_char_ngrams(text: str) -> list[str]:
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        normalized[n : n + size]
        for size in (1, 2, 3, 4)
        for n in range(len(normalized) - size + 1)
    ]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    training_rows = [("en", "The cat, the hat"), ("en", "that"), ("fr", "le chat été")]
    training_rows += [("fr", "12"), (None, "chat"), ("x", None)]
    ngram_space = NgramSpace(bits=20)
    texts = ["hat", "CHAT!", "é", "a", "t 1 e"]
    counts = {
        "en": Counter(get_char_ngrams(training_rows[0][1]) + get_char_ngrams("that")),
        "fr": Counter(get_char_ngrams(training_rows[2][1])),
    }
    totals = {
        lang: ngram_counts.total() + 0.1 * ngram_space.buckets
        for lang, ngram_counts in counts.items()
    }
    model = train_language_model(
        table(spark, training_rows, LABELLED_SCHEMA), ngram_space
    )
    for row in identify_languages(
        table(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        joint_scores = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.1) / totals[lang]
                for ngram in get_char_ngrams(row["text"])
            )
            for lang, prior in [("en", 2), ("fr", 1)]
        }
        assert row["lang_pred"] == max(joint_scores, key=joint_scores.get)
        assert row["score"] == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_edge_case_rows_and_ties(spark):
    model = train_language_model(
        table(spark, [("b", "kalo"), ("a", "kalo")], LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        " 12 ?! 😀",
        "漢字",
        "kalo",
        "kalo",
        generate_text(random.Random(13), 200_000),
    ]
    docs = table(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id long, text string, score string",
    )
    result = identify_languages(docs, model)
    assert_rows_equal(
        result,
        [
            (None, text, *((0.0, "und") if n < 3 else (0.5, "a")))
            for n, text in enumerate(texts)
        ],
    )


def test_empty_tables(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(table(spark, [(1, "word")]), model),
        [(1, "word", "und", 0.0)],
    )
    assert identify_languages(table(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="do not fit"):
        train_language_model(
            table(spark, [(str(n), "a") for n in range(5)], LABELLED_SCHEMA),
            NgramSpace(bits=24),
        )
