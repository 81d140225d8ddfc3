import random

import numpy as np
import pyarrow as pa
import pytest

from meetmill.llm.quality_classifier import (
    _embed,
    _term_frequency_blocks,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import generate_text, table
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def texts():
    """Generate texts where every third is low quality: all caps, repeated words, or a pipe-separated menu."""
    rng = random.Random(14)
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 6),
        lambda word: f"{word} |",
    ]
    clean_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(240)]
    return [
        text if n % 3 else " ".join(map(rng.choice(corruptions), text.split()))
        for n, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (0, 1),
        (151, None),
        (None, 0),
        (999, 0),
        (500, 1),
    ]
    docs = table(spark, [*enumerate(texts), (1, texts[1]), (500, None), (None, "x")])
    return train_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=140
    )


def test_held_out_scores_match_exact_knn(spark, texts, model):
    assert len(model.labels) <= 140
    for row in score_quality(
        table(spark, list(enumerate(texts))[150:]), model
    ).collect():
        cosines = (
            model.vectors.astype(float)
            @ _embed(
                next(_term_frequency_blocks(pa.array([row["text"]]))), model.projection
            )[0]
        )
        nearest = cosines >= np.sort(cosines)[-7]
        assert row["score"] == pytest.approx(
            np.average(model.labels[nearest], weights=cosines[nearest] ** 8)
        )
        assert row["predicted"] == int(row["doc_id"] % 3 > 0)


def test_projection_matches_exact_svd(spark, texts):
    labels = table(
        spark, [(n, int(n % 3 > 0)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_quality_model(table(spark, enumerate(texts)), labels)
    counts = np.vstack(list(_term_frequency_blocks(pa.array(texts)))).astype(float)
    idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    _, singular_values, singular_vectors = np.linalg.svd(tfidf, full_matrices=False)
    basis = model.projection / idf[:, None]
    assert basis.T @ basis == pytest.approx(np.eye(48), abs=1e-4)
    assert np.sum((tfidf @ basis) ** 2) == pytest.approx(
        np.sum(singular_values[:48] ** 2), rel=0.01
    )
    assert np.linalg.norm(singular_vectors[:3] @ basis, axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(15), 200_000)
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, " \n", "old"),
        (3, long_text, "old"),
        (3, long_text, "old"),
    ]
    result = score_quality(
        table(spark, rows, "doc_id long, text string, score string"), model
    )
    assert_rows_equal(
        result.drop("text"),
        [(None, 0.0, 0), (1, 0.0, 0), (2, 0.0, 0), (3, 1.0, 1), (3, 1.0, 1)],
    )


def test_tied_neighbours_all_vote(spark):
    docs = table(spark, [(n, "one and the same") for n in range(4)])
    model = train_quality_model(
        docs, table(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(docs, model, neighbours=1).select("score"), [(0.25,)] * 4
    )


def test_empty_tables(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert_rows_equal(
        score_quality(table(spark, [(1, "word"), (2, "")]), model),
        [(1, "word", 0.5, 1), (2, "", 0.0, 0)],
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_training_ignores_non_binary_labels(spark):
    docs = table(spark, enumerate(["aa bb", "cc dd", "aa bb ee", "cc dd ff"]))
    model = train_quality_model(
        docs, table(spark, [(0, 1), (1, 0), (2, 2), (3, -1)], LABELS_SCHEMA)
    )
    assert all(0 <= row["score"] <= 1 for row in score_quality(docs, model).collect())
