"""Train the HTML extraction block classifier on pages labelled with their main text.

Spark parses and labels every block, then aggregates block counts by feature vector. Features are binary flags or
bounded values quantized to steps of 0.05. A logistic regression is fitted to the aggregated counts on the driver.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from meetmill.llm.html_blocks import Page
from meetmill.llm.html_extraction import WEIGHTS
from meetmill.llm.html_features import ElementFeatures
from meetmill.llm.html_samples import generate_sample_pages

_QUANTIZATION_STEPS = 20
_NEWTON_STEPS, _HALVINGS = 50, 30


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for html, text in zip(batch["html"], batch["text"]):
            page = Page(html.as_py())
            content_lines = {
                " ".join(line.split()) for line in text.as_py().split("\n")
            }
            for block, features in zip(page.blocks, ElementFeatures(page).features()):
                pattern = tuple(
                    round(_QUANTIZATION_STEPS * features.get(name, 0))
                    for name in WEIGHTS
                )
                block_counts[pattern] += 1
                content_counts[pattern] += block.text in content_lines
    yield pa.record_batch(
        {
            "cell": pa.array(list(block_counts), pa.list_(pa.int32())),
            "blocks": pa.array(list(block_counts.values()), pa.int64()),
            "content": pa.array(
                [content_counts[pattern] for pattern in block_counts], pa.int64()
            ),
        }
    )


def _fit_logistic_regression(
    pattern_counts: list[tuple], prior: np.ndarray, pull: float
) -> np.ndarray:
    """Minimize log loss with an L2 penalty centred on ``prior``, using Newton's method with a line search."""
    features, totals, positives = map(np.array, zip(*sorted(pattern_counts)))
    features, weights = features / _QUANTIZATION_STEPS, prior

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + pull / 2 * np.sum((candidate - prior) ** 2)
        )

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (totals * probs - positives) + pull * (weights - prior)
        hessian = features.T * (
            totals * probs * (1 - probs)
        ) @ features + pull * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            [weights - step / 2**halvings for halvings in range(_HALVINGS)], key=loss
        )
    return weights


def train_block_weights(
    training_df: DataFrame,
    pull: float = 0.1,
    start: Mapping[str, float] = WEIGHTS,
    max_patterns: int = 200_000,
) -> dict[str, float]:
    """Train weights for ``extract_main_text`` on all rows of ``html`` and their expected ``text``.

    A block is labelled as content if it equals a line of ``text`` after whitespace normalization; an empty text labels
    every block as boilerplate. ``pull`` is the strength of the L2 regularization towards ``start``, so unseen features
    keep their initial weights and an empty input leaves all weights unchanged. Only the ``max_patterns`` most frequent
    feature vectors are used, which bounds the data collected to the driver.

    Rows with a null ``html`` or ``text`` are skipped, duplicate rows count each time, and other columns are ignored.
    """
    if pull <= 0:
        raise ValueError("pull must be positive")
    pattern_counts = (
        training_df.select("html", "text")
        .dropna()
        .mapInArrow(_count_blocks, "cell array<int>, blocks long, content long")
        .groupBy("cell")
        .agg(F.sum("blocks").alias("blocks"), F.sum("content"))
        .orderBy(desc("blocks"), "cell")
        .limit(max_patterns)
        .collect()
    )
    if not pattern_counts:
        return dict(start)
    return dict(
        zip(
            WEIGHTS,
            _fit_logistic_regression(
                pattern_counts, np.array([start[name] for name in WEIGHTS]), pull
            ).tolist(),
        )
    )


def fit_default_weights(spark: SparkSession, num_pages: int = 3000) -> dict[str, float]:
    """Fit the default extraction weights on the sample layouts, starting from zero weights."""
    training_df = spark.createDataFrame(
        pa.table(list(zip(*generate_sample_pages(num_pages))), ["html", "text"])
    )
    weights = train_block_weights(
        training_df, pull=0.3, start=dict.fromkeys(WEIGHTS, 0.0)
    )
    return {name: round(weight, 2) for name, weight in weights.items()}
