"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

Each text is a bag of hashed terms weighted by TF-IDF. A truncated SVD of the labelled texts defines the latent space.
Their vectors are broadcast, exact cosine similarities to all of them are computed for each block of documents, and the
score is a similarity-weighted vote of the nearest neighbours. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from meetmill.llm.batches import (
    TokenizedTexts,
    hash_strings,
    splitmix64,
    split_words,
    iter_text_slices,
)
from meetmill.llm.frames import broadcast_model

# Term matrix columns per feature group: words, word shapes, symbol counts,
# and repeat distances of words and bigrams.
_WORD_TERMS = 1536
_SHAPE_TERMS = 493
_SYMBOL_TERMS = 3
_DISTANCE_TERMS = 8
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _SYMBOL_TERMS + 2 * _DISTANCE_TERMS

_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_SPARSE_ENTRY = np.dtype([("term", "<u2"), ("frequency", "<f4")])
_BLOCK_ROWS = 256
# Coordinates are quantized to multiples of 1/2048. This makes dot products exact in float32,
# so a text's score does not depend on which block it is in.
_QUANTIZATION_STEPS = 2048


class QualityModel(NamedTuple):
    projection: np.ndarray  # shape (terms, dimensions), with IDF weights applied
    vectors: np.ndarray  # one unit-length row per labelled example
    labels: np.ndarray


def _repeat_distance_buckets(keys: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Bucket each key by log distance to its previous occurrence in the same text; 0 marks a first occurrence."""
    index_bits = np.uint64(len(keys).bit_length())
    packed_keys = np.sort(
        splitmix64(keys + row_indices.astype(np.uint64)) << index_bits
        | np.arange(len(keys), dtype=np.uint64)
    )
    positions = (packed_keys & ((np.uint64(1) << index_bits) - np.uint64(1))).astype(
        np.int64
    )
    repeats = np.flatnonzero(
        packed_keys[1:] >> index_bits == packed_keys[:-1] >> index_bits
    )
    buckets = np.zeros(len(keys), np.int64)
    buckets[positions[repeats + 1]] = np.minimum(
        1 + np.log2(positions[repeats + 1] - positions[repeats]), _DISTANCE_TERMS - 1
    )
    return buckets


def _term_counts(words: TokenizedTexts) -> np.ndarray:
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    symbol_counts = pc.count_substring_regex(shapes.dictionary, "[^aA0]").to_numpy()[
        shapes.indices.to_numpy()
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    has_previous_word = np.diff(words.rows, prepend=-1) == 0
    bigram_hashes = (
        splitmix64(word_hashes) + np.roll(word_hashes, 1) * has_previous_word
    )

    def count_per_text(terms: np.ndarray, num_terms: int) -> np.ndarray:
        flat_indices = words.rows * num_terms + terms.astype(np.int64)
        return np.bincount(
            flat_indices, minlength=len(words.counts) * num_terms
        ).reshape(-1, num_terms)

    return np.hstack(
        [
            count_per_text(word_hashes % _WORD_TERMS, _WORD_TERMS),
            count_per_text((shape_hashes % _SHAPE_TERMS)[words.codes], _SHAPE_TERMS),
            count_per_text(
                np.minimum(symbol_counts, _SYMBOL_TERMS - 1)[words.codes], _SYMBOL_TERMS
            ),
            count_per_text(
                _repeat_distance_buckets(word_hashes, words.rows), _DISTANCE_TERMS
            ),
            count_per_text(
                _repeat_distance_buckets(bigram_hashes, words.rows), _DISTANCE_TERMS
            ),
        ]
    )


def _term_frequency_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield square-root-scaled term frequencies in blocks of at most ``_BLOCK_ROWS`` texts."""
    for _, text_slice in iter_text_slices(texts):
        for start in range(0, len(text_slice), _BLOCK_ROWS):
            yield np.sqrt(
                _term_counts(split_words(text_slice.slice(start, _BLOCK_ROWS)))
            ).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _embed(frequencies: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalize(frequencies @ projection) * _QUANTIZATION_STEPS)
        / _QUANTIZATION_STEPS
    ).astype(np.float32)


def _encode_sparse(frequencies: np.ndarray) -> bytes:
    terms = np.flatnonzero(frequencies)
    return np.rec.fromarrays([terms, frequencies[terms]], dtype=_SPARSE_ENTRY).tobytes()


def _iter_dense_blocks(examples: list[np.ndarray]) -> Iterator[np.ndarray]:
    for start in range(0, len(examples), _BLOCK_ROWS):
        sparse_rows = examples[start : start + _BLOCK_ROWS]
        block = np.zeros((len(sparse_rows), NUM_TERMS), np.float32)
        for row, entries in zip(block, sparse_rows):
            row[entries["term"]] = entries["frequency"]
        yield block


def _fit_projection(
    examples: list[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    """Compute the top right singular vectors of the examples' TF-IDF matrix, scaled by each term's IDF.

    Randomised subspace iteration (Halko, Martinsson and Tropp, 2011) needs only one dense block of rows at a time.
    """
    doc_frequencies = sum(
        np.count_nonzero(block, axis=0) for block in _iter_dense_blocks(examples)
    )
    idf = (1 + np.log((1 + len(examples)) / (1 + doc_frequencies))).astype(np.float32)
    sketch = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(5):
        basis = np.linalg.qr(sketch).Q
        sketch = sum(
            tfidf.T @ (tfidf @ basis)
            for tfidf in (
                _l2_normalize(block * idf) for block in _iter_dense_blocks(examples)
            )
        )
    top_eigenvectors = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, -dimensions:]
    return (idf[:, None] * (basis @ top_eigenvectors)).astype(np.float64)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``docs`` (doc_id, text) that have a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    At most ``max_examples`` documents are sampled by a seeded hash of the id, which bounds both the data collected to
    the driver and the broadcast size. Null ids, other label values and texts with no words are ignored. Duplicate ids
    are resolved by taking the minimum label and the text that sorts last.
    """
    sampled_labels = (
        labels.filter(col("quality").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("float").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("binary")
    def encode_term_frequencies(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _encode_sparse(row)
                for block in _term_frequency_blocks(texts)
                for row in block
            ],
            pa.binary(),
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", encode_term_frequencies("text").alias("frequencies"))
    )
    nonempty_examples = [
        example for example in sorted(examples.collect()) if example["frequencies"]
    ]
    if not nonempty_examples:
        return QualityModel(
            np.zeros((NUM_TERMS, 0)), np.zeros((0, 0), np.float32), np.zeros(0)
        )
    sparse_rows = [
        np.frombuffer(example["frequencies"], _SPARSE_ENTRY)
        for example in nonempty_examples
    ]
    projection = _fit_projection(sparse_rows, dimensions, seed)
    vectors = np.vstack(
        [_embed(block, projection) for block in _iter_dense_blocks(sparse_rows)]
    )
    return QualityModel(
        projection,
        vectors,
        np.array([example["label"] for example in nonempty_examples]),
    )


def _compute_knn_scores(
    frequencies: np.ndarray,
    model: QualityModel,
    neighbours: int,
    weight_exponent: float,
) -> np.ndarray:
    scores = np.full(len(frequencies), 0.5)
    if len(model.labels):
        similarities = _embed(frequencies, model.projection) @ model.vectors.T
        kth = max(len(model.labels) - neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth],
            np.float32(1 / _QUANTIZATION_STEPS**2),
        )
        row_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(model.labels)
        )
        weights = (
            similarities[row_indices, neighbour_indices].astype(np.float64)
            ** weight_exponent
        )
        weight_sums = np.bincount(row_indices, weights, len(scores))
        np.divide(
            np.bincount(
                row_indices, weights * model.labels[neighbour_indices], len(scores)
            ),
            weight_sums,
            out=scores,
            where=weight_sums > 0,
        )
    return scores * frequencies.any(axis=1)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 7,
    weight_exponent: float = 8,
) -> DataFrame:
    """Add ``score``, the weighted mean of the nearest neighbours' labels, and ``predicted``: 1 if score >= 0.5, else 0.

    The score depends only on the full ``text``. Neighbours are weighted by cosine similarity raised to
    ``weight_exponent``, so a few close examples of a rare kind outweigh distant ones. All examples tied with the k-th
    neighbour are included. Null texts and texts with no words score 0. Other texts score 0.5 if no example has positive
    similarity or the model has no examples. Duplicate rows are preserved, and existing columns with the two output
    names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        block_scores = [
            _compute_knn_scores(
                block, model_broadcast.value, neighbours, weight_exponent
            )
            for block in _term_frequency_blocks(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *block_scores]))

    score = score_texts("text")
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
