"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each task and shuffles only those counts. The model is a languages-by-
buckets matrix of log-probabilities, independent of corpus size. It is broadcast, so prediction needs no shuffle.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from meetmill.llm.batches import counts_to_offsets, iter_text_slices
from meetmill.llm.frames import broadcast_model

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**26

_SLICE_BYTES = 2**17
_SPACE_CODE_POINT = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DOCUMENT_COUNT = -1


class NgramSpace(NamedTuple):
    """Feature space of n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits


class LanguageModel(NamedTuple):
    space: NgramSpace
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: (
        np.ndarray
    )  # one row per language; the extra last column is zero padding for "no n-gram"


def _build_letter_lookup() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _hash_ngrams(
    texts: pa.Array, space: NgramSpace, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a sparse matrix, returning the hash bucket for each n-gram length and position, and row offsets.

    Letters are lowercased and each run of non-letters becomes one space. A text without letters has at most one
    position.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        "".join(f" {text} " for text in lowercased).encode("utf-32-le"), np.uint32
    )
    raw_offsets = counts_to_offsets([len(text) + 2 for text in lowercased])
    letter_mask = is_letter.take(code_points)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[raw_offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    code_points = np.where(letter_mask, code_points, _SPACE_CODE_POINT).take(positions)
    offsets = np.searchsorted(positions, raw_offsets)

    buckets = np.empty((space.longest, len(code_points)), np.intp)
    hashes = np.zeros(len(code_points), np.uint32)
    padding_indices = np.zeros(0, np.intp)
    for step in range(space.longest):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + np.roll(code_points, -step)
        ) * _HASH_MULTIPLIER
        buckets[step] = hashes >> np.uint32(32 - space.bits)
        buckets[step, padding_indices] = space.buckets
        padding_indices = np.concatenate(
            [padding_indices, np.maximum(offsets[1:] - step - 1, offsets[:-1])]
        )
    return buckets, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], space: NgramSpace
) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_lookup()
    doc_counts = Counter()
    ngram_counts = defaultdict(lambda: np.zeros(space.buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_counts[language] += len(texts)
            for _, chunk in iter_text_slices(texts, _SLICE_BYTES):
                buckets, _ = _hash_ngrams(chunk, space, is_letter)
                ngram_counts[language] += np.bincount(
                    buckets.ravel(), minlength=space.buckets + 1
                )
    for language, bucket_counts in ngram_counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:-1])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets) + 1),
                "bucket": np.append(nonzero_buckets, _DOCUMENT_COUNT),
                "count": np.append(
                    bucket_counts[nonzero_buckets], doc_counts[language]
                ),
            }
        )


def train_language_model(
    training_df: DataFrame, space: NgramSpace = NgramSpace(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` label of every row. Duplicate rows count each time.

    Rows with a null language or no letters are skipped. Raises ``ValueError`` before counting n-grams if the model
    would exceed ``MAX_MODEL_CELLS`` cells, which is 512 languages in the default feature space.
    """
    labelled_df = training_df.select("lang", "text").filter(col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS // space.buckets
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"Over {max_languages} languages do not fit into a model of {space.buckets} buckets; use fewer bits"
        )
    totals = (
        labelled_df.filter(col("text").rlike(r"\p{L}"))
        .mapInArrow(
            lambda batches: _count_ngrams(batches, space),
            "lang string, bucket long, count long",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), space.buckets + 1))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    doc_counts = counts[:, _DOCUMENT_COUNT]
    smoothed = counts[:, :-1] + smoothing
    log_probabilities = np.pad(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), [(0, 0), (0, 1)]
    )
    return LanguageModel(
        space,
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities.astype(np.float32),
    )


def _predict(
    texts: pa.Array, model: LanguageModel, is_letter: np.ndarray
) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages and len(texts):
        buckets, offsets = _hash_ngrams(texts, model.space, is_letter)
        log_joint = model.log_priors[:, None] + [
            np.add.reduceat(
                log_probs.take(buckets).sum(axis=0), offsets[:-1], dtype=np.float64
            )
            for log_probs in model.log_probabilities
        ]
        has_letter = np.diff(offsets) > 1
        labels[has_letter] = np.array(model.languages, object)[
            log_joint.argmax(axis=0)
        ][has_letter]
        scores[has_letter] = (
            1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letter]
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

    Rows get ``und`` and 0 if the text is null or has no letters, or if the model is empty. Ties go to the language
    that sorts first. Duplicate rows are preserved, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_letter = _build_letter_lookup()
        for texts in batches:
            chunks = iter_text_slices(texts, _SLICE_BYTES)
            yield pa.concat_arrays(
                [
                    _predict(chunk, model_broadcast.value, is_letter)
                    for _, chunk in chunks
                ]
            )

    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
