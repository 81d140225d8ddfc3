"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range. A text's distinct lexicon terms
are sorted and hashed, once for the full lexicon and once for each of several random subsets. An edit changes only the
hashes of subsets that contain an edited term. Each random draw partitions the lexicon into subsets of a half, a
quarter, an eighth and so on, so that texts of any length have subsets small enough to be unaffected by an edit.

Hashing very few terms would match unrelated texts, so terms outside the IDF range form a secondary lexicon that pads a
text to a minimum term count (Kołcz and Chowdhury, 2008). Adding a word changes at most two of the padding terms.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    lit,
    log,
    size,
    split,
    when,
)

from meetmill.llm.batches import (
    hash_strings,
    list_array,
    counts_to_offsets,
    find_run_starts,
    splitmix64,
    split_words,
    iter_text_slices,
)
from meetmill.llm.frames import broadcast_model, steps

DRAWS, MIN_TERMS = 8, 12
MAX_LEXICON_TERMS = 2**24

_PUNCTUATION = "!\"'(),.:;?[]{}«»‘’“”¡¿…"
_SEPARATOR = "-"


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, followed by the sorted distinct (row, term index) pairs as two arrays.

    A term is a lowercased word with surrounding punctuation stripped.
    """
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    terms, term_ids = np.unique(hash_strings(normalized), return_inverse=True)
    pairs = np.sort(words.rows << 32 | term_ids[words.codes])
    pairs = pairs[find_run_starts(pairs)]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_terms = (
            _distinct_terms(texts) for _, texts in iter_text_slices(batch["text"])
        )
        terms, counts = np.unique(
            np.concatenate([terms[ids] for terms, _, ids in slice_terms]),
            return_counts=True,
        )
        yield pa.record_batch({"term": terms.view(np.int64), "documents": counts})


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> np.ndarray:
    """Return the sorted hashes of terms with ``min_idf <= ln(total rows / rows with the term) <= max_idf``.

    A lexicon term appears in at least a fraction ``exp(-max_idf)`` of the rows. Regardless of row count, the lexicon
    size is therefore at most ``exp(max_idf)`` times the average number of distinct terms per text: about 2.5 million
    for texts of 300 terms. The size is checked against ``MAX_LEXICON_TERMS`` before collecting to the driver.
    """
    idf = log(lit(docs.count()) / F.sum("documents"))
    doc_freqs = docs.select("text").mapInArrow(
        _document_frequencies, "term long, documents long"
    )
    with steps(docs.sparkSession) as persist:
        lexicon = persist(
            doc_freqs.groupBy("term")
            .agg(idf.alias("idf"))
            .filter(F.col("idf").between(min_idf, max_idf))
        )
        if lexicon.count() > MAX_LEXICON_TERMS:
            raise ValueError(
                f"The lexicon has over {MAX_LEXICON_TERMS} terms; lower max_idf"
            )
        return np.sort(
            lexicon.select("term").toArrow()["term"].to_numpy().view(np.uint64)
        )


def _hash_runs(
    terms: np.ndarray,
    run_starts: np.ndarray,
    hash_fn: Callable[[bytes, int], str],
    seed: int,
) -> list[str]:
    packed = terms.astype("<u8", copy=False).tobytes()
    offsets = (8 * np.append(run_starts, len(terms))).tolist()
    return [
        hash_fn(packed[start:end], seed) for start, end in zip(offsets, offsets[1:])
    ]


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, min_terms: int
) -> pa.Array:
    terms, rows, term_ids = _distinct_terms(texts)
    in_lexicon = (
        np.searchsorted(lexicon, terms, "right") > np.searchsorted(lexicon, terms)
    )[term_ids]
    secondary_offsets = counts_to_offsets(~in_lexicon)
    secondary_rank = (
        secondary_offsets[:-1]
        - secondary_offsets[np.searchsorted(rows, np.arange(len(texts)))][rows]
    )
    selected = in_lexicon | (
        secondary_rank
        < min_terms - np.bincount(rows[in_lexicon], minlength=len(texts))[rows]
    )
    rows = rows[selected]
    term_ids = term_ids[selected]

    hash_rows = [np.arange(len(texts))]
    hashes = _hash_runs(
        terms[term_ids], np.searchsorted(rows, hash_rows[0]), xxhash.xxh64_hexdigest, 0
    )
    for draw in range(1, DRAWS + 1):
        random_bits = splitmix64(terms + np.uint64(draw))
        subsets = np.bitwise_count(random_bits ^ (random_bits - np.uint64(1)))[term_ids]
        order = np.argsort(subsets, kind="stable")
        run_starts = find_run_starts(rows[order] << 8 | subsets[order])
        hash_rows.append(rows[order[run_starts]])
        hashes += _hash_runs(
            terms[term_ids[order]], run_starts, xxhash.xxh32_hexdigest, draw
        )
    hash_rows = np.concatenate(hash_rows)
    hashes_by_row = pa.array(hashes, pa.string()).take(
        np.argsort(hash_rows, kind="stable")
    )
    return pc.binary_join(
        list_array(hashes_by_row, counts_to_offsets(np.bincount(hash_rows))), _SEPARATOR
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: np.ndarray,
    columns: dict[str, str] | None = None,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``, or one per entry of ``columns`` (output name to text column).

    A fingerprint is a list of hex hashes joined by ``-``. The first is the standard I-Match hash, usable as a grouping
    key for duplicates; the rest cover the subsets that contain one of the text's terms. A text's lexicon terms are
    padded to ``min_terms`` with its other terms, lowest hash first. Null text is treated as empty. Duplicate rows are
    preserved, and existing columns with the output names are overwritten.
    """
    lexicon_bc = broadcast_model(docs.sparkSession, lexicon)

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(chunk, lexicon_bc.value, min_terms)
                for _, chunk in iter_text_slices(texts)
            ]
        )

    return docs.withColumns(
        {
            name: fingerprint(col)
            for name, col in (columns or {"fingerprint": "text"}).items()
        }
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity J of two texts' lexicon terms from their fingerprints; 1 if these are equal.

    With subsets that halve in size, the expected number of matching hashes per draw is ``log2(1 / (1 - J))``.
    """
    num_matches = size(
        array_intersect(split(left, _SEPARATOR), split(right, _SEPARATOR))
    )
    return when(left == right, 1.0).otherwise(1 - F.pow(0.5, num_matches / DRAWS))
