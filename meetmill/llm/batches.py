"""Array helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``slice_bytes``, each with the position of its first text. Null becomes empty.

    Working run by run keeps a task's memory in proportion to its longest text instead of its batch.
    """
    texts = texts.fill_null("")
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for first, end in zip(cuts, cuts[1:]):
        yield first, texts.slice(first, end - first)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of a number of consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` steps, for one pair after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """The words of some texts. Work on a word's spelling is done once, on ``vocabulary``."""

    vocabulary: pa.Array
    codes: (
        np.ndarray
    )  # for every word of every text, in order, its place in the vocabulary
    rows: np.ndarray  # and the text that it belongs to
    counts: np.ndarray  # the number of words in each text


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
    real = pc.binary_length(words).to_numpy() > 0
    if not real.all():
        words, rows = words.filter(real), rows[real]
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )
