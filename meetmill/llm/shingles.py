"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and the corpus-level operations on them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meetmill.llm.batches import (
    hash_strings,
    list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
    split_words,
    iter_text_slices,
)

BITMAP_WORDS = 16

_SHARED_OWNER = 0
_BUCKET_SHINGLES, _TASK_BUCKETS = 2**20, 4
_COMBINE_BYTES = 2**22


class ShingleSets:
    """The distinct shingles of each ASCII-lowercased text. A text of fewer than ``width`` words is one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(pc.ascii_lower(texts))
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.rows] = hash_strings(
            words.vocabulary
        )[words.codes]
        factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        windows = sum(
            padded[shift : len(padded) - width + shift] * factor
            for shift, factor in enumerate(factors)
        )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = splitmix64(
            windows[concat_ranges(counts_to_offsets(words.counts + width)[:-1], counts)]
        ).view(np.int64)
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        rows = np.repeat(np.arange(len(texts)), counts)
        distinct_mask = (hashes != np.roll(hashes, 1)) | (np.diff(rows, prepend=-1) > 0)
        self.hashes = hashes[distinct_mask]
        self.rows = rows[distinct_mask]
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        offsets = counts_to_offsets(self.sizes).tolist()
        self.digests = [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    def owners(self) -> np.ndarray:
        """Return a 64-bit owner id for each set, which never equals ``_SHARED_OWNER``."""
        return np.frombuffer(b"".join(self.digests), "<i8")[::2] | 1

    def bitmaps(self, num_words: np.ndarray) -> pa.ListArray:
        """Build an XOR bitmap of ``num_words`` 64-bit words for each set.

        Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the size of their sets'
        symmetric difference. Each entry of ``num_words`` must be a power of two; XORing the two halves of a bitmap
        gives the bitmap of half the width.
        """
        offsets = counts_to_offsets(num_words)
        bitmaps = np.zeros(offsets[-1], np.int64)
        word_indices = (self.hashes >> 6) & (num_words - 1)[self.rows]
        np.bitwise_xor.at(
            bitmaps, offsets[self.rows] + word_indices, 1 << (self.hashes & 63)
        )
        return list_array(bitmaps, offsets)


def compute_set_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's doc_id with the ``n_shingles``, ``digest`` and 64-bit ``owner`` id of its shingle set."""

    @arrow_udf("n_shingles long, digest binary, owner long")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets_by_slice = (
            ShingleSets(text_slice, width) for _, text_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(
                    [sets.sizes, pa.array(sets.digests, pa.binary()), sets.owners()],
                    ["n_shingles", "digest", "owner"],
                )
                for sets in sets_by_slice
            ]
        )

    return docs.select("doc_id", compute_profiles("text").alias("profile")).select(
        "doc_id", "profile.*"
    )


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's set ``digest``, sorted ``shingles``, ``bitmap`` and ``wide_bitmap`` (1-2 bits per shingle)."""

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                sets = ShingleSets(texts, width)
                yield pa.record_batch(
                    {
                        "digest": pa.array(sets.digests, pa.binary()),
                        "shingles": list_array(
                            sets.hashes, counts_to_offsets(sets.sizes)
                        ),
                        "bitmap": sets.bitmaps(np.full(len(texts), BITMAP_WORDS)),
                        "wide_bitmap": sets.bitmaps(1 << np.frexp(sets.sizes // 64)[1]),
                    }
                )

    schema = "digest binary, shingles array<long>, bitmap array<long>, wide_bitmap array<long>"
    return docs.select("text").mapInArrow(build_batches, schema)


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or ``_SHARED_OWNER`` if it has several."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = find_run_starts(shingles)
    conflicts = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    )
    resolved_owners = owners[run_starts]
    resolved_owners[np.searchsorted(run_starts, conflicts, "right") - 1] = _SHARED_OWNER
    return shingles[run_starts], resolved_owners


def count_exclusive_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """For each ``owner``, compute ``private``: a lower bound on the number of its shingles found in no other set.

    Shingles are shuffled as packed arrays into hash buckets of about a million shingles each. Map-side deduplication
    means a frequent shingle is shuffled once per batch. Within a bucket, shingles are identified by a 32-bit hash; a
    collision can make an exclusive shingle look shared, but never the reverse. Each task processes a few buckets,
    regardless of the session's shuffle partition count.
    """
    num_buckets = total_shingles // _BUCKET_SHINGLES + 64

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], _COMBINE_BYTES):
                sets = ShingleSets(texts, width)
                keys = (
                    sets.hashes >> 32
                ) % num_buckets << 32 | sets.hashes & 0xFFFFFFFF
                keys, owners = _resolve_shingle_owners(keys, sets.owners()[sets.rows])
                bucket_starts = find_run_starts(keys >> 32)
                yield pa.record_batch(
                    {
                        "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
                        "shingles": list_array(
                            keys.astype(np.int32), np.append(bucket_starts, len(keys))
                        ),
                        "owners": list_array(
                            owners, np.append(bucket_starts, len(keys))
                        ),
                    }
                )

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_shingle_owners(
            *(
                pc.list_flatten(bucket[name]).to_numpy()
                for name in ("shingles", "owners")
            )
        )
        return pa.table(
            list(np.unique_counts(owners[owners != _SHARED_OWNER])),
            ["owner", "private"],
        )

    return (
        docs.select("text")
        .mapInArrow(
            bucket_shingles, "bucket int, shingles array<int>, owners array<long>"
        )
        .repartitionById(num_buckets // _TASK_BUCKETS + 1, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_exclusive_in_bucket, "owner long, private long")
        .groupBy("owner")
        .agg(F.sum("private").alias("private"))
    )


def overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sorted, non-empty arrays."""
    sizes = []
    for left, right in zip(ones, others):
        left = left.values.to_numpy()
        right = right.values.to_numpy()
        sizes.append(
            np.count_nonzero(
                left.take(np.searchsorted(left, right), mode="clip") == right
            )
        )
    return pa.array(sizes, pa.int64())
