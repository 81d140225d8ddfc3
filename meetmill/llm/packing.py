"""Pack chunks into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, which has at most one entry per possible length regardless
of corpus size. The plan gives the number of sequences for each pattern of lengths. Each chunk is then assigned a slot
by joining on its length and its rank among chunks of that length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)

from meetmill.llm.frames import shard_rows
from meetmill.session import materialize


class PackingPattern(NamedTuple):
    runs: tuple[
        tuple[int, int], ...
    ]  # (length, chunk count) pairs, ordered by position in the sequence
    sequences: int


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest pack if they fit and to a new pack otherwise.

    Packs with the same pattern are processed together. Each length splits at most one pattern and creates at most two,
    so there are at most three patterns per length.
    """
    pack_heap: list[tuple[int, int, PackingPattern]] = []
    insertion_order = count()

    def push_pattern(
        used_length: int, runs: tuple[tuple[int, int], ...], num_sequences: int
    ) -> None:
        if num_sequences:
            heapq.heappush(
                pack_heap,
                (
                    used_length,
                    next(insertion_order),
                    PackingPattern(runs, num_sequences),
                ),
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= max_length:
            used_length, _, (runs, num_sequences) = heapq.heappop(pack_heap)
            num_assigned = min(remaining, num_sequences)
            extended_runs = (
                (*runs[:-1], (length, runs[-1][1] + 1))
                if runs[-1][0] == length
                else (*runs, (length, 1))
            )
            push_pattern(used_length + length, extended_runs, num_assigned)
            push_pattern(used_length, runs, num_sequences - num_assigned)
            remaining -= num_assigned
        chunks_per_pack = max_length // length
        num_full_packs, remainder = divmod(remaining, chunks_per_pack)
        push_pattern(
            chunks_per_pack * length, ((length, chunks_per_pack),), num_full_packs
        )
        push_pattern(remainder * length, ((length, remainder),), 1 if remainder else 0)
    return [pattern for _, _, pattern in sorted(pack_heap, reverse=True)]


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per run of each pattern, mapping a range of chunk ranks to its first sequence and offset."""
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            offset += length * repeats
        first_sequence += num_sequences
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(column_names)
        }
    )


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], id_cols: Sequence[str]
) -> DataFrame:
    """Rank the chunks of each length from 0. To avoid skew, frequent lengths are salted and ranked in parallel."""
    rows_per_shard = shard_rows(sum(histogram.values()))
    shard_counts = chunks.sparkSession.createDataFrame(
        pa.table(
            {
                "length": pa.array(histogram, pa.int64()),
                "shards": pa.array(
                    [
                        -(-num_chunks // rows_per_shard)
                        for num_chunks in histogram.values()
                    ],
                    pa.int64(),
                ),
            }
        )
    )
    salted = (
        chunks.select(
            "length", xxhash64(*id_cols).alias("lot"), struct("*").alias("piece")
        )
        .join(broadcast(shard_counts), "length")
        .withColumn("shard", pmod("lot", "shards"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        salted.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("earlier"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "lot", *(col("piece")[name] for name in id_cols)
    )
    return salted.join(shard_offsets, ["length", "shard"]).select(
        "length",
        "piece",
        (col("earlier") + row_number().over(shard_window) - 1).alias("rank"),
    )


def pack_chunks(
    chunks: DataFrame,
    max_length: int = 2048,
    id_cols: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (doc_id, start, length) so that no sequence exceeds ``max_length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are ranked by a hash of
    ``id_cols``, so the result is deterministic as long as those columns uniquely identify a chunk. Every row gets its
    own slot, including duplicates and rows with a null id. Raises ``ValueError`` if a length is null or outside 1 to
    ``max_length``. Other columns are passed through, and existing columns with the two output names are overwritten.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, max_length))
    )
    return (
        _rank_within_length(chunks, histogram, id_cols)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def build_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with their concatenated token ``ids`` and their lengths.

    A sequence is padded to ``max_length`` unless its token count is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(token_ids, 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.length").alias("lengths"),
        when(bit_count("tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
