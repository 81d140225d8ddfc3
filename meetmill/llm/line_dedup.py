"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character shingles, candidate
pairs that share an LSH band are verified by exact Jaccard similarity, and union-find merges the verified pairs into
connected components. Only the first line of each component, in corpus order, is kept.

Templated lines can produce a large LSH bucket without matching each other. Such a bucket is split by prefix filtering
on its lines' rarest shingles, which avoids an all-pairs comparison without losing any matches.
"""

import math
import random
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    getbit,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from meetmill.functions.lists import bind
from meetmill.llm.frames import split_lines, steps, trim_whitespace, unique_column_name
from meetmill.llm.linking import (
    PairComparator,
    bitmap_filter,
    find_connected_components,
    meets_jaccard_threshold,
)
from meetmill.llm.prefix_filter import build_prefix_blocks
from meetmill.llm.union_find import find
from meetmill.operators.common import evaluate_once, union_all
from meetmill.session import PersistFn, materialize

# UTF-32 is fixed-width, so a shingle can be read by offset; UTF-8 would require a scan from the start of the line.
_CHARSET, _CHARACTER_BYTES = "UTF-32", 4
# Signature computation batches 32 shingles per row to amortize per-row overhead.
_HASH_COLUMNS = [f"hash_{step}" for step in range(32)]
_PIECE_SHINGLES = 64 * len(_HASH_COLUMNS)
# A bitmap costs about as much as one exact comparison, so only build them for buckets of at least _CROWD lines.
_CROWD, _BITMAP_WORDS = 6, 32


class LineMatchConfig(NamedTuple):
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Two lines match when their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``percent``. LSH finds a pair at the threshold with probability ``recall``; recall is higher for more similar pairs.
    """

    percent: int = 80
    shingle_chars: int = 8
    band_rows: int = 4
    recall: float = 0.99

    @property
    def shingle_bytes(self) -> int:
        return self.shingle_chars * _CHARACTER_BYTES

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(1 - self.recall, band_miss_prob))
            if band_miss_prob
            else 1
        )


def _last_shingle_offset(encoded: Column, match: LineMatchConfig) -> Column:
    """Return the 1-based byte offset of the last shingle. A line shorter than a shingle counts as one shingle."""
    return greatest(length(encoded) - match.shingle_bytes, lit(0)) + 1


def _shingles(line: Column, match: LineMatchConfig) -> Column:
    """Return the shingles of a line as 64-bit hashes."""

    def hash_shingles(encoded: Column) -> Column:
        offsets = sequence(
            lit(1), _last_shingle_offset(encoded, match), lit(_CHARACTER_BYTES)
        )
        return transform(
            offsets,
            lambda offset: xxhash64(substring(encoded, offset, match.shingle_bytes)),
        )

    return bind(encode(line, _CHARSET), hash_shingles)


def _shingle_sets(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    return lines.select(
        "node", array_distinct(_shingles(col("line"), match)).alias("elements")
    )


def _build_sketches(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Build a sketch for each (node, line): its shingle set size and a bitmap in which each shingle toggles one bit."""
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bits, 0))" for word in range(_BITMAP_WORDS)
    )
    return (
        _shingle_sets(lines, match)
        .select("node", explode_outer("elements").alias("shingle"))
        .groupBy("node", expr(f"shingle >> 6 & {_BITMAP_WORDS - 1} AS word"))
        .agg(
            expr("bit_xor(1L << int(shingle & 63)) AS bits"),
            count("*").alias("shingles"),
        )
        .groupBy("node")
        .agg(
            expr(
                f"struct(sum(shingles) AS size, array({words_sql}) AS bitmap) AS sketch"
            )
        )
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Counting duplicate shingles can only overestimate the union size, so pairs that still pass skip the exact union.
    """
    is_definite_match = meets_jaccard_threshold(
        col("overlap"), expr("bigint(size(s[0])) + size(s[1])"), match.percent
    )
    return (
        pairs.join(lines.selectExpr("node AS low", "line AS one"), "low")
        .join(lines.selectExpr("node AS high", "line AS other"), "high")
        .select(
            "low",
            "high",
            evaluate_once(
                array(*(_shingles(col(side), match) for side in ("one", "other")))
            ).alias("s"),
        )
        .withColumn(
            "overlap", evaluate_once(expr("bigint(size(array_intersect(s[0], s[1])))"))
        )
        .filter(
            is_definite_match
            | expr(f"100 * overlap >= {match.percent}L * size(array_union(s[0], s[1]))")
        )
        .select("low", "high")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by 128-bit digest, returning each line's first occurrence and occurrence count."""
    return (
        docs.select(_document_key().alias("document"), "text")
        .select(
            "document", posexplode(split_lines(col("text"))).alias("position", "line")
        )
        .withColumn("line", trim_whitespace(col("line")))
        .filter("line != ''")
        .groupBy(
            xxhash64("line").alias("digest_a"),
            xxhash64(lit(1), "line").alias("digest_b"),
        )
        .agg(
            F.min(struct("document", "position", "line")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            "digest_a",
            "digest_b",
            "first.document.*",
            "first.position",
            "copies",
            "first.line",
        )
    )


def _band_keys(match: LineMatchConfig) -> Iterator[str]:
    """Yield one SQL aggregate over ``_HASH_COLUMNS`` per LSH band, hashing the band's MinHash values into a key.

    Each permutation XORs one half of a shingle's hash with a fixed random mask, favouring hashes nearest to that mask.
    Each group of three bands interleaves its masks within its own hash range. The rows of a band then select different
    shingles, and no single shingle of a short line is selected by all bands, which would let one edit change every key.
    """
    rng = random.Random(0)
    slots_per_group = 3 * match.band_rows
    slot_width = 2**32 // (slots_per_group * math.ceil(match.bands / 3))
    for band in range(match.bands):
        hash_halves = [
            f"int(shiftright(shiftleft({name}, {band % 2 * 32}), 32))"
            for name in _HASH_COLUMNS
        ]
        slots = range(
            band // 3 * slots_per_group + band % 3, (band // 3 + 1) * slots_per_group, 3
        )
        masks = [
            slot * slot_width + rng.randrange(slot_width) - 2**31 for slot in slots
        ]
        minhash_exprs = (
            f"min(least({', '.join(f'{half} ^ ({mask})' for half in hash_halves)}))"
            for mask in masks
        )
        yield f"xxhash64({', '.join(minhash_exprs)})"


def _chunk_starts(encoded: Column, shingles: int, match: LineMatchConfig) -> Column:
    """Return the start offsets of chunks holding the given number of shingles. The last chunk may hold fewer."""
    return sequence(
        lit(1), _last_shingle_offset(encoded, match), lit(shingles * _CHARACTER_BYTES)
    )


def _extract_chunk(
    encoded: Column, start: Column, shingles: int, match: LineMatchConfig
) -> Column:
    return substring(
        encoded, start, (shingles - 1) * _CHARACTER_BYTES + match.shingle_bytes
    )


def _pieces(line: Column, match: LineMatchConfig) -> Column:
    """Encode a line and split it into overlapping chunks of up to ``_PIECE_SHINGLES`` shingles.

    Outside whole-stage codegen, every read of a binary column copies it, so hashing shingles directly from the full
    line would be quadratic in its length.
    """

    def split_into_chunks(encoded: Column) -> Column:
        starts = _chunk_starts(encoded, _PIECE_SHINGLES, match)
        return transform(
            starts, lambda start: _extract_chunk(encoded, start, _PIECE_SHINGLES, match)
        )

    encoded_line = encode(line, _CHARSET)
    return when(octet_length(line) <= _PIECE_SHINGLES, array(encoded_line)).otherwise(
        bind(encoded_line, split_into_chunks)
    )


def _with_band_keys(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Replace each line with its LSH band keys. Rows are already partitioned by digest, so this adds no shuffle."""
    group_cols = [name for name in lines.columns if name != "line"]
    hash_exprs = (
        f"xxhash64(substring(run, least({1 + step * _CHARACTER_BYTES}, last), {match.shingle_bytes})) AS {name}"
        for step, name in enumerate(_HASH_COLUMNS)
    )
    shingle_hashes = (
        lines.select(*group_cols, explode(_pieces(col("line"), match)).alias("piece"))
        .withColumn(
            "start", explode(_chunk_starts(col("piece"), len(_HASH_COLUMNS), match))
        )
        .withColumn(
            "run", _extract_chunk(col("piece"), col("start"), len(_HASH_COLUMNS), match)
        )
        .withColumn("last", _last_shingle_offset(col("run"), match))
        .selectExpr(*group_cols, *hash_exprs)
    )
    return (
        shingle_hashes.groupBy(*group_cols)
        .agg(expr(f"array({', '.join(_band_keys(match))})").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
        .selectExpr(
            "node",
            "struct(doc_id, text_hash) AS document",
            "position",
            "copies",
            "bands",
        )
    )


def _bucket_members(lines: DataFrame, persist: PersistFn) -> DataFrame:
    """Return the members and ``count`` of each LSH bucket with multiple lines. The most frequent line ranks first."""
    entries = lines.select(
        explode("bands").alias("block"), "node", (-col("copies")).alias("rank")
    )
    shared_buckets = persist(entries.groupBy("block").count().filter("count > 1"))
    return persist(
        entries.join(shared_buckets.hint("shuffle_hash"), "block")
    ).withColumn("anchor", lit(True))


def _with_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    line_refs = lines.groupBy("document").agg(
        collect_list(struct("node", "position")).alias("wanted")
    )
    extracted_lines = bind(
        split_lines(col("text")),
        lambda all_lines: transform(
            "wanted",
            lambda ref: ref.withField(
                "line", trim_whitespace(all_lines[ref["position"]])
            ),
        ),
    )
    texts = docs.select(_document_key().alias("document"), "text")
    return (
        texts.join(line_refs, "document")
        .select("document", inline(extracted_lines))
        .dropDuplicates(["node"])
    )


def _first_occurrence_masks(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return 64-bit ``masks`` per ``document``, marking the positions of lines that come first in their component."""
    with steps(docs.sparkSession) as persist:
        lines = persist(_with_band_keys(_distinct_lines(docs), match))
        members = _bucket_members(lines, persist)
        candidates = persist(
            _with_texts(lines.join(members, "node", "left_semi"), docs)
        )
        large_bucket_lines = candidates.join(
            members.filter(col("count") >= _CROWD), "node", "left_semi"
        )

        def block_by_rare_shingles(nodes: DataFrame) -> DataFrame:
            shingle_sets = _shingle_sets(
                candidates.join(nodes, "node", "left_semi"), match
            )
            return build_prefix_blocks(shingle_sets, match.percent, persist)

        comparator = PairComparator(
            persist(_build_sketches(large_bucket_lines, match)),
            bitmap_filter(_BITMAP_WORDS, match.percent),
            lambda pairs: _verify_pairs(pairs, candidates, match),
            block_by_rare_shingles,
        )
        forest = find_connected_components(members.drop("count"), comparator, persist)
        first_lines = (
            find(candidates, forest)
            .groupBy("root")
            .agg(F.min(struct("document", "position")).alias("first"))
        )
        # XOR sets the bit of every distinct line, clears it for candidates, and sets it again for each component's first line.
        bit_flips = union_all(
            df.select("document.*", "position")
            for df in (lines, candidates, first_lines.select("first.*"))
        )
        masks = (
            bit_flips.groupBy("doc_id", "text_hash", expr("position >> 6 AS word"))
            .agg(expr("bit_xor(1L << position % 64) AS bits"))
            .groupBy(struct("doc_id", "text_hash").alias("document"))
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("masks"))
        )
        return materialize(masks, "first-lines")


def deduplicate_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines from ``text`` that directly or transitively match an earlier line, and add ``lines_removed``.

    Lines are split on ``\\n``, compared after trimming whitespace, and ordered by ``doc_id`` (nulls first), then by
    position. Blank lines are kept, null text stays null, and text with every line removed becomes empty. Rows with the
    same id and text are treated as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns are unchanged, except that an existing ``lines_removed`` is overwritten.
    """
    kept_col = unique_column_name(docs, "kept")
    key_col = unique_column_name(docs, "document")
    first_line_masks = _first_occurrence_masks(docs, match).select(
        struct("document", "masks").alias(kept_col)
    )

    def should_keep(line: Column, position: Column) -> Column:
        bits = try_element_at(col(kept_col)["masks"], shiftright(position, 6))
        return (getbit(bits, position % 64) == 1) | (trim_whitespace(line) == "")

    def remove_duplicates(lines: Column) -> Column:
        return bind(
            F.filter(lines, should_keep),
            lambda kept_lines: struct(
                array_join(kept_lines, "\n").alias("text"),
                (size(lines) - size(kept_lines)).cast("long").alias("removed"),
            ),
        )

    # Precompute the join key as a column; sorting by its expression would hash two full texts on every comparison.
    return (
        docs.withColumn(key_col, _document_key())
        .join(first_line_masks, col(key_col) == col(kept_col)["document"], "left")
        .withColumn(
            kept_col, evaluate_once(bind(split_lines(col("text")), remove_duplicates))
        )
        .withColumns(
            {
                "text": when(col("text").isNotNull(), col(kept_col)["text"]),
                "lines_removed": col(kept_col)["removed"],
            }
        )
        .drop(kept_col, key_col)
    )
