"""Exact Jaccard similarity self-join of documents on their word shingles.

Pairs are compared in tiles of documents from the same size band. Popcounts of their hashed bitmaps give an upper bound
on the overlap, and only pairs that pass this filter are intersected as sorted arrays. A fixed-width bitmap cannot prune
sets much larger than its width, so large sets get a second bitmap whose width doubles with each size band.

Each size band holds a fixed fraction of the corpus, so blocking on size alone would scale quadratically. Three steps
prune the candidates first without losing any match: identical sets are deduplicated into one node; sets with too many
exclusive shingles are dropped; and each band is partitioned by the rarest shingles, at least one of which matching sets
must share (prefix filtering; Xiao et al., 2008).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meetmill.llm.frames import steps, unique_column_name
from meetmill.llm.linking import (
    PairComparator,
    find_all_links,
    bitmap_filter,
    find_connected_components,
    meets_jaccard_threshold,
)
from meetmill.llm.shingles import (
    BITMAP_WORDS,
    overlaps,
    count_exclusive_shingles,
    compute_set_profiles,
    build_shingle_sets,
)
from meetmill.llm.union_find import find
from meetmill.operators.common import evaluate_once
from meetmill.session import PersistFn, materialize


class SimilarityConfig(NamedTuple):
    """Documents match when their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5


class _Corpus(NamedTuple):
    profiles: DataFrame  # one row per document
    classes: DataFrame  # one row per distinct, non-empty shingle set, with its minimum doc_id
    sets: DataFrame  # full shingle sets of the match candidates


def _prepare_corpus(
    docs: DataFrame, config: SimilarityConfig, persist: PersistFn
) -> _Corpus:
    docs = docs.select("doc_id", "text")
    shingle_size = config.shingle_words
    profiles = persist(compute_set_profiles(docs, shingle_size))
    classes = persist(
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "owner", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"))
    )
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = persist(
        classes.join(
            count_exclusive_shingles(docs, shingle_size, total_shingles),
            "owner",
            "left",
        )
        .filter(
            f"100 * (n_shingles - coalesce(private, 0)) >= {config.percent} * n_shingles"
        )
        .select("class_id")
    )
    candidate_docs = docs.join(
        candidates, col("doc_id").eqNullSafe(col("class_id")), "left_semi"
    )
    shingle_sets = build_shingle_sets(candidate_docs, shingle_size).dropDuplicates(
        ["digest"]
    )
    sketch = struct(size("shingles").cast("long").alias("size"), "bitmap")
    nodes = shingle_sets.withColumns(
        {"node": monotonically_increasing_id(), "sketch": sketch}
    ).drop("bitmap")
    return _Corpus(profiles, classes, persist(nodes))


def _build_prefix_index(
    shingle_sets: DataFrame, percent: int, persist: PersistFn
) -> DataFrame:
    """Index each set by its rarest shared shingles, in each size band from its smallest possible match up to its own.

    In the smaller set of a matching pair, the rarest common shingle falls within an even shorter prefix. Entries in
    that prefix are flagged as anchors.
    """
    shingles = shingle_sets.select(
        "node", "sketch.size", explode("shingles").alias("shingle")
    )
    shared_shingles = persist(shingles.groupBy("shingle").count().filter("count > 1"))
    return (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("shared"),
            F.sum("count").alias("votes"),
        )
        .withColumn("least_overlap", expr(f"(size * {percent} + 99) DIV 100"))
        .selectExpr(
            "*",
            "posexplode(slice(shared.shingle, 1, greatest(size(shared) - least_overlap + 1, 0)))",
        )
        .withColumn(
            "band",
            expr("explode(sequence(floor(log2(least_overlap)), floor(log2(size))))"),
        )
        .selectExpr(
            "xxhash64(col, band) AS block",
            "node",
            f"(size(shared) - pos) * {100 + percent}L >= size * {2 * percent} AS anchor",
            "-votes / size AS rank",
        )
    )


def _build_block_members(
    shingle_sets: DataFrame, percent: int, persist: PersistFn
) -> DataFrame:
    """Build the prefix index and deduplicate blocks with identical members, as near-duplicates share most blocks."""
    prefix_index = persist(_build_prefix_index(shingle_sets, percent, persist))
    checksums = [
        bit_xor(xxhash64(lit(seed), "node", "anchor")).alias(f"roster_{seed}")
        for seed in (0, 1)
    ]
    distinct_blocks = persist(
        prefix_index.groupBy("block")
        .agg(*checksums, expr("count(*) > 1 AND bool_or(anchor) AS has_pairs"))
        .filter("has_pairs")
        .groupBy("roster_0", "roster_1")
        .agg(F.min("block").alias("block"))
    )
    return persist(prefix_index.join(distinct_blocks, "block", "left_semi"))


def _filter_by_wide_bitmap(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop (low, high) pairs of large sets whose wide bitmaps differ in too many bits to meet the threshold.

    The wider of the two bitmaps is XOR-folded to the width of the narrower one.
    """
    large_sets = shingle_sets.filter(col("sketch.size") > 64 * BITMAP_WORDS).select(
        "node", "sketch.size", "wide_bitmap"
    )
    width = "least(size(one), size(other))"
    folded = f"aggregate(sequence(word, size(both) - 1, {width}), 0L, (bits, place) -> bits ^ both[place])"
    hamming_distance = expr(
        f"aggregate(sequence(0, {width} - 1), 0L, (total, word) -> total + bit_count({folded}))"
    )
    both_sizes = col("one_size") + col("other_size")
    return (
        pairs.join(large_sets.toDF("low", "one_size", "one"), "low", "left")
        .join(large_sets.toDF("high", "other_size", "other"), "high", "left")
        .withColumn("both", evaluate_once(concat("one", "other")))
        .filter(
            col("both").isNull()
            | meets_jaccard_threshold(
                shiftright(both_sizes - hamming_distance, 1), both_sizes, percent
            )
        )
        .select("low", "high")
    )


def _build_comparator(shingle_sets: DataFrame, percent: int) -> PairComparator:
    # Mark the UDF as non-deterministic so that filtering on its result does not evaluate it twice.
    overlap_udf = arrow_udf(overlaps, "long").asNondeterministic()

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            _filter_by_wide_bitmap(pairs, shingle_sets, percent)
            .join(shingle_sets.selectExpr("node AS low", "shingles AS one"), "low")
            .join(shingle_sets.selectExpr("node AS high", "shingles AS other"), "high")
            .withColumns(
                {
                    "overlap": overlap_udf("one", "other"),
                    "both_sizes": expr("bigint(size(one)) + size(other)"),
                }
            )
            .filter(meets_jaccard_threshold(col("overlap"), col("both_sizes"), percent))
            .selectExpr("low", "high", "overlap / (both_sizes - overlap) AS jaccard")
        )

    return PairComparator(
        shingle_sets.select("node", "sketch"),
        bitmap_filter(BITMAP_WORDS, percent),
        verify_pairs,
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum doc_id in its connected component.

    A text that is null or has no words has no shingles and never matches. Rows with duplicate ids are compared and
    returned individually. ``component_id`` is null only if every id in the component is null. Columns other than
    ``doc_id`` and ``text`` are ignored. Shingles are compared by their 64-bit hashes.
    """
    with steps(docs.sparkSession) as persist:
        corpus = _prepare_corpus(docs, config, persist)
        members = _build_block_members(corpus.sets, config.percent, persist)
        forest = find_connected_components(
            members, _build_comparator(corpus.sets, config.percent), persist
        )
        class_roots = persist(
            find(corpus.sets.select("node", "digest"), forest).join(
                corpus.classes, "digest"
            )
        )
        component_ids = persist(
            class_roots.groupBy("root").agg(F.min("class_id").alias("linked_id"))
        )
        linked_ids = class_roots.join(component_ids, "root").select(
            "digest", "linked_id"
        )
        labels = persist(
            corpus.classes.select("digest", "class_id").join(
                linked_ids, "digest", "left"
            )
        )
        groups = corpus.profiles.join(labels, "digest", "left")
        return materialize(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(linked_id, class_id, doc_id) AS component_id",
            ),
            "groups",
        )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (class_a, class_b, jaccard) and class membership (doc_id, class_id).

    A class contains the documents with identical shingle sets and is identified by their minimum doc_id. Edge cases
    are handled as in :func:`find_near_duplicate_groups`, which is much cheaper when only the groups are needed.
    """
    with steps(docs.sparkSession) as persist:
        corpus = _prepare_corpus(docs, config, persist)
        class_ids = persist(
            corpus.sets.join(corpus.classes, "digest").select("node", "class_id")
        )
        members = _build_block_members(corpus.sets, config.percent, persist)
        links = (
            find_all_links(
                members, _build_comparator(corpus.sets, config.percent), persist
            )
            .join(class_ids.toDF("low", "one"), "low")
            .join(class_ids.toDF("high", "other"), "high")
            .selectExpr(
                "least(one, other) AS class_a",
                "greatest(one, other) AS class_b",
                "jaccard",
            )
        )
        membership = corpus.profiles.join(corpus.classes, "digest", "left").selectExpr(
            "doc_id", "coalesce(class_id, doc_id) AS class_id"
        )
        return materialize(links, "similar-pairs"), materialize(
            membership, "set-classes"
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share an id, including null, are kept or dropped together.
    """
    join_key = unique_column_name(docs, "component_id")
    groups = find_near_duplicate_groups(docs, config)
    canonical_ids = groups.filter("doc_id <=> component_id").select(
        col("component_id").alias(join_key)
    )
    return docs.join(
        canonical_ids, col("doc_id").eqNullSafe(col(join_key)), "left_semi"
    )
