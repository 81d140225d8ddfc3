"""Find links (matching pairs) between nodes in the same block without enumerating all of the block's pairs.

``members`` has one row per block and node:

- ``block``, ``node``: the blocking key and node id. Two nodes can only match if they share a block.
- ``anchor``: at least one node of a pair must be an anchor of that block.
- ``rank``: lowest for the node that is likely to match the most other nodes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from meetmill.llm.union_find import find, union
from meetmill.session import PersistFn

TILE_MEMBERS = 256
# A block is oversized above this many probes: members outside its largest component, each compared with all the others.
CROWD_PROBES = 128


class PairComparator(NamedTuple):
    sketches: DataFrame  # (node, sketch); pairs with a missing sketch always go to verification
    may_link: Callable[
        [Column, Column], Column
    ]  # prefilters pairs by their compact sketches, with no false negatives
    verify: Callable[
        [DataFrame], DataFrame
    ]  # filters (low, high) pairs to true matches
    regroup: Callable[[DataFrame], DataFrame] | None = (
        None  # assigns nodes to finer blocks, preserving all their links
    )


def meets_jaccard_threshold(
    overlap: Column, both_sizes: Column, percent: int
) -> Column:
    """Check whether Jaccard similarity is at least ``percent``, given two sets' overlap and the sum of their sizes."""
    return (100 + percent) * overlap >= percent * both_sizes


def bitmap_filter(words: int, percent: int) -> Callable[[Column, Column], Column]:
    """Build a ``may_link`` predicate for (size, bitmap) sketches where each element toggles one of ``64 * words`` bits.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference, which gives an
    upper bound on the overlap (Sandes, Teodoro and Melo, 2020).
    """

    def may_link(one: Column, other: Column) -> Column:
        both_sizes = one["size"] + other["size"]
        hamming_distance = sum(
            bit_count(one["bitmap"][i].bitwiseXOR(other["bitmap"][i]))
            for i in range(words)
        )
        max_overlap = least(
            one["size"], other["size"], shiftright(both_sizes - hamming_distance, 1)
        )
        return (
            one.isNull()
            | other.isNull()
            | meets_jaccard_threshold(max_overlap, both_sizes, percent)
        )

    return may_link


def _canonicalize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(
        least(one, other).alias("low"), greatest(one, other).alias("high")
    ).distinct()


def _leader_candidates(non_leaders: DataFrame, comparison: PairComparator) -> DataFrame:
    """Pair each node with the leaders of its blocks and return the pairs that pass the sketch filter."""
    return (
        _canonicalize_pairs(non_leaders, "leader", "node")
        .join(comparison.sketches.toDF("low", "one"), "low", "left")
        .join(comparison.sketches.toDF("high", "other"), "high", "left")
        .filter(comparison.may_link(col("one"), col("other")))
        .select("low", "high")
    )


def _tiled_candidates(seats: DataFrame, comparison: PairComparator) -> DataFrame:
    """Return the cross-component pairs that have at least one ``probing`` node and pass the sketch filter.

    ``seats`` has one row per block member, with the block's ``size``. Each block is hash-partitioned into tiles of
    about ``TILE_MEMBERS`` members, and its probes are replicated to every tile.
    """
    seats = seats.join(comparison.sketches, "node", "left")
    num_tiles = ceil(col("size") / TILE_MEMBERS)
    join_keys = ["block", "tile", "anchor"]
    probes = (
        seats.filter("probing")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn(
            "anchor", explode(expr("if(anchor, array(true, false), array(true))"))
        )
        .select(*join_keys, struct("node", "root", "sketch").alias("probe"))
    )
    needs_comparison = expr("probe.root != root AND (probe.node < node OR NOT probing)")
    pairs = probes.join(
        seats.withColumn("tile", pmod(xxhash64("node"), num_tiles)), join_keys
    )
    candidates = pairs.filter(
        needs_comparison & comparison.may_link(col("probe.sketch"), col("sketch"))
    )
    return _canonicalize_pairs(candidates, "probe.node", "node")


def find_connected_components(
    members: DataFrame,
    comparison: PairComparator,
    persist: PersistFn,
    forest: DataFrame | None = None,
) -> DataFrame:
    """Return the union-find forest (node, root) of all matches within blocks, without comparing every pair.

    Each member is first compared with its block's leader, which merges a large group of duplicates in linear time.
    In blocks that still span several components, members outside the largest component are then compared with all
    members of other components. If ``comparison.regroup`` is set, members of oversized blocks are matched within finer
    blocks instead. A matching pair is skipped only if it is already connected, so the components are exact. Components
    of an existing ``forest`` stay connected.
    """
    leader_expr = expr("min(struct(NOT anchor, rank, node)).node AS leader")
    leaders = persist(
        members.groupBy("block").agg(leader_expr, count("*").alias("size"))
    )
    non_leaders = persist(members.join(leaders, "block").filter("node != leader"))
    forest = union(
        comparison.verify(persist(_leader_candidates(non_leaders, comparison))),
        persist,
        forest,
    )

    member_roots = persist(
        find(non_leaders.filter("size > 2").select("block", "node", "anchor"), forest)
    )
    unresolved_blocks = persist(
        member_roots.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .filter("largest.count < size")
    )
    is_oversized = col("size") - col("largest.count") > CROWD_PROBES
    if comparison.regroup and not unresolved_blocks.filter(is_oversized).isEmpty():
        nodes_to_regroup = persist(
            member_roots.join(
                unresolved_blocks.filter(is_oversized), "block", "left_semi"
            )
            .select("node")
            .distinct()
        )
        forest = find_connected_components(
            comparison.regroup(nodes_to_regroup),
            comparison._replace(regroup=None),
            persist,
            forest,
        )
        unresolved_blocks = unresolved_blocks.join(
            member_roots.join(nodes_to_regroup, "node", "left_anti")
            .select("block")
            .distinct(),
            "block",
        )
    unresolved_members = member_roots.join(unresolved_blocks, "block").withColumn(
        "probing", expr("root != largest.root")
    )
    return union(
        persist(
            comparison.verify(
                persist(_tiled_candidates(persist(unresolved_members), comparison))
            )
        ),
        persist,
        forest,
    )


def find_all_links(
    members: DataFrame, comparison: PairComparator, persist: PersistFn
) -> DataFrame:
    """Return all links, up to n * (n - 1) / 2 for n near-duplicates; :func:`find_connected_components` avoids this."""
    block_sizes = persist(members.groupBy("block").agg(count("*").alias("size")))
    block_members = members.join(block_sizes, "block").withColumns(
        {"root": col("node"), "probing": col("anchor")}
    )
    return comparison.verify(
        persist(_tiled_candidates(persist(block_members), comparison))
    )
