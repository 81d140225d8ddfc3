"""Prefix filtering for set similarity joins, using only DataFrame functions (Xiao, Wang, Lin and Yu, 2008).

Elements are ordered by the number of sets containing them, rarest first. The overlap of two sets is bounded by the
length of either suffix starting at their first common element, so similar sets must share an element in their
prefixes. Frequent boilerplate elements sort last and produce no blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, explode_outer, row_number

from meetmill.llm.frames import salted_left_join
from meetmill.llm.linking import meets_jaccard_threshold
from meetmill.session import PersistFn


def build_prefix_blocks(
    sets: DataFrame, threshold_percent: int, persist: PersistFn
) -> DataFrame:
    """Build the block members (block, node, anchor, rank) for ``find_connected_components`` from sets (node, elements).

    The input must be deduplicated. Any two sets with a Jaccard similarity of at least ``threshold_percent`` share a
    block in which the smaller one is an anchor. A set with too many elements unique to it is not assigned to any block.
    """
    set_elements = persist(
        sets.select("node", explode_outer("elements").alias("block"))
    )
    shared_elements = persist(
        set_elements.groupBy("block")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    set_window = Window.partitionBy("node")
    suffix_length = col("left")
    set_size = col("size")
    reverse_rank = (
        row_number()
        .over(set_window.orderBy(desc_nulls_last("holders"), "block"))
        .cast("long")
    )
    prefixes = persist(
        salted_left_join(set_elements, shared_elements, "block", ["node"])
        .withColumns({"left": reverse_rank, "size": count("*").over(set_window)})
        .filter(
            col("holders").isNotNull()
            & (100 * suffix_length >= threshold_percent * set_size)
        )
        .withColumn(
            "anchor",
            meets_jaccard_threshold(suffix_length, 2 * set_size, threshold_percent),
        )
    )
    min_anchor_sizes = persist(
        prefixes.filter("anchor")
        .groupBy("block")
        .agg(F.min("size").alias("smallest_anchor"))
    )
    return persist(
        salted_left_join(prefixes, min_anchor_sizes, "block", ["node"])
        .filter(
            meets_jaccard_threshold(
                suffix_length, set_size + col("smallest_anchor"), threshold_percent
            )
        )
        .select("block", "node", "anchor", (set_size - suffix_length).alias("rank"))
    )
