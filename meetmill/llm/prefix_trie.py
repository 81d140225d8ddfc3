"""Build a trie of conversation prefixes and measure the savings from storing or encoding each prefix only once.

A node is a distinct sequence of leading turns. Conversations are pivoted into blocks of positional turn-id columns, and
a single ``ROLLUP`` over those columns aggregates all prefixes of a block, with ``grouping_id`` identifying the depth.
Longer conversations span multiple rows, each keyed by the node at which the previous block ended.

A node's 128-bit id is that key XORed with a hash of the prefix within the block. All keys can therefore be computed as
a running XOR, and blocks at every depth are rolled up in one pass instead of iteratively.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from meetmill.llm.frames import salted_left_join, steps
from meetmill.operators.common import join_aggregates
from meetmill.session import materialize

BLOCK_TURNS = 8

# Log2 of the bucket size used to split up one conversation's rows or one node's ids.
_STRETCH_BITS = 12
_HASH_HALVES = ("high", "low")

# (per-row value, aggregate function, function that combines two partial aggregates)
RunningTotal = tuple[
    Column, Callable[[Column], Column], Callable[[Column, Column], Column]
]


class Trie(NamedTuple):
    """Trie ``nodes`` (see :func:`build_trie`) and ``endings``, the terminal ``node_id`` of each ``conv_id``."""

    nodes: DataFrame
    endings: DataFrame


def _with_running_totals(
    df: DataFrame, order_cols: Sequence[str], totals: Mapping[str, RunningTotal]
) -> DataFrame:
    """Add running totals over the preceding rows of each conversation, starting at 0 for its first row.

    Conversations are bucketed by the first of ``order_cols``, so only the bucket totals are gathered in a single task.
    """
    bucket_keys = ["conv_id", "stretch"]
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumn(
        "stretch", coalesce(shiftright(order_cols[0], _STRETCH_BITS), lit(-(2**63)))
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    conv_window = (
        Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*preceding_frame)
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (value, agg_fn, _) in totals.items())
        )
        .withColumns(
            {
                name: agg_fn(col(name)).over(conv_window)
                for name, (_, agg_fn, _) in totals.items()
            }
        )
        .dropna()
    )
    return df.join(bucket_offsets, bucket_keys, "left").withColumns(
        {
            name: combine_fn(
                zeroifnull(name), zeroifnull(agg_fn(value).over(bucket_window))
            )
            for name, (value, agg_fn, combine_fn) in totals.items()
        }
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    return conversations.dropna(subset="conv_id").select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        struct(role.alias("role"), text.alias("text")).alias("said"),
        unhex(
            sha2(concat_ws(":", octet_length(role), role, text), 256).substr(1, 32)
        ).alias("turn_id"),
        octet_length(text).cast("long").alias("size"),
    )


def number_turns(conversations: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into a materialized table of ``(conv_id, depth, turn_id, size)``.

    ``depth`` is the 1-based position ordered by ``turn`` (nulls first), then role and text. ``turn_id`` is a digest of
    the role and full text, treating nulls as empty strings, and ``size`` is the text length in UTF-8 bytes. Duplicate
    rows count as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turns = _normalize_turns(conversations).withColumn(
        "place", struct("conv_id", "turn")
    )
    with steps(conversations.sparkSession) as persist:
        # The text is only needed as a sort key to break ties.
        tied_turns = persist(
            turns.groupBy("place").agg(count("*").alias("ties")).filter("ties > 1")
        )
        turns = turns.join(tied_turns, "place", "left").withColumn(
            "said", when(col("ties") > 1, col("said"))
        )
        numbered_turns = _with_running_totals(
            turns, ["turn", "said"], {"before": (lit(1), F.sum, add)}
        )
        return materialize(
            numbered_turns.selectExpr(
                "conv_id", "before + 1 AS depth", "turn_id", "size"
            ),
            "numbered-turns",
        )


def _prefix_hash_sql(half: str, turn_ids: Sequence[str]) -> str:
    """Return SQL for one 64-bit half of a null-padded block prefix's hash. An empty prefix gives 0, a no-op for XOR."""
    return f"if({turn_ids[0]} IS NULL, 0, xxhash64('{half}', block, {', '.join(turn_ids)}))"


def _node_id_sql(turn_ids: Sequence[str]) -> str:
    return " || ".join(
        f"unhex(lpad(hex({half} ^ {_prefix_hash_sql(half, turn_ids)}), 16, '0'))"
        for half in _HASH_HALVES
    )


def _blocks(turns: DataFrame, conv_ids: DataFrame | None, slots: range) -> DataFrame:
    """Pivot to one row per conversation and block: turn ids ``t1...``, sizes ``s1...``, key and preceding size."""
    turns = turns.select("conv_id", "depth", "turn_id", "size")
    if conv_ids is not None:
        turns = turns.unionByName(
            conv_ids.selectExpr("conv_id", "1L AS depth").dropna(),
            allowMissingColumns=True,
        )
    slot_index = (col("depth") - 1) % len(slots) + 1
    entries = collect_list(
        when(col("turn_id").isNotNull(), struct(slot_index, struct("turn_id", "size")))
    )
    blocks = (
        turns.groupBy("conv_id", expr(f"(depth - 1) DIV {len(slots)} AS block"))
        .agg(
            map_from_entries(entries).alias("slots"),
            zeroifnull(F.sum("size")).alias("block_size"),
        )
        .withColumns({f"t{slot}": col("slots")[slot]["turn_id"] for slot in slots})
        .withColumns(
            {f"s{slot}": zeroifnull(col("slots")[slot]["size"]) for slot in slots}
        )
        .drop("slots")
    )
    hashes = {
        half: expr(_prefix_hash_sql(half, [f"t{slot}" for slot in slots]))
        for half in _HASH_HALVES
    }
    key_totals = {
        half: (block_hash, bit_xor, lambda left, right: left.bitwiseXOR(right))
        for half, block_hash in hashes.items()
    }
    return _with_running_totals(
        blocks,
        ["block"],
        {**key_totals, "size_before": (col("block_size"), F.sum, add)},
    ).drop("stretch")


def _roll_up(blocks: DataFrame, slots: range, agg_exprs: Sequence[str]) -> DataFrame:
    """Return one row per node with its ``node_id``, ``level`` in the block and aggregates over its conversations."""
    turn_id_cols = [f"t{slot}" for slot in slots]
    # Levels past the end of a conversation are padding, and level 0 of a later block duplicates the previous block's last node.
    query = f"""
        SELECT * FROM (
            SELECT block, high, low, {", ".join([*turn_id_cols, *agg_exprs])}, {len(slots)} - bit_count(grouping_id()) AS level
            FROM {{blocks}}
            GROUP BY block, high, low, ROLLUP({", ".join(turn_id_cols)})
        )
        WHERE if(level = 0, block = 0, get(array({", ".join(turn_id_cols)}), level - 1) IS NOT NULL)"""
    return blocks.sparkSession.sql(query, blocks=blocks).withColumn(
        "node_id", expr(_node_id_sql(turn_id_cols))
    )


def _build_prefix_nodes(blocks: DataFrame, slots: range) -> DataFrame:
    sizes_sql = f"array(0, {', '.join(f'max(s{slot})' for slot in slots)}) AS sizes"
    parent_turn_ids = [f"if(level > {slot}, t{slot}, NULL)" for slot in slots]
    return _roll_up(
        blocks, slots, ["min(conv_id) AS conv_id", "count(*) AS n_convs", sizes_sql]
    ).selectExpr(
        "node_id",
        f"if(level = 0, NULL, {_node_id_sql(parent_turn_ids)}) AS parent_id",
        f"block * {len(slots)} + level AS depth",
        f"get(array({', '.join(f't{slot}' for slot in slots)}), level - 1) AS turn_id",
        "sizes[level] AS size",
        "conv_id",
        "n_convs",
    )


def _with_parent_child_stats(nodes: DataFrame) -> DataFrame:
    child_counts = nodes.groupBy(col("parent_id").alias("node_id")).agg(
        count("*").alias("n_children")
    )
    # A parent with a single conversation has the same conv_id as its child, so only shared nodes need a lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    return (
        salted_left_join(nodes, shared_parents, "parent_id", ["node_id"])
        .join(child_counts, "node_id", "left")
        .withColumns(
            {"parent_conv_id": parent_conv_id, "n_children": zeroifnull("n_children")}
        )
    )


def _subtree_totals(blocks: DataFrame, nodes: DataFrame, slots: range) -> DataFrame:
    """Compute each node's ``n_leaves`` and ``saved`` with a second rollup instead of a tree traversal.

    Each node's size is attributed to its minimum ``conv_id``. A conversation's ``free`` size is then the prefix
    attributed to other conversations, and a subtree saves the parts of those prefixes at or below its root.
    """
    node_costs = nodes.selectExpr(
        "conv_id", "-size AS free", "int(n_children = 0) AS leaves"
    )
    conv_totals = (
        node_costs.union(blocks.selectExpr("conv_id", "block_size", "0"))
        .groupBy("conv_id")
        .agg(F.sum("free").alias("free"), F.sum("leaves").alias("leaves"))
    )
    ancestor_sizes = (
        " + ".join(["size_before", *(f"s{slot}" for slot in range(1, level))])
        for level in slots
    )
    saved_sql = f"array({', '.join(f'sum(greatest(free - ({size}), 0))' for size in ancestor_sizes)}) AS saved"
    totals = _roll_up(
        join_aggregates(blocks, conv_totals, ["conv_id"]),
        slots,
        ["sum(leaves) AS n_leaves", saved_sql],
    )
    return totals.selectExpr(
        "node_id", "n_leaves", "saved[greatest(level - 1, 0)] AS saved"
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> Trie:
    """Build a trie from the output of :func:`number_turns`. ``conv_ids.conv_id`` can add conversations with no turns.

    Each node has ``node_id``, ``parent_id`` and ``depth``; the ``turn_id`` and ``size`` of its last turn; ``n_convs``
    and ``conv_id``, the count and minimum id of the conversations with that prefix; ``parent_conv_id``, the parent's
    ``conv_id``; and ``n_children``. Over the subtree rooted at the node, ``n_leaves`` counts the leaves and ``saved``
    sums ``(n_convs - 1) * size``. ``size`` can be in any unit, such as tokens instead of bytes.

    The root has depth 0, size 0 and a null parent and turn. If there are no conversations, the trie is empty.
    """
    slots = range(1, block_turns + 1)
    with steps(turns.sparkSession) as persist:
        blocks = persist(_blocks(turns, conv_ids, slots))
        nodes = persist(
            _with_parent_child_stats(persist(_build_prefix_nodes(blocks, slots)))
        )
        terminal_node_id = max_by(
            expr(_node_id_sql([f"t{slot}" for slot in slots])), "block"
        )
        return Trie(
            materialize(
                nodes.join(_subtree_totals(blocks, nodes, slots), "node_id"),
                "trie-nodes",
            ),
            materialize(
                blocks.groupBy("conv_id").agg(terminal_node_id.alias("node_id")),
                "trie-endings",
            ),
        )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root), so conversations can be rebuilt."""
    turn_contents = (
        _normalize_turns(conversations)
        .dropDuplicates(["turn_id"])
        .select("turn_id", "said.*")
    )
    return salted_left_join(
        nodes.drop("role", "text"), turn_contents, "turn_id", ["node_id"]
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(
        node_id: bytes, chunks: Iterator[tuple[bytes, bytes]]
    ) -> tuple[bytes, str]:
        hasher = sha256(next(chunks)[1])
        for _, chunk in chunks:
            hasher.update(b"," + chunk)
        return node_id, hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["piece"].to_pylist())
    )
    for digest_batch in batched(
        (compute_digest(*group) for group in groupby(rows, itemgetter(0))),
        2**_STRETCH_BITS,
    ):
        yield pa.record_batch(list(zip(*digest_batch)), ["node_id", "ends_sha256"])


def with_terminal_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the ascending, comma-joined ids of conversations ending there.

    A node's ids are sorted and serialized in chunks across many tasks. SHA-256 cannot be computed in parallel, so a
    single task then hashes the chunks incrementally without holding the full list in memory.
    """
    sorted_endings = trie.endings.repartitionByRange(
        "node_id", "conv_id"
    ).sortWithinPartitions("node_id", "conv_id")
    serialized_ids = array_join(sort_array(collect_list("conv_id")), ",").cast("binary")
    digests = (
        sorted_endings.withColumn(
            "stretch", shiftright(monotonically_increasing_id(), _STRETCH_BITS)
        )
        .groupBy("node_id", "stretch")
        .agg(serialized_ids.alias("piece"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "stretch")
        .mapInArrow(_hash_id_lists, "node_id binary, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )
