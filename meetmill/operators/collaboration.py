"""Collaboration graph analytics: co-attendance edges, connected components and PageRank centrality.

The input is an *attendance* table with one row per call and participant name. Only :func:`build_collaboration_edges`
enumerates every pair, because the pairs are its output. Groups and influence collapse participants with identical
call sets into one representative, and skip pair generation within each participant's largest call. Their cost for a
very large call, or a large recurring meeting, is therefore linear in its attendance rows.
"""

import math
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    xxhash64,
)

from meetmill.operators.common import (
    semi_join_keys,
    join_aggregates,
    empty_dataframe,
    union_all,
    join_extracted_calls,
)
from meetmill.schemas import DOUBLE, LONG, TEXT, build_struct
from meetmill.session import PersistFn, run_in_parallel, materialize, scratch_tables

# The self-join of a larger call is split into tiles of about TILE_SIZE x TILE_SIZE to spread it across tasks.
TILE_SIZE = 256
# PageRank takes about ten iterations at the usual damping; far more means rounding errors are preventing convergence.
MAX_RANK_STEPS = 200


def call_attendance(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per extracted call and distinct name, with the call's distinct name count as ``size``."""
    attendees = participants.select("call_id", "name").distinct()
    sizes = join_extracted_calls(
        attendees.groupBy("call_id").agg(count("*").alias("size")),
        calls,
        "call_date",
        "duration_minutes",
    )
    return materialize(join_aggregates(attendees, sizes, ["call_id"]), "seats")


def _attendee_pairs(
    attendance: DataFrame, other_attendance: DataFrame, tile_side: int
) -> DataFrame:
    """Pair each ``attendance`` row with every name in ``other_attendance`` for the same call, aliased as ``other``.

    Each call's pairs are partitioned into a grid of tiles. A left record is replicated across one row of the grid,
    and a right record across one column.
    """
    grids = attendance.groupBy("call_id").agg(
        ceil(count("*") / tile_side).alias("rows"),
        ceil(F.max("size") / tile_side).alias("columns"),
    )
    salt_sql = "pmod(xxhash64(name), {0}s) AS {0}".format
    replicate_sql = "explode(sequence(0, {0}s - 1)) AS {0}".format
    left = join_aggregates(attendance, grids, ["call_id"]).selectExpr(
        *attendance.columns, salt_sql("row"), replicate_sql("column")
    )
    right = join_aggregates(other_attendance, grids, ["call_id"]).selectExpr(
        "call_id", "name AS other", replicate_sql("row"), salt_sql("column")
    )
    # Size estimates miss both the replication and the join fan-out, so prevent broadcasting and partition coalescing.
    tile_keys = ["call_id", "row", "column"]
    num_partitions = int(
        attendance.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return left.repartition(num_partitions, *tile_keys).join(
        right.hint("merge"), tile_keys
    )


def build_collaboration_edges(
    attendance: DataFrame, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return one edge per pair of co-attendees, with their shared call count, shared minutes and last call date."""
    return (
        _attendee_pairs(attendance, attendance, tile_side)
        .filter("name < other")
        .groupBy(col("name").alias("name_a"), col("other").alias("name_b"))
        .agg(
            count("*").alias("shared_calls"),
            F.sum("duration_minutes").alias("shared_minutes"),
            F.max("call_date").alias("last_call"),
        )
    )


def _participant_stats(attendance: DataFrame) -> DataFrame:
    return attendance.groupBy("name").agg(
        count("*").alias("calls"),
        expr("sum(size - 1) AS strength"),
        expr("max(struct(size, call_id)) AS largest"),
    )


def _call_set_representatives(attendance: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each name with its ``calls`` count and ``delegate``, the smallest name with an identical call set.

    Call sets are compared by size and a 128-bit digest, so they never have to be collected.
    """
    digest_parts = (
        bit_xor(xxhash64(lit(part), "call_id")).alias(part)
        for part in ("digest_a", "digest_b")
    )
    fingerprints = persist(
        attendance.groupBy("name").agg(count("*").alias("calls"), *digest_parts)
    )
    fingerprint_keys = ["calls", "digest_a", "digest_b"]
    representatives = fingerprints.groupBy(*fingerprint_keys).agg(
        F.min("name").alias("delegate")
    )
    return persist(
        join_aggregates(fingerprints, representatives, fingerprint_keys).select(
            "name", "calls", "delegate"
        )
    )


def _contacts_outside_largest_call(
    attendance: DataFrame, participant_stats: DataFrame, pair_filter: Column
) -> DataFrame:
    """Count the calls shared with each contact outside a participant's largest call, as ``elsewhere``.

    ``in_largest`` flags contacts who also attended that largest call.
    """
    outside_largest = attendance.join(participant_stats, "name").filter(
        "call_id != largest.call_id"
    )
    counts = (
        _attendee_pairs(outside_largest, attendance, TILE_SIZE)
        .filter(pair_filter)
        .groupBy("name", "calls", "largest.call_id", "other")
        .agg(count("*").alias("elsewhere"))
    )
    return counts.join(
        attendance.selectExpr("call_id", "name AS other", "1 AS in_largest"),
        ["call_id", "other"],
        "left",
    )


def frequent_edges(
    attendance: DataFrame, min_shared: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Return pairs sharing at least ``min_shared`` calls and at least ``1 / share_denominator`` of each one's calls."""
    participant_stats = materialize(
        _participant_stats(attendance).filter(col("calls") >= min_shared), "people"
    )
    if min_shared > 1:
        # With two or more shared calls, at least one is not the participant's largest call.
        pairs = _contacts_outside_largest_call(
            attendance, participant_stats, expr("name < other")
        ).selectExpr(
            "name", "other", "calls", "elsewhere + coalesce(in_largest, 0) AS shared"
        )
    else:
        edges = build_collaboration_edges(attendance).selectExpr(
            "name_a AS name", "name_b AS other", "shared_calls AS shared"
        )
        pairs = edges.join(participant_stats, "name")
    shared_calls = col("shared")
    return (
        pairs.filter(shared_calls >= min_shared)
        .join(
            participant_stats.selectExpr("name AS other", "calls AS other_calls"),
            "other",
        )
        .filter(shared_calls * share_denominator >= greatest("calls", "other_calls"))
        .selectExpr("name AS low", "other AS high")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges with ``low < high``, link the smallest node of each component directly to all its other nodes.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Each iteration halves path lengths, and the neighbours of a high-degree node are never collected.
    """

    def with_min_neighbour(endpoint: str, edges: DataFrame) -> DataFrame:
        min_neighbours = (
            edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
        )
        return join_aggregates(edges, min_neighbours, [endpoint], "left")

    with scratch_tables(links.sparkSession) as persist:
        while True:
            large_star = with_min_neighbour("low", links).selectExpr(
                "coalesce(lowest, low) AS low", "high"
            )
            small_star = with_min_neighbour("high", large_star.distinct()).selectExpr(
                "lowest AS low", "if(low = lowest, high, low) AS high"
            )
            links = persist(small_star.distinct())
            endpoints = links.selectExpr(
                "stack(2, low, 0, high, 1) AS (node, is_high)"
            ).groupBy("node")
            if (
                endpoints.agg(expr("sum(is_high) > 0 AND count(*) > 1 AS unsettled"))
                .filter("unsettled")
                .isEmpty()
            ):
                return materialize(links, "group-leaders")


def groups(
    attendance: DataFrame, min_shared: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Assign each participant to a connected component of the frequent edges, labelled by its smallest name."""
    with scratch_tables(attendance.sparkSession) as persist:
        representatives = _call_set_representatives(attendance, persist)
        # Participants with identical call sets share all their calls and have the same edges to everyone else.
        equivalent_names = representatives.filter(
            f"name != delegate AND calls >= {min_shared} AND {share_denominator} >= 1"
        )
        edges = frequent_edges(
            semi_join_keys(
                attendance, representatives.selectExpr("delegate AS name"), "name"
            ),
            min_shared,
            share_denominator,
        )
        components = connected_components(
            persist(edges.union(equivalent_names.select("delegate", "name")))
        ).toDF("leader", "name")
    members = (
        union_all([attendance.select("name"), components])
        .groupBy("name")
        .agg(coalesce(F.min("leader"), col("name")).alias("group_name"))
    )
    sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return join_aggregates(members, sizes, ["group_name"]).select(
        "name", "group_name", "group_size"
    )


def _count_additional_contacts(
    attendance: DataFrame, participant_stats: DataFrame
) -> DataFrame:
    """Return each participant's ``count`` of contacts who did not attend that participant's largest call."""
    with scratch_tables(attendance.sparkSession) as persist:
        representatives = _call_set_representatives(attendance, persist)
        headcounts = persist(
            representatives.groupBy(col("delegate").alias("name")).agg(
                count("*").alias("headcount")
            )
        )
        contacts = _contacts_outside_largest_call(
            persist(semi_join_keys(attendance, headcounts, "name")),
            participant_stats,
            expr("name != other"),
        )
        counts = (
            contacts.filter("in_largest IS NULL")
            .join(headcounts.toDF("other", "headcount"), "other")
            .groupBy(col("name").alias("delegate"))
            .agg(F.sum("headcount").alias("count"))
        )
        return materialize(
            join_aggregates(representatives, counts, ["delegate"]).select(
                "name", "count"
            ),
            "contacts",
        )


def influence(
    attendance: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each connected participant's contact count, total shared calls, and PageRank weighted by shared calls.

    The relative error of every value is at most ``tolerance``.
    """
    attendance = attendance.filter("size > 1").select("call_id", "name", "size")
    participant_stats = materialize(_participant_stats(attendance), "people")
    num_participants, mean_strength = participant_stats.agg(
        count("*"), avg("strength")
    ).first()
    if not num_participants:
        return empty_dataframe(
            attendance.sparkSession,
            build_struct(name=TEXT, contacts=LONG, strength=LONG, influence=DOUBLE),
        )

    def compute_ranks() -> DataFrame:
        with scratch_tables(attendance.sparkSession) as persist:
            return materialize(
                _page_rank(
                    attendance,
                    participant_stats,
                    mean_strength,
                    damping,
                    tolerance,
                    persist,
                ),
                "ranks",
            )

    ranks, additional_contacts = run_in_parallel(
        attendance.sparkSession,
        [
            compute_ranks,
            lambda: _count_additional_contacts(attendance, participant_stats),
        ],
    )
    return (
        participant_stats.join(ranks, "name")
        .join(additional_contacts, "name", "left")
        .select(
            "name",
            expr("largest.size - 1 + coalesce(count, 0) AS contacts"),
            "strength",
            (col("rank") / num_participants).alias("influence"),
        )
    )


def _with_matrix_residual_product(
    attendance: DataFrame, state: DataFrame, damping: float
) -> DataFrame:
    """Add ``effect``: each node's ``residual`` minus the damped contributions of its neighbours' residuals.

    Contributions are summed per call and then per participant, subtracting the participant's own, so the cost is
    linear in attendance rows.
    """
    call_totals = (
        attendance.join(state, "name")
        .groupBy("call_id")
        .agg(expr("sum(residual / strength) AS pooled"))
    )
    contributions = (
        join_aggregates(attendance, call_totals, ["call_id"])
        .groupBy("name")
        .agg(expr("sum(pooled) AS received"))
    )
    return state.join(contributions, "name").selectExpr(
        *state.columns,
        f"residual - {damping}D * (received - calls * residual / strength) AS effect",
    )


def _page_rank(
    attendance: DataFrame,
    participant_stats: DataFrame,
    mean_strength: float,
    damping: float,
    tolerance: float,
    persist: PersistFn,
) -> DataFrame:
    """Compute PageRank scores, normalized to a mean of 1.

    Undirected edges make the PageRank equations symmetric, so the conjugate gradient method solves them in about half
    the iterations of the power method. This is the Chronopoulos and Gear (1989) variant, with one pass per iteration.
    """
    reset_prob = 1 - damping
    state = participant_stats.selectExpr(
        "name",
        "calls",
        "strength",
        f"strength / {mean_strength}D AS rank",
        f"{reset_prob}D * (1 - strength / {mean_strength}D) AS residual",
        "0D AS direction",
        "0D AS direction_effect",
    )
    slack = 1 / mean_strength
    prev_norm = math.inf
    step_size = 1.0
    for _ in range(MAX_RANK_STEPS):
        observation = Observation()
        observed_state = _with_matrix_residual_product(
            attendance, state, damping
        ).observe(
            observation,
            expr("sum(residual * residual / strength) AS norm"),
            expr("sum(residual * effect / strength) AS curvature"),
            expr(f"max(abs(residual) / (1 + strength * {slack}D)) AS worst"),
            expr("min(rank / strength) AS least_share"),
        )
        state = persist(observed_state)
        norm, curvature, max_residual, min_share = itemgetter(
            "norm", "curvature", "worst", "least_share"
        )(observation.get)
        # If residuals are bounded by max_residual * (1 + strength * slack), then errors are bounded by
        # max_residual / reset_prob * (rank + strength * slack).
        if (
            max_residual / reset_prob * (min_share + slack)
            <= 0.95 * tolerance * min_share
            and min_share > 0
        ):
            return state.selectExpr("name", "rank + residual AS rank")
        beta = norm / prev_norm
        slack = max(min_share, 0.0)
        prev_norm = norm
        step_size = norm / (curvature - beta * norm / step_size)
        direction = f"residual + {beta}D * direction"
        direction_effect = f"effect + {beta}D * direction_effect"
        state = state.selectExpr(
            "name",
            "calls",
            "strength",
            f"rank + {step_size}D * ({direction}) AS rank",
            f"residual - {step_size}D * ({direction_effect}) AS residual",
            f"{direction} AS direction",
            f"{direction_effect} AS direction_effect",
        )
    raise ArithmeticError(
        f"PageRank is not within {tolerance} of its solution after {MAX_RANK_STEPS} steps"
    )
