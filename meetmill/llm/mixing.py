"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

Fixed-size blocks of words are allocated to sources in proportion to their targets by the highest-quotient method, then
to each source's shards in the same way. Each shard fills its quota by reading its documents in a seeded order, wrapping
around for each additional epoch, so at most one document per shard is truncated.

A task processes one shard's documents, one source's shard totals, or the per-source totals, but never a whole source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meetmill.llm.frames import (
    shard_rows,
    steps,
    unique_column_name,
    split_on_whitespace,
)
from meetmill.session import materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "taken")


class MixConfig(NamedTuple):
    """Settings for a mix of ``volume`` times the corpus word count, sampling each word at most ``max_epochs`` times.

    The block size is ``block_words``, reduced to as little as one if the smallest target would not fill ``min_blocks``.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 64
    seed: int = 0
    min_blocks: int = 50


def allocate_sainte_lague(
    party_votes: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Allocate each group's ``house`` seats to its parties by the highest quotients ``votes / (2 * seat - 1)``.

    Returns the group columns, party column and ``seats`` for parties with votes; ties go to the party that sorts first.
    With n parties, each allocation is a rounded share of some total within n / 2 of the house size. This fixes all but
    a few seats per party, so only the quotients for those seats are generated and ranked, regardless of house size.
    """
    group_window = Window.partitionBy(*group_cols)
    share = col("votes") / F.sum("votes").over(group_window)
    margin = count("*").over(group_window) / 2
    quotient_window = group_window.orderBy(
        desc(col("votes") / (2 * col("seat") - 1)), party_col
    )
    return (
        party_votes.filter("votes > 0")
        .withColumns(
            {
                "certain": greatest(
                    floor((col("house") - margin) * share - 0.5), lit(0)
                ),
                "possible": ceil((col("house") + margin) * share + 0.5),
            }
        )
        .withColumn("contested", col("house") - F.sum("certain").over(group_window))
        .withColumn("seat", expr("explode(sequence(certain + 1, possible))"))
        .withColumn("won", row_number().over(quotient_window) <= col("contested"))
        .groupBy(*group_cols, party_col)
        .agg((F.min("certain") + count_if("won")).alias("seats"))
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, repeating ``weight_cycle`` over the sources in code point order, nulls last."""
    cycle_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weight_cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn(
            "weight", lit([float(weight) for weight in weight_cycle])[cycle_index]
        )
    )


def _source_key() -> Column:
    """Return the source as a null-safe join key."""
    return struct("source")


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Split the volume by weight, capping each target and redistributing the excess to uncapped sources.

    With sources ordered by how soon they reach their caps, each prefix of capped sources implies a number of words per
    unit weight for the rest. The correct prefix maximises that number, so no iteration is needed.
    """
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(asc_nulls_last(try_divide("cap", "weight")), "key")
    preceding_caps = F.sum("cap").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    preceding_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("weight")
    volume = config.volume * F.sum("source_size").over(global_window)
    words_per_weight = when(
        col("weight") > 0,
        (volume - preceding_caps)
        / (F.sum("weight").over(global_window) - preceding_weight),
    )
    return (
        sources.withColumn("cap", col("source_size") * config.max_epochs)
        .withColumn("per_weight", words_per_weight)
        .withColumn(
            "per_weight", coalesce(F.max("per_weight").over(global_window), lit(0.0))
        )
        .withColumn("share", col("per_weight") * col("weight"))
        .selectExpr(
            "key",
            "source_size",
            "least(share, cap) AS target",
            "share >= cap AS capped",
        )
    )


def _compute_quotas(
    shards: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each shard's word quota, ``wanted``. Capped sources are used in full; the others are allocated blocks."""
    min_target = (
        targets.filter("target > 0 AND NOT capped").agg(F.min("target")).first()[0] or 0
    )
    block_words = max(1, min(config.block_words, int(min_target / config.min_blocks)))
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("long")
    source_votes = targets.filter("NOT capped").select(
        "key", col("target").alias("votes"), total_blocks.alias("house")
    )
    source_blocks = allocate_sainte_lague(source_votes, [], "key").withColumnRenamed(
        "seats", "house"
    )
    shard_blocks = allocate_sainte_lague(
        shards.withColumnRenamed("words", "votes").join(source_blocks, "key"),
        ["key"],
        "shard",
    )
    max_words = col("words") * config.max_epochs
    allocated_words = zeroifnull("seats") * block_words
    return (
        shards.join(targets, "key")
        .join(shard_blocks, ["key", "shard"], "left")
        .withColumn(
            "wanted",
            when(col("capped"), max_words).otherwise(least(allocated_words, max_words)),
        )
        .select("key", "shard", "words", "wanted", "source_size", "target")
    )


def _word_count() -> Column:
    return size(split_on_whitespace(col("text"))).cast("long")


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text")


def _assign_shards(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Add the source join ``key`` and the ``shard`` within that source to (source, draw) rows."""
    return (
        df.withColumn("key", _source_key())
        .join(shard_counts, "key")
        .withColumn("shard", pmod("draw", "shards"))
    )


class _QuotaAllocation(NamedTuple):
    sizes: DataFrame  # per row: doc_id, source, size and draw (the sampling hash)
    splits: DataFrame  # per source: shard count
    quotas: DataFrame  # per shard: full epochs, remainder in words, and the source's size and target

    def of(self, df: DataFrame) -> DataFrame:
        return _assign_shards(df, self.splits).join(self.quotas, ["key", "shard"])


def _allocate_quotas(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> _QuotaAllocation:
    """Count the words in each text once, then compute the quotas from those counts alone."""
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _word_count().alias("size"),
            _sampling_hash(config).alias("draw"),
        ),
        "sizes",
    )
    num_shards = ceil(count("*") / shard_rows(sizes.count())).alias("shards")
    shard_counts = materialize(
        sizes.groupBy(_source_key().alias("key")).agg(num_shards), "source-shards"
    )
    with steps(docs.sparkSession) as persist:
        shards = persist(
            _assign_shards(sizes, shard_counts)
            .groupBy("key", "shard")
            .agg(F.sum("size").alias("words"))
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy(_source_key().alias("key"))
            .agg(F.sum("weight").alias("weight"))
        )
        sources = (
            shards.groupBy("key")
            .agg(F.sum("words").alias("source_size"))
            .join(weights, "key", "left")
        )
        targets = persist(
            _compute_targets(
                sources.withColumn("weight", expr("double(coalesce(weight, 0))")),
                config,
            )
        )
        epoch_cols = {
            "epochs": expr("wanted DIV greatest(words, 1)"),
            "rest": expr("wanted % greatest(words, 1)"),
        }
        quotas = materialize(
            _compute_quotas(shards, targets, config).withColumns(epoch_cols),
            "block-quotas",
        )
    return _QuotaAllocation(sizes, shard_counts, quotas)


def _remaining_quota(quota_col: str) -> Column:
    """Return the shard's ``quota_col`` minus the total size of the preceding rows in sampling order."""
    running_window = (
        Window.partitionBy("key", "shard")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return col(quota_col) - F.sum("size").over(running_window) + col("size")


def _sampled_word_count(remaining: Column) -> Column:
    return col("epochs") * col("size") + least(greatest(remaining, lit(0)), "size")


def plan_mix_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Like :func:`plan_mix`, but return only doc_id, source and the four plan columns, so texts are read just once."""
    allocation = _allocate_quotas(docs, weights, config)
    return (
        allocation.of(allocation.sizes)
        .withColumn("taken", _sampled_word_count(_remaining_quota("rest")))
        .select("doc_id", *_PLAN_COLUMNS, "source")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each row's word count ``size``, its source's ``source_size`` and ``target``, and sampled words ``taken``.

    ``docs`` has doc_id, source and text; ``weights`` has source and weight. Null text counts as zero words, and null is
    a valid source. Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    Sampling is deterministic given the seed and the rows. Duplicate rows are counted separately. Other columns are
    passed through, and existing columns with the four output names are overwritten.

    To avoid sorting texts, word counts are used to find the sampling hash at which each shard's quota is exhausted, and
    each row compares its own hash with that cutoff. Only rows at the cutoff (one document and its duplicates) need a
    window to split the remaining quota.
    """
    allocation = _allocate_quotas(docs, weights, config)
    input_docs = docs.drop(*_PLAN_COLUMNS)
    cutoffs = (
        allocation.of(allocation.sizes)
        .withColumn("left", _remaining_quota("rest"))
        .filter("left >= 0")
        .groupBy("key", "shard")
        .agg(F.max(struct("draw", "left")).alias("last"))
        .selectExpr("key", "shard", "last.draw AS cut", "last.left AS at_cut")
    )
    allocation = allocation._replace(
        quotas=materialize(
            allocation.quotas.join(cutoffs, ["key", "shard"]), "shard-cuts"
        )
    )
    sharded_docs = allocation.of(
        input_docs.select(
            "source", _sampling_hash(config).alias("draw"), struct("*").alias("row")
        )
    )

    def with_plan_columns(df: DataFrame, remaining: Column) -> DataFrame:
        sized_docs = df.select("*", "row.doc_id", "row.text").withColumn(
            "size", _word_count()
        )
        return sized_docs.withColumn("taken", _sampled_word_count(remaining)).select(
            "row.*", *_PLAN_COLUMNS
        )

    non_cutoff_docs = with_plan_columns(
        sharded_docs.filter("draw != cut"), expr("if(draw < cut, size, 0)")
    )
    return non_cutoff_docs.union(
        with_plan_columns(sharded_docs.filter("draw = cut"), _remaining_quota("at_cut"))
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Expand the plan into one row per sampled copy of a document, truncating ``text`` for partial copies."""
    words_col = unique_column_name(plan, "words")
    copy_sizes = transform(
        sequence("taken", lit(1), -col("size")),
        lambda remaining: least(remaining, col("size")),
    )
    truncated_text = array_join(
        F.slice(split("text", r"(?<=\S)(?=\s)"), 1, col(words_col).cast("int")), ""
    )
    return (
        plan.withColumn(words_col, explode(when(col("taken") > 0, copy_sizes)))
        .withColumn(
            "text",
            when(col(words_col) < col("size"), truncated_text).otherwise(col("text")),
        )
        .drop(words_col)
    )
