"""Build the full-text index, which stores the positions and fields of each lexeme in each call.

The fields are A (title), B (host), C (purpose) and D (transcript). Tokens are grouped within each call's row, so common
words do not cause data skew.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from meetmill.functions import scores
from meetmill.functions.json_values import cast_to_schema_sql
from meetmill.functions.lexemes import (
    DEFAULT_ANALYZER,
    Analyzer,
    PluralFolding,
    tokenize,
)
from meetmill.functions.lists import group_consecutive
from meetmill.operators.common import replace_rows
from meetmill.operators.keys import FewKeys, hash_bucket, isin_batched
from meetmill.operators.raw_fields import with_raw_json
from meetmill.schemas import INDEX_ROWS, POSTINGS, RAW_JSON, TEXT
from meetmill.session import PersistFn

# The stored index is partitioned by lexeme hash bucket.
BUCKET, BUCKETS = "bucket", 32

_PER_CALL_COLUMNS = ("call_id", "call_date", "last_a", "last_b", "last_c")
_VERBATIM_ANALYZER = PluralFolding(stop_words=(), endings=())


def _tokenize_calls(calls: DataFrame) -> DataFrame:
    """Tokenize title, host, purpose and transcript into ``tokens``, recording where the first three fields end."""
    parsed = with_raw_json(calls).withColumn(
        "transcript", try_variant_get(RAW_JSON, "$.transcript_text", "variant")
    )
    fields = {
        "a": "title",
        "b": "host_name",
        "c": "summary_data.purpose",
        "d": expr(cast_to_schema_sql("transcript", TEXT)),
    }
    return parsed.withColumns(
        {weight: tokenize(text) for weight, text in fields.items()}
    ).selectExpr(
        "id AS call_id",
        "call_date",
        "concat(a, b, c, d) AS tokens",
        "size(a) AS last_a",
        "size(a) + size(b) AS last_b",
        "size(a) + size(b) + size(c) AS last_c",
    )


def lexeme_occurrences(
    tokens: Column, analyzer: Analyzer, only: Collection[str] | None = None
) -> Column:
    """Convert tokens to 1-based ``(lexeme, position)`` structs. Stop words are dropped but still occupy a position."""

    def build_hit(token: Column, index: Column) -> Column:
        return struct(
            analyzer.lexeme(token).alias("lexeme"), (index + 1).alias("position")
        )

    if only is None:
        return F.filter(
            transform(tokens, build_hit), lambda hit: hit["lexeme"].isNotNull()
        )

    def build_hit_if_prefix_matches(token: Column, index: Column) -> Column:
        matches_prefix = reduce(
            or_,
            (token.startswith(analyzer.root(lexeme)) for lexeme in only),
            lit(False),
        )
        return when(matches_prefix, build_hit(token, index))

    return F.filter(
        transform(tokens, build_hit_if_prefix_matches),
        lambda hit: hit["lexeme"].isin(list(only)),
    )


def _lexeme_positions(
    calls: DataFrame, analyzer: Analyzer, only: Collection[str] | None = None
) -> DataFrame:
    """Return one row per call and lexeme with its ``positions``, computed without a shuffle."""
    by_lexeme = group_consecutive(
        sort_array(lexeme_occurrences(col("tokens"), analyzer, only)), "lexeme"
    )
    hits = _tokenize_calls(calls).withColumn("hits", explode(by_lexeme))
    return hits.selectExpr(
        *_PER_CALL_COLUMNS, "hits[0].lexeme AS lexeme", "hits.position AS positions"
    )


def _as_index_rows(positions: DataFrame) -> DataFrame:
    weight_sql = "CASE WHEN p > last_c THEN 'D' WHEN p > last_b THEN 'C' WHEN p > last_a THEN 'B' ELSE 'A' END"
    weighted = positions.withColumn(
        "weights", expr(f"array_join(transform(positions, p -> {weight_sql}), '')")
    )
    return weighted.withColumns(
        {
            "frequency": scores.frequency_score(),
            "reach": scores.max_proximity_contribution(),
        }
    ).select(INDEX_ROWS.names)


def index_rows(
    calls: DataFrame,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Build postings with precomputed values that ranking can use without reading positions or the calls table.

    ``only`` restricts the output to the given lexemes, which is enough for a single query when no index is stored.
    """
    return _as_index_rows(_lexeme_positions(calls, analyzer, only))


def build_postings(
    calls: DataFrame,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return the positions of each lexeme in each call. ``weights`` holds one field letter (A to D) per position."""
    return index_rows(calls, analyzer, only).select(POSTINGS.names)


def build_lexicon(calls: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Map each distinct ``token`` in the calls to its ``lexeme`` (null for stop words)."""
    distinct_tokens = (
        _tokenize_calls(calls).select(explode("tokens").alias("token")).distinct()
    )
    return distinct_tokens.withColumn("lexeme", analyzer.lexeme(col("token")))


def index_rows_by_lexicon(calls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Like :func:`index_rows`, but look up lexemes in a materialized lexicon. Tokens missing from it are not indexed.

    The join input has one row per call and token, and each group holds only the forms of one lexeme in one call.
    """
    token_positions = _lexeme_positions(calls, _VERBATIM_ANALYZER).withColumnRenamed(
        "lexeme", "token"
    )
    by_lexeme = token_positions.join(
        lexicon.select("token", "lexeme").dropna(), "token"
    ).groupBy(*_PER_CALL_COLUMNS, "lexeme")
    return _as_index_rows(
        by_lexeme.agg(sort_array(flatten(collect_list("positions"))).alias("positions"))
    )


def index_calls(calls: DataFrame, analyzer: Analyzer, persist: PersistFn) -> DataFrame:
    """Build index rows using the cheaper strategy. Plural folding costs less than a join; stemming costs far more."""
    if isinstance(analyzer, PluralFolding):
        return index_rows(calls, analyzer)
    return index_rows_by_lexicon(calls, persist(build_lexicon(calls, analyzer)))


def in_search_order(postings: DataFrame) -> DataFrame:
    """Add the ``BUCKET`` partition column and sort within partitions to enable data skipping.

    Rebalancing splits a large bucket into several files, each covering a subset of the calls.
    """
    bucketed = postings.withColumn(BUCKET, hash_bucket("lexeme", BUCKETS))
    return bucketed.hint("rebalance", BUCKET).sortWithinPartitions(
        BUCKET, "lexeme", "call_id"
    )


def lookup_postings(postings: DataFrame, lexemes: Collection[str]) -> DataFrame:
    """Return the postings for the given lexemes, using partition pruning on a stored index."""
    if BUCKET in postings.columns:
        postings = postings.filter(
            isin_batched(BUCKET, FewKeys(lexemes).by_bucket(BUCKETS))
        )
    return postings.filter(isin_batched("lexeme", lexemes))


def refresh_index(
    index: DataFrame, upserted_calls: DataFrame, analyzer: Analyzer, persist: PersistFn
) -> DataFrame:
    """Return the index with the rows for ``upserted_calls`` rebuilt. No other calls are read."""
    upserted_ids = upserted_calls.selectExpr("id AS call_id")
    return replace_rows(
        index.drop(BUCKET), upserted_ids, index_calls(upserted_calls, analyzer, persist)
    )


def vocabulary(calls: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER) -> DataFrame:
    """Return every searchable token with its lexeme (null for stop words), occurrence count and call count."""
    # Append each call's distinct tokens to its token array so that two plain counts replace a distinct count per token.
    counts = (
        _tokenize_calls(calls)
        .selectExpr(
            "size(tokens) AS in_text",
            "posexplode(concat(tokens, array_distinct(tokens))) AS (place, token)",
        )
        .groupBy("token")
        .agg(
            expr("count_if(place < in_text) AS occurrences"),
            expr("count_if(place >= in_text) AS call_count"),
        )
    )
    return counts.select(
        "token",
        analyzer.lexeme(col("token")).alias("lexeme"),
        "occurrences",
        "call_count",
    )
