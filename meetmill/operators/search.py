"""Match and rank calls using the full-text index.

Searches filter on their rarest lexemes first to reduce the rows shuffled for common lexemes. Ranking uses the
frequencies stored in the index and computes proximity only for calls that a stored upper bound cannot prune.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    desc,
    expr,
    lit,
    transform,
    when,
    zeroifnull,
)

from meetmill.functions import scores
from meetmill.functions.lexemes import DEFAULT_ANALYZER, Analyzer, tokenize
from meetmill.functions.lists import coalesce_array
from meetmill.operators.common import evaluate_once, top_n
from meetmill.operators.keys import FewKeys, Keys, isin_batched, build_key_set
from meetmill.operators.listing import newest_first
from meetmill.operators.search_index import lexeme_occurrences, lookup_postings
from meetmill.session import PersistFn, scratch_tables

SCORE_DECIMALS = 6
# Number of highest-bound candidates scored per requested result to set the pruning threshold for proximity ranking.
CANDIDATES_PER_RESULT = 5

# The (lexeme, position) pairs of a phrase. A single term is a phrase of length one.
Phrase = tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class Clause:
    """A query clause matching calls that contain all ``terms`` and ``phrases`` and nothing in ``excluded``."""

    terms: Sequence[str] = ()
    phrases: Sequence[str] = ()
    excluded: Sequence[str] = ()


@dataclass(frozen=True)
class SearchQuery:
    """An analyzed query: clauses combined with OR, each a pair of required and excluded phrases."""

    clauses: tuple[tuple[list[Phrase], list[Phrase]], ...]

    @property
    def wanted(self) -> list[str]:
        return sorted(
            {
                lexeme
                for required, _ in self.clauses
                for phrase in required
                for lexeme, _ in phrase
            }
        )

    @property
    def lexemes(self) -> list[str]:
        return sorted(
            {
                lexeme
                for clause in self.clauses
                for phrases in clause
                for phrase in phrases
                for lexeme, _ in phrase
            }
        )

    @property
    def matches_without_hits(self) -> bool:
        return any(excluded and not required for required, excluded in self.clauses)

    @property
    def by_proximity(self) -> bool:
        return len(self.clauses) == 1 and len(self.wanted) > 1

    def column_of(self, lexeme: str) -> str:
        return f"frequency_{self.lexemes.index(lexeme)}"


def prepare_search(
    spark: SparkSession,
    query: str | Sequence[Clause],
    analyzer: Analyzer = DEFAULT_ANALYZER,
) -> SearchQuery:
    """Analyze a query with the same expression used for indexing. A plain string query requires all of its terms."""
    clauses = [Clause(terms=[query])] if isinstance(query, str) else query
    texts = [
        text
        for clause in clauses
        for text in (*clause.terms, *clause.phrases, *clause.excluded)
    ]
    analysis = transform(
        lit(texts).cast("array<string>"),
        lambda text: lexeme_occurrences(tokenize(text), analyzer),
    )
    [(results,)] = spark.sql("VALUES (0)").select(analysis).collect()
    phrase_by_text = {
        text: tuple(map(tuple, hits)) for text, hits in zip(texts, results)
    }

    def get_phrases(query_texts: Sequence[str]) -> list[Phrase]:
        return [phrase_by_text[text] for text in query_texts if phrase_by_text[text]]

    def get_required_phrases(clause: Clause) -> list[Phrase]:
        return [
            (term,) for terms in get_phrases(clause.terms) for term in terms
        ] + get_phrases(clause.phrases)

    return SearchQuery(
        tuple(
            (get_required_phrases(clause), get_phrases(clause.excluded))
            for clause in clauses
        )
    )


def _candidates(index: DataFrame, query: SearchQuery) -> Keys | None:
    """Return the IDs of calls containing any clause's rarest required lexeme, or None if this cannot prune anything."""
    if query.matches_without_hits or len(query.lexemes) < 2:
        return None
    doc_counts = Counter(
        dict(lookup_postings(index, query.wanted).groupBy("lexeme").count().collect())
    )
    required_lexemes = (
        [lexeme for phrase in required for lexeme, _ in phrase]
        for required, _ in query.clauses
    )
    rarest = {
        min(lexemes, key=doc_counts.__getitem__)
        for lexemes in required_lexemes
        if lexemes
    }
    if len(rarest) == len(query.lexemes):
        return None
    return build_key_set(
        lookup_postings(index, rarest),
        "call_id",
        sum(doc_counts[lexeme] for lexeme in rarest),
    )


def _contains_phrase(phrase: Phrase, query: SearchQuery) -> Column:
    def get_start_positions(lexeme: str, offset: int) -> Column:
        return transform(
            F.filter("hits", lambda hit: hit["lexeme"] == lexeme),
            lambda hit: hit["position"] - offset,
        )

    if len(phrase) == 1:
        return col(query.column_of(phrase[0][0])).isNotNull()
    return (
        array_size(
            reduce(array_intersect, (get_start_positions(*term) for term in phrase))
        )
        > 0
    )


def _find_matches(
    postings: DataFrame, calls: DataFrame, query: SearchQuery
) -> DataFrame:
    """Return the matching calls, given the postings for the query's lexemes.

    Each row has ``id``, ``call_date``, ``first_clause``, a frequency per lexeme, and all ``hits`` in text order.
    Positions are neither read nor shuffled unless a phrase or a downstream step needs the hits.
    """
    frequencies = {
        query.column_of(lexeme): when(col("lexeme") == lexeme, col("frequency"))
        for lexeme in query.lexemes
    }
    if len(frequencies) == 1:
        call_hits = postings.withColumns(
            {**frequencies, "hits": expr(scores.hits_sql())}
        )
    else:
        # Each group has at most one row per query lexeme.
        call_hits = postings.groupBy("call_id", "call_date").agg(
            expr(f"sort_array(flatten(collect_list({scores.hits_sql()}))) AS hits"),
            *(F.max(value).alias(name) for name, value in frequencies.items()),
        )
    call_hits = call_hits.withColumnRenamed("call_id", "id")
    if query.matches_without_hits:
        call_hits = calls.select("id", "call_date").join(
            call_hits.drop("call_date"), "id", "left"
        )
        call_hits = call_hits.withColumn("hits", coalesce_array("hits"))
    first_clause = when(lit(False), 0)
    for clause_number, (required, excluded) in enumerate(query.clauses, start=1):
        conditions = [
            *(_contains_phrase(phrase, query) for phrase in required),
            *(~_contains_phrase(phrase, query) for phrase in excluded),
        ]
        if conditions:
            first_clause = first_clause.when(reduce(and_, conditions), clause_number)
    return call_hits.withColumn("first_clause", evaluate_once(first_clause)).dropna(
        subset="first_clause"
    )


def match_calls(index: DataFrame, calls: DataFrame, query: SearchQuery) -> DataFrame:
    """Return all matching calls, each with the number of its first matching clause. An empty query matches nothing.

    ``index`` holds the calls' index rows and is scanned several times, so it should be materialized.
    """
    postings = lookup_postings(index, query.lexemes)
    titles = calls.select("id", "title")
    if candidates := _candidates(index, query):
        postings = candidates.pick(postings, "call_id")
        titles = candidates.pick(titles, "id")
    return (
        _find_matches(postings, calls, query)
        .join(titles, "id")
        .select("id", "title", "call_date", "first_clause")
    )


def _top_matches(
    postings: DataFrame, calls: DataFrame, query: SearchQuery, limit: int
) -> DataFrame:
    matches = _find_matches(postings, calls, query)
    if query.by_proximity:
        matches = matches.withColumn(
            "hits", F.filter("hits", lambda hit: hit["lexeme"].isin(query.wanted))
        )
        score = scores.proximity_score()
    else:
        total = reduce(
            add,
            (zeroifnull(query.column_of(lexeme)) for lexeme in query.wanted),
            lit(0.0),
        )
        score = total / (scores.SERIES_LIMIT * max(len(query.wanted), 1))
    return (
        matches.select("id", "call_date", F.round(score, SCORE_DECIMALS).alias("score"))
        .orderBy(_rank_order())
        .limit(limit)
    )


def _candidate_keys(
    postings: DataFrame,
    calls: DataFrame,
    query: SearchQuery,
    limit: int,
    persist: PersistFn,
) -> Keys:
    """Return the IDs of calls whose proximity upper bound meets a threshold that ``limit`` matches already reach."""
    bounds = persist(
        postings.filter(isin_batched("lexeme", query.wanted))
        .groupBy("call_id")
        .agg(count("*").alias("lexemes"), scores.proximity_upper_bound().alias("bound"))
        .filter(col("lexemes") == len(query.wanted))
    )
    seed_count = CANDIDATES_PER_RESULT * limit
    seed_keys = build_key_set(
        bounds.orderBy(desc("bound"), "call_id").limit(seed_count),
        "call_id",
        seed_count,
    )
    seed_scores = [
        row["score"]
        for row in _top_matches(
            seed_keys.pick(postings, "call_id"), calls, query, limit
        ).collect()
    ]
    threshold = min(seed_scores, default=0) if len(seed_scores) == limit else 0
    return build_key_set(
        bounds.filter(col("bound") >= threshold - 10**-SCORE_DECIMALS), "call_id"
    )


def _rank_order() -> list[Column]:
    return [desc("score"), *newest_first()]


def rank_calls(
    index: DataFrame,
    calls: DataFrame,
    query: SearchQuery,
    limit: int = 20,
    lookup_calls: Callable[[Keys], DataFrame] | None = None,
) -> DataFrame:
    """Return the top matches by score, breaking ties by recency. See :func:`match_calls` for ``index``.

    A single clause requiring several lexemes is scored by proximity; any other query by term frequency. Ranking and
    tie-breaking use only the index. Only the top results are looked up, using ``lookup_calls`` if provided.
    """
    postings = lookup_postings(index, query.lexemes)
    if candidates := _candidates(index, query):
        postings = candidates.pick(postings, "call_id")
    with scratch_tables(index.sparkSession) as persist:
        if query.by_proximity and not isinstance(candidates, FewKeys):
            postings = _candidate_keys(postings, calls, query, limit, persist).pick(
                lookup_postings(index, query.lexemes), "call_id"
            )
        top_matches = index.sparkSession.createDataFrame(
            _top_matches(postings, calls, query, limit).toArrow()
        )
    top_keys = build_key_set(top_matches, "id", limit)
    titles = (
        lookup_calls(top_keys) if lookup_calls else top_keys.pick(calls, "id")
    ).select("id", "title")
    return top_n(titles.join(top_matches, "id"), limit, *_rank_order())
