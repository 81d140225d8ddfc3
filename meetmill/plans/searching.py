"""Full-text search over a call store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meetmill.functions.analyzers import serialize_analyzer
from meetmill.functions.lexemes import Analyzer
from meetmill.operators.search import Clause, prepare_search, rank_calls
from meetmill.operators.search_index import index_rows
from meetmill.session import scratch_tables
from meetmill.sources.store import SEARCH_INDEX, CallStore


def search_store(
    store: CallStore,
    query: str | Sequence[Clause],
    limit: int = 20,
    analyzer: Analyzer | None = None,
) -> DataFrame:
    """Return the top-ranked matches using the store's search index and analyzer.

    Falls back to scanning the calls if the store has no index or a different ``analyzer`` is requested.
    """
    store_analyzer = store.analyzer
    analyzer = analyzer or store_analyzer
    calls = store.calls(derived=True)
    search = prepare_search(store.spark, query, analyzer)
    if store.has_index and serialize_analyzer(analyzer) == serialize_analyzer(
        store_analyzer
    ):
        return rank_calls(
            store.read(SEARCH_INDEX), calls, search, limit, store.calls_among
        )
    with scratch_tables(store.spark) as persist:
        return rank_calls(
            persist(index_rows(calls, analyzer, search.lexemes)),
            calls,
            search,
            limit,
            store.calls_among,
        )
