"""A container for the calls table and its five child tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from meetmill.schemas import CALL_TABLES

CALLS_TABLE, *CHILD_TABLES = CALL_TABLES


def get_call_id_column(table_name: str) -> str:
    """Return the name of the call id column in the given table."""
    return "id" if table_name == CALLS_TABLE else "call_id"


class CallTables(NamedTuple):
    calls: DataFrame
    participants: DataFrame
    topics: DataFrame
    takeaways: DataFrame
    next_steps: DataFrame
    questions: DataFrame

    @classmethod
    def from_names(cls, get_table: Callable[[str], DataFrame]) -> CallTables:
        return cls(*map(get_table, CALL_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(CALL_TABLES, self))

    def children(self) -> dict[str, DataFrame]:
        return dict(zip(CHILD_TABLES, self[1:]))
