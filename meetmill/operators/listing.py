"""Id lookups, date filters and newest-first pagination for calls of any status."""

from datetime import date, timedelta
from operator import ge, le

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from meetmill.functions.text import integer_id
from meetmill.operators.common import top_n
from meetmill.schemas import CALL_MONTH

LISTED_COLUMNS = ("id", "title", "call_date", "duration_minutes", "host_name", "status")


def newest_first() -> list[Column]:
    """Return the sort order for all listings. The id breaks ties, so pages never overlap or skip a call."""
    return [desc("call_date"), asc("id")]


def call_by_id(calls: DataFrame, call_id: int) -> DataFrame:
    return calls.filter(col("id") == call_id)


def lookup_calls(calls: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return one row per distinct string in ``requested_ids.call_id``, with the matching call, if any."""
    ids = requested_ids.select("call_id").dropna().distinct()
    return ids.join(calls, integer_id(col("call_id")) == col("id"), "left").select(
        "call_id", col("id").isNotNull().alias("found"), *calls.columns
    )


def filter_by_date_range(
    calls: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter calls to an inclusive date range. Either bound may be omitted.

    If the store's ``CALL_MONTH`` partition column is present, partitions outside the range are pruned.
    """
    has_month_column = CALL_MONTH in calls.columns
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            calls = calls.filter(compare(col("call_date"), bound))
            calls = (
                calls.filter(compare(col(CALL_MONTH), bound.replace(day=1)))
                if has_month_column
                else calls
            )
    return calls


def recent_calls(calls: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Return calls at most ``days`` days old, including future-dated calls."""
    return filter_by_date_range(calls, start=today - timedelta(days=days)).orderBy(
        *newest_first()
    )


def expired_calls(calls: DataFrame, today: date, days: int) -> DataFrame:
    """Return calls more than ``days`` days old."""
    return filter_by_date_range(calls, end=today - timedelta(days=days + 1))


def list_calls(
    calls: DataFrame, offset: int = 0, page_size: int = 100, pages: int = 1
) -> DataFrame:
    """Return consecutive pages of calls, with each row's overall position as ``place`` and its page offset.

    The cost grows with the offset; use :func:`calls_after` for deep pagination.
    """
    position = col("place")
    page_offset = (position - 1 - (position - 1 - offset) % page_size).alias(
        "page_offset"
    )
    page_rows = top_n(calls, offset + page_size * pages, *newest_first()).filter(
        position > offset
    )
    return page_rows.select("place", page_offset, *calls.columns)


def calls_after(
    calls: DataFrame, call_date: date, call_id: int, page_size: int = 100
) -> DataFrame:
    """Return the page after the given call using keyset pagination, so the cost is independent of its position."""
    return (
        calls.filter(_is_after_cursor(call_date, call_id))
        .orderBy(*newest_first())
        .limit(page_size)
    )


def _is_after_cursor(call_date: date, call_id: int) -> Column:
    date_col = col("call_date")
    return (date_col < call_date) | ((date_col == call_date) & (col("id") > call_id))


def newest_calls(calls: DataFrame, limit: int) -> DataFrame:
    """Return the newest ``limit`` calls with all their columns, using a plain filter on the table.

    Sorting and limiting full rows would shuffle ``limit`` transcripts from every task into a single partition.
    Instead, daily counts determine the cutoff date, and only the ids on that date are sorted.
    """
    if limit <= 0:
        return calls.limit(0)
    running_total = F.sum("count").over(Window.orderBy(desc("call_date")))
    daily_counts = (
        calls.groupBy("call_date").count().withColumn("surplus", running_total - limit)
    )
    cutoff_day = (
        daily_counts.filter(col("surplus") >= 0).orderBy(desc("call_date")).first()
    )
    if cutoff_day is None:
        return calls
    ids = calls.filter(col("call_date") == cutoff_day["call_date"]).select("id")
    cutoff_id = (
        ids.orderBy("id")
        .limit(cutoff_day["count"] - cutoff_day["surplus"])
        .agg(F.max("id"))
        .first()[0]
    )
    return calls.filter(~_is_after_cursor(cutoff_day["call_date"], cutoff_id))
