"""Period summaries and per-call participant and topic counts.

Joining calls to both child tables fans out to one row per participant-topic pair, which inflates aggregates.
This module can reproduce those inflated figures using weights, without materializing the duplicate rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from meetmill.operators.common import filter_extracted, join_aggregates, union_all
from meetmill.operators.listing import filter_by_date_range
from meetmill.tables import CallTables


def calls_in_range(
    calls: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return extracted calls within an inclusive date range. Both bounds are optional."""
    return filter_by_date_range(filter_extracted(calls), start, end)


def _with_row_count(calls: DataFrame, children: DataFrame, name: str) -> DataFrame:
    counts = children.groupBy(col("call_id").alias("id")).agg(count("*").alias(name))
    return calls.join(counts, "id", "left").withColumn(name, zeroifnull(name))


def _at_least_one(count_column: str) -> Column:
    return greatest(count_column, lit(1))


def with_child_counts(
    calls: DataFrame, participants: DataFrame, topics: DataFrame
) -> DataFrame:
    """Add each call's actual participant and topic counts, and the counts after join fan-out."""
    calls_with_counts = _with_row_count(
        _with_row_count(calls, participants, "participant_rows"), topics, "topic_rows"
    )
    return calls_with_counts.withColumns(
        {
            "joined_participants": col("participant_rows")
            * _at_least_one("topic_rows"),
            "joined_topics": col("topic_rows") * _at_least_one("participant_rows"),
        }
    )


def period_summary(
    tables: CallTables,
    start: date | None = None,
    end: date | None = None,
    weighted: bool = True,
) -> DataFrame:
    """Compute a period's totals, distinct counts, most active host and most discussed topic.

    With ``weighted``, a call counts once per participant-topic pair, which greatly inflates minutes, and a period
    with no host or no topic returns no row. Pass ``weighted=False`` for accurate figures and exactly one row.
    """
    calls = calls_in_range(tables.calls, start, end).select(
        "id", "host_name", "company_domain", "duration_minutes"
    )
    if weighted:
        calls = with_child_counts(calls, tables.participants, tables.topics)
    topic_weight = _at_least_one("participant_rows") if weighted else lit(1)
    call_weight = topic_weight * _at_least_one("topic_rows") if weighted else lit(1)
    calls = calls.withColumnRenamed("id", "call_id")

    # Union hosts, companies, participants and topics as (kind, label) rows to aggregate them in one shuffle.
    minutes = col("duration_minutes")
    labeled_rows = union_all(
        [
            calls.select(
                *_label("host", "host_name"),
                call_weight.alias("score"),
                lit(1).alias("calls"),
                (call_weight * minutes).alias("minutes"),
                when(minutes.isNotNull(), call_weight).alias("timed"),
            ),
            calls.select(*_label("company", "company_domain")),
            tables.participants.join(calls, "call_id", "left_semi").select(
                *_label("person", "name")
            ),
            join_aggregates(tables.topics, calls, ["call_id"]).select(
                *_label("topic", "title"), topic_weight.alias("score")
            ),
        ]
    )
    label_totals = labeled_rows.groupBy("kind", "label").agg(
        *(F.sum(name).alias(name) for name in ("score", "calls", "minutes", "timed"))
    )
    summary = label_totals.agg(
        zeroifnull(F.sum("calls")).alias("total_calls"),
        F.sum("minutes").alias("total_duration_minutes"),
        (F.sum("minutes") / F.sum("timed")).alias("avg_duration_minutes"),
        count_if(_has_label_kind("person")).alias("unique_participants"),
        count_if(_has_label_kind("host")).alias("unique_hosts"),
        count_if(_has_label_kind("company")).alias("unique_companies"),
        _top_label("host").alias("most_active_host"),
        _top_label("topic").alias("most_discussed_topic"),
    )
    return (
        summary.dropna(subset=["most_active_host", "most_discussed_topic"])
        if weighted
        else summary
    )


def _label(kind: str, column: str) -> list[Column]:
    return [lit(kind).alias("kind"), col(column).alias("label")]


def _has_label_kind(kind: str) -> Column:
    return (col("kind") == kind) & col("label").isNotNull()


def _top_label(kind: str) -> Column:
    return min_by("label", when(_has_label_kind(kind), struct(-col("score"), "label")))
