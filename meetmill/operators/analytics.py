"""Statistics over extracted calls: overall totals and metrics per host, company, month, participant and topic.

Every metric is a plain aggregate, so hot keys (a busy host, or an assistant that joins every call) are partially
aggregated before the shuffle. Strings are compared exactly, and every ranking breaks ties by its grouping key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    nullifzero,
    zeroifnull,
)

from meetmill.functions.dates import truncate_to_month
from meetmill.operators.common import filter_extracted, top_n, join_extracted_calls
from meetmill.tables import CallTables

# Calls below the first threshold are short and calls above the second are long.
SHORT_CALL_THRESHOLD_MINUTES = 10
LONG_CALL_THRESHOLD_MINUTES = 30


def _duration_aggregates() -> list[Column]:
    return [
        F.sum("duration_minutes").alias("total_duration"),
        avg("duration_minutes").alias("avg_duration"),
    ]


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("call_date").alias("first_call"),
        F.max("call_date").alias("last_call"),
    ]


def basic_stats(calls: DataFrame) -> DataFrame:
    """Return one row of summary metrics. ``unique_participants`` counts distinct participant lists, not people."""
    return filter_extracted(calls).agg(
        count("*").alias("total_calls"),
        *_duration_aggregates(),
        count_distinct("host_name").alias("unique_hosts"),
        count_distinct("company_domain").alias("unique_companies"),
        count_distinct("participants_data").alias("unique_participants"),
    )


def duration_distribution(calls: DataFrame) -> DataFrame:
    """Return one row with the counts of short, medium and long calls, and the minimum and maximum duration."""
    minutes = col("duration_minutes")
    return filter_extracted(calls).agg(
        count_if(minutes < SHORT_CALL_THRESHOLD_MINUTES).alias("short_calls"),
        count_if(
            minutes.between(SHORT_CALL_THRESHOLD_MINUTES, LONG_CALL_THRESHOLD_MINUTES)
        ).alias("medium_calls"),
        count_if(minutes > LONG_CALL_THRESHOLD_MINUTES).alias("long_calls"),
        F.min(minutes).alias("min_duration"),
        F.max(minutes).alias("max_duration"),
    )


def host_statistics(calls: DataFrame, host_name: str | None = None) -> DataFrame:
    """Aggregate call metrics per host, optionally filtered to ``host_name``."""
    return (
        filter_extracted(calls)
        .filter(_matches_or_not_null("host_name", host_name))
        .groupBy("host_name")
        .agg(
            count("*").alias("total_calls"),
            *_duration_aggregates(),
            avg("participant_count").alias("avg_participants"),
            *_date_range_aggregates(),
            count_distinct("company_domain").alias("unique_companies"),
        )
    )


def company_statistics(
    calls: DataFrame, company_domain: str | None = None
) -> DataFrame:
    """Aggregate call metrics per company domain, optionally filtered to ``company_domain``."""
    return (
        filter_extracted(calls)
        .filter(_matches_or_not_null("company_domain", company_domain))
        .groupBy("company_domain")
        .agg(
            count("*").alias("total_calls"),
            *_duration_aggregates(),
            count_distinct("host_name").alias("unique_hosts"),
            *_date_range_aggregates(),
        )
    )


def _matches_or_not_null(column: str, value: str | None) -> Column:
    return col(column).isNotNull() if value is None else col(column) == value


def top_hosts(calls: DataFrame, limit: int = 10) -> DataFrame:
    hosts = host_statistics(calls).selectExpr(
        "host_name",
        "total_calls AS call_count",
        "total_duration",
        "avg_duration",
        "avg_participants",
    )
    return top_n(hosts, limit, desc("call_count"), "host_name")


def monthly_call_stats(calls: DataFrame) -> DataFrame:
    """Return call, host and company counts and per-call averages for each month with calls, newest first."""
    return (
        filter_extracted(calls)
        .groupBy(truncate_to_month("call_date").alias("month"))
        .agg(
            count("*").alias("total_calls"),
            avg("duration_minutes").alias("avg_duration_minutes"),
            avg("participant_count").alias("avg_participants"),
            count_distinct("host_name").alias("unique_hosts"),
            count_distinct("company_domain").alias("unique_companies"),
        )
        .orderBy(desc("month"))
    )


def monthly_activity(calls: DataFrame, months: int = 12) -> DataFrame:
    """Return the call count, total duration and distinct host count for the most recent months with calls."""
    activity = (
        filter_extracted(calls)
        .groupBy(truncate_to_month("call_date").alias("month"))
        .agg(
            count("*").alias("call_count"),
            F.sum("duration_minutes").alias("total_duration"),
            count_distinct("host_name").alias("unique_hosts"),
        )
    )
    return top_n(activity, months, desc("month")).select(
        "month", "place", "call_count", "total_duration", "unique_hosts"
    )


def participant_activity(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Aggregate call activity per participant name. A name with two speaker labels in one call is counted twice."""
    return (
        join_extracted_calls(participants, calls, "call_date", "duration_minutes")
        .groupBy("name")
        .agg(
            count("*").alias("call_count"),
            count_if("is_host").alias("hosted_calls"),
            *_date_range_aggregates(),
            avg("duration_minutes").alias("avg_call_duration"),
        )
    )


def participation_by_company(tables: CallTables) -> DataFrame:
    """Count extracted calls and their participant, topic and question rows per company.

    ``largest_roster`` is the maximum participant count of a single call. Every step except the final aggregation is
    keyed by call ID, so if the tables are bucketed by it, only the partial company totals are shuffled.
    """
    calls = filter_extracted(tables.calls).selectExpr("id AS call_id", "company_domain")
    child_tables = ("participants", "topics", "questions")
    for table in child_tables:
        calls = calls.join(
            getattr(tables, table).groupBy("call_id").agg(count("*").alias(table)),
            "call_id",
            "left",
        )
    return (
        calls.fillna(0, child_tables)
        .groupBy("company_domain")
        .agg(
            count("*").alias("call_count"),
            *(F.sum(table).alias(table) for table in child_tables),
            F.max("participants").alias("largest_roster"),
        )
    )


def top_participants(
    calls: DataFrame, participants: DataFrame, limit: int = 10
) -> DataFrame:
    activity = participant_activity(calls, participants).drop("first_call", "last_call")
    return top_n(activity, limit, desc("call_count"), "name")


def topic_frequency(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Count occurrences of each topic. Occurrences without points are excluded from the average point count."""
    point_count = nullifzero(array_size("points"))
    per_call = topics.groupBy("call_id", "title").agg(
        count("*").alias("mentions"),
        F.sum(point_count).alias("points"),
        count(point_count).alias("with_points"),
    )
    return (
        join_extracted_calls(per_call, calls)
        .groupBy("title")
        .agg(
            *_frequency_aggregates(),
            (F.sum("points") / F.sum("with_points")).alias("avg_points_per_topic"),
        )
    )


def _frequency_aggregates() -> list[Column]:
    return [F.sum("mentions").alias("frequency"), count("*").alias("unique_calls")]


def top_topics(calls: DataFrame, topics: DataFrame, limit: int = 10) -> DataFrame:
    frequency = topic_frequency(calls, topics).withColumnRenamed(
        "avg_points_per_topic", "avg_points"
    )
    return top_n(frequency, limit, desc("frequency"), "title")


def frequent_texts(
    calls: DataFrame, child_df: DataFrame, column: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent values of a child table's text ``column``, such as takeaways or next steps."""
    per_call = child_df.groupBy("call_id", column).agg(count("*").alias("mentions"))
    with_call_date = join_extracted_calls(per_call, calls, "call_date")
    counts = with_call_date.groupBy(column).agg(
        *_frequency_aggregates(), F.max("call_date").alias("last_call")
    )
    return top_n(counts, limit, desc("frequency"), column)


def questions_by_participant(
    calls: DataFrame, participants: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count questions per participant name, excluding questions with no matching participant."""
    question_counts = questions.groupBy("call_id", "speaker_id").agg(
        count("*").alias("asked")
    )
    per_call = (
        participants.join(question_counts, ["call_id", "speaker_id"], "left")
        .groupBy("name", "call_id")
        .agg(F.sum("asked").alias("asked"))
    )
    return (
        join_extracted_calls(per_call, calls)
        .groupBy("name")
        .agg(
            count("*").alias("calls_joined"),
            zeroifnull(F.sum("asked")).alias("questions_asked"),
            count("asked").alias("calls_with_questions"),
        )
        .withColumn("questions_per_call", col("questions_asked") / col("calls_joined"))
    )
