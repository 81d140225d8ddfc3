"""Statistics, trends and listings over the stored calls."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meetmill.operators import analytics, listing, periods, raw_fields, trends
from meetmill.operators.common import filter_extracted
from meetmill.queries import TODAY
from meetmill.sources.parquet import (
    read_call_tables,
    read_calls,
    read_table,
    read_tables,
)

YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)
CRM_FIELDS = {"crm_stage": "$.crm.stage", "first_tag": "$.tags[0]"}


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for all extracted calls."""
    return analytics.basic_stats(read_calls(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by duration bucket: short, medium or long."""
    return analytics.duration_distribution(read_calls(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by call count."""
    return analytics.top_hosts(read_calls(spark, data_dir))


def host_statistics(
    spark: SparkSession, data_dir: str, host_name: str | None = None
) -> DataFrame:
    """Return call statistics per host, optionally filtered to one host."""
    return analytics.host_statistics(read_calls(spark, data_dir), host_name)


def company_statistics(
    spark: SparkSession, data_dir: str, company_domain: str | None = None
) -> DataFrame:
    """Return call statistics per company domain, optionally filtered to one domain."""
    return analytics.company_statistics(read_calls(spark, data_dir), company_domain)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts, minutes and host counts for the latest twelve months that have calls."""
    return analytics.monthly_activity(read_calls(spark, data_dir))


def monthly_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts, averages, and distinct host and company counts per month."""
    return analytics.monthly_call_stats(read_calls(spark, data_dir))


def _read_calls_and_children(
    spark: SparkSession, data_dir: str, *child_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stored_calls", *child_tables)


def participant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls attended and hosted per participant name."""
    return analytics.participant_activity(
        *_read_calls_and_children(spark, data_dir, "call_participants")
    )


def top_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten participant names by calls attended."""
    return analytics.top_participants(
        *_read_calls_and_children(spark, data_dir, "call_participants")
    )


def questions_by_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate questions by the participant who asked them."""
    return analytics.questions_by_participant(
        *_read_calls_and_children(
            spark, data_dir, "call_participants", "call_questions"
        )
    )


def topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's frequency and average number of discussion points."""
    return analytics.topic_frequency(
        *_read_calls_and_children(spark, data_dir, "call_topics")
    )


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent topics."""
    return analytics.top_topics(
        *_read_calls_and_children(spark, data_dir, "call_topics")
    )


def frequent_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent key takeaways."""
    return analytics.frequent_texts(
        *_read_calls_and_children(spark, data_dir, "call_takeaways"), "takeaway"
    )


def frequent_next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent next steps."""
    return analytics.frequent_texts(
        *_read_calls_and_children(spark, data_dir, "call_next_steps"), "step"
    )


def calls_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
) -> DataFrame:
    """Summarize a date range, weighting each call by its participant and topic counts."""
    return periods.period_summary(read_call_tables(spark, data_dir), start, end)


def calls_summary_per_call(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
) -> DataFrame:
    """Summarize a date range, counting each call once."""
    return periods.period_summary(
        read_call_tables(spark, data_dir), start, end, weighted=False
    )


def call_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participant and topic counts per extracted call, with and without fan-out from joining both tables."""
    calls, participants, topics = _read_calls_and_children(
        spark, data_dir, "call_participants", "call_topics"
    )
    return periods.with_child_counts(
        filter_extracted(calls).select("id", "title", "host_name"), participants, topics
    )


def activity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's call activity by day of the week."""
    return trends.activity_patterns(read_calls(spark, data_dir))


def duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in call duration per company."""
    return trends.duration_trend(read_calls(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate call duration percentiles per company."""
    return trends.approx_duration_percentiles(read_calls(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of hosts, companies and participants, per month and overall."""
    return trends.approx_monthly_reach(
        *_read_calls_and_children(spark, data_dir, "call_participants")
    )


def query_raw_json_fields(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = CRM_FIELDS
) -> DataFrame:
    """Aggregate call counts and minutes by fields available only in the raw JSON."""
    return raw_fields.calls_by_raw_fields(read_calls(spark, data_dir), paths)


def _listed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_calls(spark, data_dir).select(*listing.LISTED_COLUMNS)


def lookup_calls_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored call, if any, for each id in the manifest."""
    return listing.lookup_calls(
        _listed_calls(spark, data_dir), read_table(spark, data_dir, "call_manifest")
    )


def recent_calls(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return calls from the last ``days`` days, newest first."""
    return listing.recent_calls(_listed_calls(spark, data_dir), today, days)


def expired_calls(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 365
) -> DataFrame:
    """Return the calls that the retention policy would delete, as a dry run."""
    return listing.expired_calls(_listed_calls(spark, data_dir), today, days)


def calls_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
) -> DataFrame:
    """Return the extracted calls included in the summary for a date range."""
    return periods.calls_in_range(_listed_calls(spark, data_dir), start, end)


def list_calls_page(
    spark: SparkSession, data_dir: str, offset: int = 0, pages: int = 2
) -> DataFrame:
    """Return calls in pages of 100, newest first."""
    return listing.list_calls(_listed_calls(spark, data_dir), offset, pages=pages)
