"""Reports, exports and SQL queries over the stored calls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meetmill.operators import reports
from meetmill.operators.listing import LISTED_COLUMNS
from meetmill.plans import catalog
from meetmill.plans.reporting import DEFAULT_EXPORT_LIMIT, export_calls, write_report
from meetmill.session import new_temp_path
from meetmill.sources.datasets import save_json
from meetmill.sources.parquet import read_call_tables, read_calls, read_tables

PERIOD_COMPARISON = """
    SELECT 'all' AS period, * FROM calls_summary()
    UNION ALL SELECT 'from', * FROM calls_summary(DATE '2025-01-01')
    UNION ALL SELECT 'until', * FROM calls_summary(end_date => DATE '2023-12-31')
    UNION ALL SELECT 'year', * FROM calls_summary(DATE '2024-01-01', DATE '2024-12-31')
    UNION ALL SELECT 'reversed', * FROM calls_summary(DATE '2024-12-31', DATE '2024-01-01')
"""

COMPANY_CONTACTS = """
    WITH contacts AS (
        SELECT name, count(*) AS company_calls
        FROM calls JOIN (SELECT DISTINCT call_id, name FROM call_participants) ON id = call_id
        WHERE status = 'extracted' AND company_domain = :domain AND call_date >= :since
        GROUP BY name
    )
    SELECT name, company_calls, call_count, last_call
    FROM contacts JOIN participant_activity USING (name)
"""


def analytics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_format: str = "json",
) -> DataFrame:
    """Write the six dashboard query results as one report and return its metrics."""
    report_dir = output_dir or new_temp_path(spark, "reports")
    return reports.report_metrics(
        write_report(read_call_tables(spark, data_dir), report_dir, report_format)
    )


def dashboard_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's headline metrics and chart series as JSON."""
    series = reports.dashboard_series(
        *read_tables(spark, data_dir, "stored_calls", "call_topics")
    )
    return save_json(
        series, f"{output_dir or new_temp_path(spark, 'reports')}/dashboard"
    )


def export_calls_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = DEFAULT_EXPORT_LIMIT,
) -> DataFrame:
    """Export the most recent calls as JSON and return the main columns read back from the export."""
    exported_df = export_calls(
        read_calls(spark, data_dir),
        output_dir or new_temp_path(spark, "export"),
        "json",
        limit,
    )
    return exported_df.selectExpr(
        *LISTED_COLUMNS,
        "extracted_at",
        "participants_data.name AS participant_names",
        "transcript_data.transcript_text",
    )


def export_calls_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = DEFAULT_EXPORT_LIMIT,
) -> DataFrame:
    """Export the most recent calls as CSV and return the main columns read back from the export."""
    exported_df = export_calls(
        read_calls(spark, data_dir),
        output_dir or new_temp_path(spark, "export"),
        "csv",
        limit,
    )
    return exported_df.selectExpr(
        *LISTED_COLUMNS, "raw_data", "array_size(participants_data) AS roster_size"
    )


def sql_calls_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare periods by calling the ``calls_summary`` table function from SQL."""
    catalog.register_tables(read_call_tables(spark, data_dir))
    return catalog.run_sql(spark, PERIOD_COMPARISON)


def sql_view_query(
    spark: SparkSession,
    data_dir: str,
    domain: str = "brumavel.example",
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """List participants in a company's calls since a date, using a parameterised query over the tables and a view."""
    catalog.register_tables(read_call_tables(spark, data_dir))
    return catalog.run_sql(spark, COMPANY_CONTACTS, {"domain": domain, "since": since})
