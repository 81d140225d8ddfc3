"""DuckDB reference SQL for the queries in :mod:`meetmill.queries.reporting`."""

from meetmill.queries import analytics_sql as analytics
from meetmill.queries.common_sql import EXTRACTED_CALLS, union_all


def _unpivot_metrics(
    section: str, source_sql: str, label_column: str | None, metric_columns: str
) -> str:
    column_names = metric_columns.split()
    return f"""
        SELECT '{section}' AS section, {"place" if label_column else 1} AS place, unnest({column_names}) AS metric,
               {label_column or "NULL"}::VARCHAR AS label, unnest([{", ".join(column_names)}])::DOUBLE AS value
        FROM ({source_sql})"""


_BASIC_METRICS = "total_calls total_duration avg_duration unique_hosts unique_companies unique_participants"
_DURATION_METRICS = "short_calls medium_calls long_calls min_duration max_duration"

ANALYTICS_REPORT = union_all(
    [
        _unpivot_metrics("basic_stats", analytics.BASIC_STATS, None, _BASIC_METRICS),
        _unpivot_metrics(
            "top_hosts",
            analytics.TOP_HOSTS,
            "host_name",
            "call_count total_duration avg_duration avg_participants",
        ),
        _unpivot_metrics(
            "monthly_activity",
            analytics.MONTHLY_ACTIVITY,
            "month",
            "call_count total_duration unique_hosts",
        ),
        _unpivot_metrics(
            "top_topics",
            analytics.TOP_TOPICS,
            "title",
            "frequency unique_calls avg_points",
        ),
        _unpivot_metrics(
            "duration_distribution",
            analytics.DURATION_DISTRIBUTION,
            None,
            _DURATION_METRICS,
        ),
        _unpivot_metrics(
            "top_participants",
            analytics.TOP_PARTICIPANTS,
            "name",
            "call_count hosted_calls avg_call_duration",
        ),
    ]
)


def _unpivot_to_series(series: str, source_sql: str, columns: str) -> str:
    column_names = columns.split()
    return f"""
        SELECT '{series}' AS series, generate_subscripts({column_names}, 1)::INT AS place, unnest({column_names}) AS label,
               unnest([{", ".join(column_names)}]) AS value
        FROM ({source_sql})"""


DASHBOARD_SERIES = union_all(
    [
        _unpivot_to_series(
            "headline",
            analytics.BASIC_STATS,
            "total_calls total_duration unique_participants unique_hosts",
        ),
        f"SELECT 'monthly', place, month::VARCHAR, call_count FROM ({analytics.MONTHLY_ACTIVITY})",
        f"SELECT 'hosts', place, host_name, call_count FROM ({analytics.TOP_HOSTS})",
        f"SELECT 'topics', place, title, frequency FROM ({analytics.TOP_TOPICS})",
        _unpivot_to_series(
            "duration",
            analytics.DURATION_DISTRIBUTION,
            "short_calls medium_calls long_calls",
        ),
    ]
)

_LATEST_CALLS = "(FROM stored_calls ORDER BY call_date DESC, id LIMIT 10000)"

EXPORT_CALLS_JSON = f"""
SELECT id, title, call_date, duration_minutes, host_name, status, extracted_at,
       list_transform(participants_data, lambda p: p.name) AS participant_names, transcript_data.transcript_text
FROM {_LATEST_CALLS}"""

EXPORT_CALLS_CSV = f"""
SELECT id, nullif(title, '') AS title, call_date, duration_minutes, nullif(host_name, '') AS host_name,
       nullif(status, '') AS status, nullif(raw_data, '') AS raw_data, len(participants_data)::INT AS roster_size
FROM {_LATEST_CALLS}"""

_PERIODS = {
    "all": "true",
    "from": "year(call_date) >= 2025",
    "until": "year(call_date) <= 2023",
    "year": "year(call_date) = 2024",
}

SQL_CALLS_SUMMARY = union_all(
    f"SELECT '{period}' AS period, * FROM ({analytics.joined_summary_sql(date_filter)})"
    for period, date_filter in _PERIODS.items()
)

SQL_VIEW_QUERY = f"""
SELECT name,
       count(DISTINCT id) FILTER (company_domain = 'brumavel.example' AND year(call_date) >= 2025) AS company_calls,
       count(*) AS call_count, max(call_date) AS last_call
FROM call_participants JOIN {EXTRACTED_CALLS} ON id = call_id
GROUP BY name HAVING company_calls > 0"""
