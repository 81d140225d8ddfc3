"""DuckDB SQL equivalents of the queries in :mod:`meetmill.queries.analytics`."""

from meetmill.queries.common_sql import (
    EXTRACTED_CALLS,
    select_top_n,
    parse_integer_id,
    json_value,
)

_LISTED = "id, title, call_date, duration_minutes, host_name, status"
_MONTH = "date_trunc('month', call_date)::DATE"
_TOTAL = "sum(duration_minutes)::BIGINT AS total_duration"

BASIC_STATS = f"""
SELECT count(*) AS total_calls, {_TOTAL}, avg(duration_minutes) AS avg_duration,
       count(DISTINCT host_name) AS unique_hosts, count(DISTINCT company_domain) AS unique_companies,
       count(DISTINCT participants_data) AS unique_participants
FROM {EXTRACTED_CALLS}"""

DURATION_DISTRIBUTION = f"""
SELECT count(*) FILTER (duration_minutes < 10) AS short_calls,
       count(*) FILTER (duration_minutes BETWEEN 10 AND 30) AS medium_calls,
       count(*) FILTER (duration_minutes > 30) AS long_calls,
       min(duration_minutes) AS min_duration, max(duration_minutes) AS max_duration
FROM {EXTRACTED_CALLS}"""

HOST_STATISTICS = f"""
SELECT host_name, count(*) AS total_calls, {_TOTAL}, avg(duration_minutes) AS avg_duration,
       avg(participant_count) AS avg_participants, min(call_date) AS first_call, max(call_date) AS last_call,
       count(DISTINCT company_domain) AS unique_companies
FROM {EXTRACTED_CALLS} WHERE host_name IS NOT NULL GROUP BY ALL"""

TOP_HOSTS = select_top_n(
    f"""SELECT host_name, total_calls AS call_count, total_duration, avg_duration, avg_participants
        FROM ({HOST_STATISTICS})""",
    "call_count DESC, host_name",
    10,
)

COMPANY_STATISTICS = f"""
SELECT company_domain, count(*) AS total_calls, {_TOTAL}, avg(duration_minutes) AS avg_duration,
       count(DISTINCT host_name) AS unique_hosts, min(call_date) AS first_call, max(call_date) AS last_call
FROM {EXTRACTED_CALLS} WHERE company_domain IS NOT NULL GROUP BY ALL"""

MONTHLY_ACTIVITY = f"""
SELECT {_MONTH} AS month, row_number() OVER (ORDER BY {_MONTH} DESC)::INT AS place,
       count(*) AS call_count, {_TOTAL}, count(DISTINCT host_name) AS unique_hosts
FROM {EXTRACTED_CALLS} GROUP BY 1 QUALIFY place <= 12"""

MONTHLY_CALL_STATS = f"""
SELECT {_MONTH} AS month, count(*) AS total_calls, avg(duration_minutes) AS avg_duration_minutes,
       avg(participant_count) AS avg_participants, count(DISTINCT host_name) AS unique_hosts,
       count(DISTINCT company_domain) AS unique_companies
FROM {EXTRACTED_CALLS} GROUP BY ALL ORDER BY month DESC"""

PARTICIPANT_ACTIVITY = f"""
SELECT name, count(*) AS call_count, count(*) FILTER (is_host) AS hosted_calls,
       min(call_date) AS first_call, max(call_date) AS last_call, avg(duration_minutes) AS avg_call_duration
FROM call_participants JOIN {EXTRACTED_CALLS} ON id = call_id GROUP BY ALL"""

TOP_PARTICIPANTS = select_top_n(
    f"SELECT * EXCLUDE (first_call, last_call) FROM ({PARTICIPANT_ACTIVITY})",
    "call_count DESC, name",
    10,
)

QUESTIONS_BY_PARTICIPANT = f"""
SELECT name, count(DISTINCT id) AS calls_joined, count(q.call_id) AS questions_asked,
       count(DISTINCT q.call_id) AS calls_with_questions, questions_asked / calls_joined AS questions_per_call
FROM call_participants p
JOIN {EXTRACTED_CALLS} ON id = p.call_id
LEFT JOIN call_questions q ON q.call_id = p.call_id AND q.speaker_id = p.speaker_id
GROUP BY name"""

TOPIC_FREQUENCY = f"""
SELECT title, count(*) AS frequency, count(DISTINCT call_id) AS unique_calls,
       avg(nullif(len(points), 0)) AS avg_points_per_topic
FROM call_topics SEMI JOIN {EXTRACTED_CALLS} ON id = call_id GROUP BY ALL"""

TOP_TOPICS = select_top_n(
    f"SELECT * RENAME (avg_points_per_topic AS avg_points) FROM ({TOPIC_FREQUENCY})",
    "frequency DESC, title",
    10,
)


def _most_frequent_sql(table: str, column: str) -> str:
    counts = f"""
        SELECT {column}, count(*) AS frequency, count(DISTINCT call_id) AS unique_calls, max(call_date) AS last_call
        FROM {table} JOIN {EXTRACTED_CALLS} ON id = call_id GROUP BY ALL"""
    return select_top_n(counts, f"frequency DESC, {column}", 10)


FREQUENT_TAKEAWAYS = _most_frequent_sql("call_takeaways", "takeaway")
FREQUENT_NEXT_STEPS = _most_frequent_sql("call_next_steps", "step")

CALLS_IN_RANGE = f"SELECT {_LISTED} FROM {EXTRACTED_CALLS} WHERE year(call_date) = 2024"


def joined_summary_sql(condition: str) -> str:
    """Build the weighted period summary query by explicitly joining each call's participants with all its topics."""
    return f"""
    WITH paired AS (
        SELECT c.id, c.duration_minutes, c.host_name, c.company_domain, p.name, t.title
        FROM {EXTRACTED_CALLS} c
        LEFT JOIN call_participants p ON p.call_id = c.id
        LEFT JOIN call_topics t ON t.call_id = c.id
        WHERE {condition}
    )
    SELECT * FROM (
        SELECT count(DISTINCT id) AS total_calls, sum(duration_minutes)::BIGINT AS total_duration_minutes,
               avg(duration_minutes) AS avg_duration_minutes, count(DISTINCT name) AS unique_participants,
               count(DISTINCT host_name) AS unique_hosts, count(DISTINCT company_domain) AS unique_companies,
               {_mode_sql("host_name", "paired")} AS most_active_host,
               {_mode_sql("title", "paired")} AS most_discussed_topic
        FROM paired
    ) WHERE most_active_host IS NOT NULL AND most_discussed_topic IS NOT NULL"""


def _mode_sql(column: str, table: str) -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


CALLS_SUMMARY = joined_summary_sql("year(call_date) = 2024")

CALLS_SUMMARY_PER_CALL = f"""
WITH calls AS (SELECT * FROM {EXTRACTED_CALLS} WHERE year(call_date) = 2024),
     topics AS (SELECT * FROM call_topics SEMI JOIN calls ON id = call_id)
SELECT count(*) AS total_calls, sum(duration_minutes)::BIGINT AS total_duration_minutes,
       avg(duration_minutes) AS avg_duration_minutes,
       (SELECT count(DISTINCT name) FROM call_participants SEMI JOIN calls ON id = call_id) AS unique_participants,
       count(DISTINCT host_name) AS unique_hosts, count(DISTINCT company_domain) AS unique_companies,
       {_mode_sql("host_name", "calls")} AS most_active_host, {_mode_sql("title", "topics")} AS most_discussed_topic
FROM calls"""

CALL_CHILD_COUNTS = f"""
SELECT c.id, c.title, c.host_name, count(DISTINCT p.n) AS participant_rows, count(DISTINCT t.n) AS topic_rows,
       count(p.n) AS joined_participants, count(t.n) AS joined_topics
FROM {EXTRACTED_CALLS} c
LEFT JOIN (SELECT call_id, row_number() OVER () AS n FROM call_participants) p ON p.call_id = c.id
LEFT JOIN (SELECT call_id, row_number() OVER () AS n FROM call_topics) t ON t.call_id = c.id
GROUP BY ALL"""

ACTIVITY_PATTERNS = f"""
SELECT company_domain, isodow(call_date)::INT AS weekday, count(*) AS call_count, {_TOTAL},
       count(*) / sum(count(*)) OVER (PARTITION BY company_domain) AS call_share
FROM {EXTRACTED_CALLS} WHERE company_domain IS NOT NULL GROUP BY 1, 2"""

DURATION_TREND = f"""
WITH months AS (
    SELECT company_domain, {_MONTH} AS month, count(*) AS timed_calls, avg(duration_minutes) AS avg_duration,
           median(duration_minutes)::DOUBLE AS median_duration
    FROM {EXTRACTED_CALLS} WHERE company_domain IS NOT NULL AND duration_minutes IS NOT NULL GROUP BY ALL
)
SELECT m.*, earlier.avg_duration AS previous_avg_duration
FROM months m
LEFT JOIN months earlier ON earlier.company_domain = m.company_domain AND earlier.month = m.month - INTERVAL 1 MONTH"""


def _raw_field_sql(path: str) -> str:
    return f"coalesce({json_value('try_cast(raw_data AS JSON)', path, 'VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')}, '')"


QUERY_RAW_JSON_FIELDS = f"""
SELECT {_raw_field_sql(".crm.stage")} AS crm_stage, {_raw_field_sql(".tags[0]")} AS first_tag, count(*) AS call_count, {_TOTAL}
FROM stored_calls GROUP BY ALL"""

LOOKUP_CALLS_BY_ID = f"""
SELECT DISTINCT m.call_id, c.id IS NOT NULL AS found, c.*
FROM call_manifest m LEFT JOIN (SELECT {_LISTED} FROM stored_calls) c ON c.id = {parse_integer_id("m.call_id")}
WHERE m.call_id IS NOT NULL"""

RECENT_CALLS = f"SELECT {_LISTED} FROM stored_calls WHERE call_date >= DATE '2025-06-01' ORDER BY call_date DESC, id"

EXPIRED_CALLS = (
    f"SELECT {_LISTED} FROM stored_calls WHERE call_date < DATE '2024-07-01'"
)

LIST_CALLS_PAGE = f"""
SELECT place, if(place > 100, 100, 0) AS page_offset, {_LISTED}
FROM ({select_top_n("FROM stored_calls", "call_date DESC, id", 200)})"""
