"""DuckDB reference SQL for the queries in :mod:`meetmill.queries.upkeep`."""

from meetmill.queries.analytics_sql import (
    LOOKUP_CALLS_BY_ID,
    MONTHLY_CALL_STATS,
    PARTICIPANT_ACTIVITY,
    QUERY_RAW_JSON_FIELDS,
    TOPIC_FREQUENCY,
)
from meetmill.queries.common_sql import EXTRACTED_CALLS, union_all
from meetmill.queries.loading_sql import IMPORTED_CALLS, LATEST_DOCUMENTS

# Child table -> (row count column in stored_calls, text expression that must be non-null).
_CHILD_TABLE_SPECS = {
    "call_participants": ("participant_count", "speaker_id || name"),
    "call_topics": ("topics_count", "title"),
    "call_takeaways": ("key_takeaways_count", "takeaway"),
    "call_next_steps": ("next_steps_count", "step"),
    "call_questions": ("questions_count", "question"),
}
_KEYS = {"stored_calls": "id", **dict.fromkeys(_CHILD_TABLE_SPECS, "call_id")}
_VIEWS = {
    "call_stats": MONTHLY_CALL_STATS,
    "participant_activity": PARTICIPANT_ACTIVITY,
    "topic_frequency": TOPIC_FREQUENCY,
}


def _count_child_rows(table: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE call_id = id)"


CREATE_CALL_STORE = union_all(
    [
        "SELECT 'calls' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM stored_calls",
        *(
            f"SELECT '{table}', 'table', count(*) FROM {table}"
            for table in _CHILD_TABLE_SPECS
        ),
        *(
            f"SELECT '{view}', 'view', count(*) FROM ({view_sql})"
            for view, view_sql in _VIEWS.items()
        ),
    ]
)

ROWS_AND_CALLS = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_calls FROM {table}"
    for table, key in _KEYS.items()
)

APPLY_RETENTION = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(expired) AS rows_removed,
               count(*) - count(expired) AS rows_kept
        FROM {table}
        LEFT JOIN (SELECT id AS expired FROM stored_calls WHERE call_date < DATE '2024-07-01') ON expired = {key}"""
    for table, key in _KEYS.items()
)

DELETE_CALLS_CASCADE = f"""
SELECT id, {", ".join(f"{_count_child_rows(table)} AS {table.removeprefix('call_')}_removed" for table in _CHILD_TABLE_SPECS)}
FROM stored_calls WHERE status = 'test'"""


def _select_duplicates(table: str, key: str) -> str:
    return f"(FROM {table} WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) > 1)"


_VIOLATING_ROWS = {
    ("stored_calls", "duplicate_id"): _select_duplicates("stored_calls", "id"),
    ("stored_calls", "duplicate_uuid"): _select_duplicates("stored_calls", "uuid"),
    (
        "stored_calls",
        "null_required",
    ): "stored_calls WHERE id || url || title || call_date || date_formatted || raw_data IS NULL",
    ("call_participants", "duplicate_speaker"): _select_duplicates(
        "call_participants", "call_id || ' ' || speaker_id"
    ),
    **{
        (table, "orphan"): f"{table} WHERE call_id NOT IN (SELECT id FROM stored_calls)"
        for table in _CHILD_TABLE_SPECS
    },
    **{
        (table, "null_required"): f"{table} WHERE {required_expr} IS NULL"
        for table, (_, required_expr) in _CHILD_TABLE_SPECS.items()
    },
}

INTEGRITY_VIOLATIONS = union_all(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations FROM {violations_sql}"
    for (table, rule), violations_sql in _VIOLATING_ROWS.items()
)

RECONCILE_CHILD_COUNTS = union_all(
    f"""SELECT * FROM (
            SELECT id, '{table}' AS child_table, coalesce({count_column}, 0)::BIGINT AS stored_count,
                   {_count_child_rows(table)} AS actual_count
            FROM stored_calls
        ) WHERE stored_count != actual_count"""
    for table, (count_column, _) in _CHILD_TABLE_SPECS.items()
)

SYNC_CALLS_DATABASE = f"""
SELECT id, title, call_date, duration_minutes, host_name, transcript_data.transcript_text,
       {" + ".join(map(_count_child_rows, _CHILD_TABLE_SPECS))} AS child_rows
FROM stored_calls"""

PARTICIPATION_BY_COMPANY = f"""
SELECT company_domain, count(*) AS call_count, sum(people)::BIGINT AS participants, sum(topics)::BIGINT AS topics,
       sum(questions)::BIGINT AS questions, max(people) AS largest_roster
FROM (
    SELECT company_domain, {_count_child_rows("call_participants")} AS people, {_count_child_rows("call_topics")} AS topics,
           {_count_child_rows("call_questions")} AS questions
    FROM {EXTRACTED_CALLS}
) GROUP BY ALL"""

PARTITION_CALLS_BY_MONTH = f"""
WITH before AS (SELECT id, date_trunc('month', call_date)::DATE AS month FROM stored_calls),
after AS MATERIALIZED (
    SELECT id, date_trunc('month', call_date)::DATE AS month, duration_minutes FROM ({IMPORTED_CALLS})
)
SELECT month, count(b.id) AS calls_before,
       count(a.id) FILTER (a.id NOT IN (SELECT id FROM before)) AS inserted,
       count(a.id) FILTER (b.id IN (SELECT id FROM ({LATEST_DOCUMENTS}))) AS updated,
       count(a.id) FILTER (b.id IS NULL AND a.id IN (SELECT id FROM before)) AS moved_in,
       count(b.id) FILTER (a.id IS NULL) AS moved_out,
       count(a.id) AS calls_after, sum(duration_minutes)::BIGINT AS total_duration
FROM before b FULL JOIN after a USING (id, month) GROUP BY month"""

STORED_CALLS_IN_QUARTER = f"""
SELECT id, title, call_date, duration_minutes, host_name, status FROM ({IMPORTED_CALLS})
WHERE call_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'"""

LOOKUP_STORED_CALLS = f"""
WITH imported AS MATERIALIZED ({IMPORTED_CALLS})
SELECT * FROM (WITH stored_calls AS (FROM imported) {LOOKUP_CALLS_BY_ID})"""

QUERY_STORED_JSON_FIELDS = QUERY_RAW_JSON_FIELDS
