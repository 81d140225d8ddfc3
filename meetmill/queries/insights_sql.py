"""DuckDB SQL equivalents of the queries in :mod:`meetmill.queries.insights` that can be expressed in SQL."""

from meetmill.queries.common_sql import EXTRACTED_CALLS

_CALL_ATTENDANCE = f"""
SELECT DISTINCT id, name, call_date, duration_minutes FROM call_participants JOIN {EXTRACTED_CALLS} ON id = call_id"""

COLLABORATION_NETWORK = f"""
SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared_calls, sum(a.duration_minutes)::BIGINT AS shared_minutes,
       max(a.call_date) AS last_call
FROM ({_CALL_ATTENDANCE}) a JOIN ({_CALL_ATTENDANCE}) b ON a.id = b.id AND a.name < b.name
GROUP BY ALL"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE people AS (SELECT name, count(*) AS calls FROM ({_CALL_ATTENDANCE}) GROUP BY name),
links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS other
    FROM ({COLLABORATION_NETWORK}) JOIN people a ON a.name = name_a JOIN people b ON b.name = name_b
    WHERE shared_calls >= 2 AND 10 * shared_calls >= greatest(a.calls, b.calls)
),
reached(name, origin) AS (
    SELECT name, name FROM people
    UNION SELECT other, origin FROM reached JOIN links USING (name) WHERE origin < other
)
SELECT name, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY name"""
