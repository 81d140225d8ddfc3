"""DuckDB SQL equivalents of the queries in :mod:`meetmill.queries.downloads`."""

from meetmill.functions.filenames import AUXILIARY_SUFFIXES
from meetmill.queries.common_sql import (
    parse_date,
    parse_duration_minutes,
    trim_whitespace,
    parse_year_first_date,
)

_BARE_M_AS_MIN = r"regexp_replace(lower(duration), '([0-9])m$', '\1min')"

PARSE_CALL_DURATIONS = f"""
SELECT entry_no, {parse_duration_minutes("duration")} AS duration_minutes, {parse_duration_minutes(_BARE_M_AS_MIN)} AS corrected_minutes
FROM call_manifest"""

NORMALIZED_ENTRIES = f"""
SELECT entry_no, call_id, url, title, call_id || url || title IS NOT NULL AS is_complete,
       coalesce(nullif(date_formatted, ''), coalesce(
           {parse_date("date_text", "[A-Za-z]{3} [0-9][0-9]?, [0-9]{4}", "%b %d, %Y")},
           {parse_year_first_date("date_text")},
           {parse_date("date_text", "[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}", "%d/%m/%Y")},
           DATE '2025-07-01')::VARCHAR) AS day_text
FROM call_manifest"""

_SAFE_TITLE = trim_whitespace(r"""regexp_replace(title, '[<>:"/\\|?*]', '_', 'g')""")

PLAN_PENDING_DOWNLOADS = f"""
WITH firsts AS (
    SELECT *, {_SAFE_TITLE} AS safe
    FROM ({NORMALIZED_ENTRIES})
    WHERE is_complete AND call_id NOT IN (SELECT call_id FROM progress_log WHERE outcome = 'processed')
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY entry_no) = 1
)
SELECT call_id, url, day_text || ' - ' || call_id AS folder_name,
       if(length(safe) > 80, rtrim(left(safe, 80), '_'), safe) || ' - ' || folder_name AS file_stem,
       file_stem || '_final.json' AS final_path, folder_name || '/' || file_stem || '_1.75x.mp3' AS audio_path
FROM firsts"""

FIRST_MEDIA_URL = """
SELECT call_id, page_id, list_filter(request_urls, lambda url: contains(url, '.m3u8'))[1] AS media_url,
       media_url IS NULL AS failed
FROM (SELECT DISTINCT call_id FROM call_manifest WHERE call_id IS NOT NULL)
LEFT JOIN (FROM call_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY call_id)) USING (call_id)"""

PROGRESS_REPORT = """
WITH listed AS (
    SELECT call_id,
           call_id IN (SELECT call_id FROM progress_log WHERE outcome = 'processed') AS done,
           call_id IN (SELECT call_id FROM progress_log WHERE outcome = 'failed') AS tried
    FROM call_manifest
)
SELECT count(*) AS total_entries, count(DISTINCT call_id) AS total_calls,
       count(DISTINCT call_id) FILTER (done) AS processed_calls,
       count(DISTINCT call_id) FILTER (NOT done) AS remaining_calls,
       count(DISTINCT call_id) FILTER (tried AND NOT done) AS failed_calls,
       (SELECT count(*) FROM progress_log WHERE outcome = 'failed') AS failed_attempts
FROM listed"""

CALL_PROGRESS_STATES = """
SELECT call_id, max(outcome) AS state, count(*) FILTER (outcome = 'processed') AS processed_entries,
       count(*) FILTER (outcome = 'failed') AS failed_entries
FROM progress_log WHERE outcome IN ('processed', 'failed') GROUP BY ALL"""

FAILED_CALLS_REPORT = """
SELECT call_id, count(*) OVER own AS attempts, min(attempted_at) OVER own AS first_failed_at,
       max(attempted_at) OVER own AS last_failed_at, title, error AS last_error,
       call_id IN (SELECT call_id FROM progress_log WHERE outcome = 'processed') AS recovered
FROM progress_log
WHERE outcome = 'failed'
WINDOW own AS (PARTITION BY call_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY call_id ORDER BY attempted_at DESC NULLS LAST, error DESC NULLS LAST, title DESC NULLS LAST)"""

_FOLDER_FILES = """
SELECT *, split_part(file_path, '/', 1) AS folder, regexp_extract(folder, '(?s).* - (.*)', 1) AS call_id
FROM artifact_files
WHERE contains(file_path, '/') AND contains(folder, ' - ')"""

_FINISHED_IDS = """
SELECT regexp_extract(file_path, '(?s).* - (.*)_final[.]json', 1) AS call_id
FROM artifact_files
WHERE regexp_full_match(file_path, '[^/]* - [^/]*_final[.]json')"""

MISSING_ARTIFACTS = f"""
SELECT DISTINCT m.call_id, kind
FROM (
    SELECT call_id, unnest(['page', 'audio', 'transcript']) AS kind,
           unnest(['.html', '_1.75x.mp3', '_transcript.txt']) AS ending
    FROM call_manifest WHERE call_id IS NOT NULL
) m
ANTI JOIN (FROM ({_FOLDER_FILES}) WHERE file_path NOT LIKE '%/%/%') f
    ON f.call_id = m.call_id AND ends_with(file_path, ' - ' || m.call_id || ending)"""

_SIZE_UNIT_INDEX = (
    "len(list_filter([1, 2, 3, 4], lambda n: total_bytes >= pow(1024, n)))"
)
_SIZE_LABEL = f"printf('%.1f %s', total_bytes / pow(1024, {_SIZE_UNIT_INDEX}), ['B', 'KB', 'MB', 'GB', 'TB'][{_SIZE_UNIT_INDEX} + 1])"

RECLAIMABLE_STORAGE = f"""
SELECT *, {_SIZE_LABEL} AS size_label
FROM (
    SELECT call_id, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM ({_FOLDER_FILES}) WHERE call_id IN ({_FINISHED_IDS}) GROUP BY ALL
)"""

RECLAIMABLE_TOTALS = f"""
SELECT *, {_SIZE_LABEL} AS size_label, (SELECT count(*) FROM ({_FINISHED_IDS})) AS documents_kept
FROM (
    SELECT count(DISTINCT folder) AS total_folders, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM ({_FOLDER_FILES}) WHERE call_id IN ({_FINISHED_IDS})
)"""

PLAN_FILE_MOVES = f"""
WITH loose AS (
    SELECT file_path,
           list_max([length(e) FOR e IN {list(AUXILIARY_SUFFIXES.values())} IF ends_with(file_path, e)]) AS cut,
           string_split(left(file_path, -cut), ' - ') AS parts
    FROM artifact_files WHERE NOT contains(file_path, '/')
)
SELECT *, target_path IN (SELECT file_path FROM artifact_files) AS target_taken
FROM (
    SELECT file_path, parts[-2] || ' - ' || parts[-1] || '/' || file_path AS target_path FROM loose WHERE len(parts) > 2
    UNION ALL
    SELECT file_path, left(file_path, -12) || 'final.json' FROM loose WHERE ends_with(file_path, '_unified.json')
)"""
