"""DuckDB reference SQL for the queries in :mod:`meetmill.queries.loading`."""

from meetmill.queries.common_sql import (
    RUN_TIME,
    parse_integer_id,
    json_array_elements,
    parse_json_object,
    json_text,
    json_is_true,
    parse_duration_minutes,
    union_all,
    parse_year_first_date,
)
from meetmill.queries.downloads_sql import FIRST_MEDIA_URL
from meetmill.queries.extraction_sql import ASSEMBLE_CALL_DOCUMENTS, MAP_SPEAKER_NAMES
from meetmill.queries.reporting_sql import ANALYTICS_REPORT


def _text(key: str) -> str:
    return json_text("doc", f".{key}")


def _array_length(key: str) -> str:
    return f"len({json_array_elements('doc', f'.{key}')})::INT"


VALIDATED_DOCUMENTS = f"""
SELECT *, {parse_integer_id(_text("id"))} AS id, {parse_year_first_date(_text("date_formatted"))} AS call_date,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN id IS NULL THEN 'bad_id' WHEN {_text("url")} IS NULL THEN 'no_url'
            WHEN {_text("title")} IS NULL THEN 'no_title' WHEN call_date IS NULL THEN 'bad_date' END AS reason
FROM (SELECT *, {parse_json_object("body")} AS doc FROM call_documents)"""

_ACCEPTED = f"FROM ({VALIDATED_DOCUMENTS}) WHERE reason IS NULL"

DOCUMENT_PREVIEWS = f"""
SELECT load_seq, doc IS NOT NULL AS readable, coalesce({_text("id")}, 'N/A') AS id,
       coalesce({_text("title")}, 'N/A') AS title, coalesce({_text("date")}, 'N/A') AS date_text,
       coalesce({_text("host_name")}, 'N/A') AS host_name, coalesce({_text("duration")}, 'N/A') AS duration,
       {_array_length("participants")} AS participant_count
FROM ({VALIDATED_DOCUMENTS})"""

QUARANTINE_REJECTED_DOCUMENTS = f"SELECT load_seq, file_name, reason FROM ({VALIDATED_DOCUMENTS}) WHERE reason IS NOT NULL"


def _has_json_type(json_expr: str, path: str, allowed_types: str) -> str:
    return f"coalesce(json_type({json_expr}, '${path}'), 'ABSENT') IN {allowed_types.split()}"


def _is_array_of(json_expr: str, path: str, element_var: str, *predicates: str) -> str:
    invalid_elements = f"list_filter({json_array_elements(json_expr, path)}, lambda {element_var}: NOT ({' AND '.join(predicates)}))"
    return f"{_has_json_type(json_expr, path, 'ARRAY ABSENT')} AND len({invalid_elements}) = 0"


def _is_string_array(json_expr: str, path: str) -> str:
    return _is_array_of(json_expr, path, "s", _has_json_type("s", "", "VARCHAR"))


_REQUIRED_RULES = {
    "id": _has_json_type("doc", ".id", "VARCHAR BIGINT UBIGINT"),
    **{
        key: _has_json_type("doc", f".{key}", "VARCHAR")
        for key in ("url", "title", "date", "duration")
    },
    "date_formatted": "call_date IS NOT NULL",
}
_OPTIONAL_RULES = {
    **{
        key: _has_json_type("doc", f".{key}", "VARCHAR NULL ABSENT")
        for key in (
            "share_url",
            "host_name",
            "company_domain",
            "transcript_text",
            "extracted_at",
        )
    },
    "status": _has_json_type("doc", ".status", "VARCHAR ABSENT"),
    "participants": _is_array_of(
        "doc",
        ".participants",
        "p",
        _has_json_type("p", ".speaker_id", "VARCHAR"),
        _has_json_type("p", ".name", "VARCHAR"),
        _has_json_type("p", ".is_host", "BOOLEAN ABSENT"),
    ),
    "questions": _is_array_of(
        "doc",
        ".questions",
        "q",
        _has_json_type("q", ".question", "VARCHAR"),
        _has_json_type("q", ".speaker_id", "VARCHAR NULL ABSENT"),
    ),
    "summary": " AND ".join(
        [
            _has_json_type("doc", ".summary", "OBJECT NULL ABSENT"),
            _has_json_type("doc", ".summary.purpose", "VARCHAR NULL ABSENT"),
            _is_string_array("doc", ".summary.key_takeaways"),
            _is_string_array("doc", ".summary.next_steps"),
            _is_array_of(
                "doc",
                ".summary.topics",
                "t",
                _has_json_type("t", ".title", "VARCHAR"),
                _is_string_array("t", ".points"),
            ),
        ]
    ),
}
_VALIDATION_ERRORS = union_all(
    f"""SELECT load_seq, '{key}',
               if({key in _REQUIRED_RULES} AND {_has_json_type("doc", f".{key}", "NULL ABSENT")}, 'missing', 'invalid')
        FROM judged WHERE doc IS NOT NULL AND NOT ({rule})"""
    for key, rule in (_REQUIRED_RULES | _OPTIONAL_RULES).items()
)

VALIDATE_CALL_DOCUMENTS = f"""
WITH judged AS MATERIALIZED ({VALIDATED_DOCUMENTS})
SELECT load_seq, 'body' AS field, 'invalid' AS problem FROM judged WHERE doc IS NULL
UNION ALL {_VALIDATION_ERRORS}"""

_EXTRACTED_AT = f"""try_cast(
    {_text("extracted_at")} || if(regexp_matches({_text("extracted_at")}, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)"""

FLATTEN_CALL_DOCUMENTS = f"""
SELECT load_seq, id, {_text("url")} AS url, {_text("share_url")} AS share_url, {_text("title")} AS title, call_date,
       {_text("date_formatted")} AS date_formatted, {_text("duration")} AS duration_raw,
       {parse_duration_minutes("duration_raw")} AS duration_minutes,
       {_text("host_name")} AS host_name, {_text("company_domain")} AS company_domain,
       {_array_length("participants")} AS participant_count, {_array_length("summary.topics")} AS topics_count,
       {_array_length("questions")} AS questions_count, {_array_length("summary.key_takeaways")} AS key_takeaways_count,
       {_array_length("summary.next_steps")} AS next_steps_count, {_text("summary.purpose")} AS purpose,
       {_text("transcript_text")} AS transcript_text, {_EXTRACTED_AT} AS extracted_at,
       if(json_exists(doc, '$.status'), {_text("status")}, 'extracted') AS status
FROM ({_ACCEPTED})"""

_QUALIFY_LATEST = "QUALIFY load_seq = max(load_seq) OVER (PARTITION BY id)"

LATEST_DOCUMENTS = f"FROM ({FLATTEN_CALL_DOCUMENTS}) {_QUALIFY_LATEST}"

IMPORT_REPORT = f"""
SELECT count(*) AS total, count(*) FILTER (reason IS NULL) AS imported, count(reason) AS failed,
       count(DISTINCT id) FILTER (reason IS NULL AND NOT known) AS new_calls,
       count(DISTINCT id) FILTER (reason IS NULL AND known) AS updated_calls,
       coalesce((list(file_name || ': ' || reason ORDER BY load_seq) FILTER (reason IS NOT NULL))[:10], []) AS errors
FROM (SELECT *, id IN (SELECT id FROM stored_calls) AS known FROM ({VALIDATED_DOCUMENTS}))"""


def _select_latest_with_key(key: str) -> str:
    docs_with_key_sql = (
        f"SELECT load_seq FROM ({_ACCEPTED}) WHERE json_exists(doc, '$.{key}')"
    )
    return f"FROM ({FLATTEN_CALL_DOCUMENTS}) WHERE load_seq IN ({docs_with_key_sql}) {_QUALIFY_LATEST}"


IMPORTED_CALLS = f"""
WITH latest AS ({LATEST_DOCUMENTS})
SELECT id, url, title, call_date, duration_raw, duration_minutes, host_name, company_domain,
       participant_count, topics_count, questions_count, key_takeaways_count, next_steps_count,
       transcript_data.transcript_text, status, created_at, updated_at
FROM stored_calls ANTI JOIN latest USING (id)
UNION ALL
SELECT d.id, d.url, d.title, d.call_date, d.duration_raw,
       if(timed.id IS NULL, c.duration_minutes, timed.duration_minutes), d.host_name, d.company_domain,
       d.participant_count, d.topics_count, d.questions_count, d.key_takeaways_count, d.next_steps_count,
       if(spoken.id IS NULL, c.transcript_data.transcript_text, spoken.transcript_text), d.status,
       if(c.id IS NULL, {RUN_TIME}, c.created_at), {RUN_TIME}
FROM latest d
LEFT JOIN stored_calls c ON c.id = d.id
LEFT JOIN ({_select_latest_with_key("duration")}) timed ON timed.id = d.id
LEFT JOIN ({_select_latest_with_key("transcript_text")}) spoken ON spoken.id = d.id"""

INSERT_NEW_CALLS = f"""
SELECT id, title, call_date, duration_minutes, host_name, status, false AS inserted FROM stored_calls
UNION ALL
SELECT id, title, call_date, duration_minutes, host_name, status, true
FROM ({FLATTEN_CALL_DOCUMENTS}) ANTI JOIN stored_calls USING (id)
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY id)"""


def _build_reload_query(table: str, columns: str, key: str, new_rows_sql: str) -> str:
    return f"""
    WITH latest AS (SELECT id AS call_id, {json_array_elements("doc", f".{key}")} AS items FROM ({_ACCEPTED}) {_QUALIFY_LATEST}),
         entries AS (SELECT call_id, unnest(items) AS entry, (generate_subscripts(items, 1) - 1)::INT AS n FROM latest)
    SELECT call_id, {columns} FROM {table} ANTI JOIN latest USING (call_id)
    UNION ALL {new_rows_sql}"""


LOAD_CALL_PARTICIPANTS = _build_reload_query(
    "call_participants",
    "speaker_id, name, is_host",
    "participants",
    f"""SELECT call_id, {json_text("entry", ".speaker_id")} AS label, {json_text("entry", ".name")} AS name,
               {json_is_true("entry", ".is_host")}
        FROM entries WHERE label IS NOT NULL AND name IS NOT NULL
        QUALIFY n = min(n) OVER (PARTITION BY call_id, label)""",
)

LOAD_CALL_TOPICS = _build_reload_query(
    "call_topics",
    "topic_order, title, points",
    "summary.topics",
    f"""SELECT call_id, n, {json_text("entry", ".title")} AS title,
               list_transform({json_array_elements("entry", ".points")}, lambda point: {json_text("point")})
        FROM entries WHERE title IS NOT NULL""",
)

_TEXT_ENTRIES = f"SELECT call_id, n, {json_text('entry')} AS text FROM entries WHERE text IS NOT NULL"

LOAD_CALL_TAKEAWAYS = _build_reload_query(
    "call_takeaways", "takeaway_order, takeaway", "summary.key_takeaways", _TEXT_ENTRIES
)

LOAD_CALL_NEXT_STEPS = _build_reload_query(
    "call_next_steps", "step_order, step", "summary.next_steps", _TEXT_ENTRIES
)

LOAD_CALL_QUESTIONS = _build_reload_query(
    "call_questions",
    "question_order, speaker_id, question",
    "questions",
    f"""SELECT call_id, n, {json_text("entry", ".speaker_id")}, {json_text("entry", ".question")} AS question
        FROM entries WHERE question IS NOT NULL""",
)

_OUTCOMES = f"""
SELECT *,
       CASE WHEN done THEN 'skipped' WHEN failed OR NOT transcribed THEN 'failed' ELSE 'processed' END AS outcome,
       CASE WHEN outcome = 'failed' THEN if(failed, 'no_media', 'no_transcription') END AS error,
       outcome = 'processed' AND status IS NOT NULL AS document_written,
       document_written AND {parse_integer_id("id")} IS NOT NULL AND url || title IS NOT NULL
           AND date_formatted != '' AS loaded
FROM (
    SELECT call_id, failed, call_id IN (SELECT call_id FROM progress_log WHERE outcome = 'processed') AS done,
           call_id IN (SELECT call_id FROM transcriptions) AS transcribed
    FROM ({FIRST_MEDIA_URL})
) LEFT JOIN ({ASSEMBLE_CALL_DOCUMENTS}) USING (call_id)"""

PROCESS_CALL_BATCH = (
    f"SELECT call_id, outcome, error, document_written, loaded FROM ({_OUTCOMES})"
)

PROCESS_CALLS_WITH_SUMMARIES = f"""
WITH written AS (
    SELECT call_id, loaded, {parse_integer_id("o.id")} AS number, o.title, summary_data AS s
    FROM ({_OUTCOMES}) o LEFT JOIN stored_calls c ON c.id::VARCHAR = o.id WHERE document_written
),
winners AS (SELECT number, s AS w FROM written WHERE loaded QUALIFY call_id = max(call_id) OVER (PARTITION BY number))
SELECT call_id, loaded, s IS NOT NULL AS supplied,
       if(supplied, s.purpose, 'Demo e apresentação do ' || coalesce(title, 'produto')) AS purpose,
       coalesce(s.key_takeaways, []) AS key_takeaways, coalesce([t.title FOR t IN s.topics], []) AS topic_titles,
       coalesce(s.next_steps, []) AS next_steps,
       coalesce(list_sum([len(t.points) FOR t IN s.topics]), 0)::BIGINT AS point_count,
       if(loaded, coalesce(list_count([t.title FOR t IN w.topics]), 0), NULL) AS topic_rows,
       if(loaded, coalesce(list_count(w.key_takeaways), 0), NULL) AS takeaway_rows,
       if(loaded, coalesce(list_count(w.next_steps), 0), NULL) AS next_step_rows
FROM written LEFT JOIN winners USING (number)"""

RECOVER_UNLOADED_CALLS = f"""
WITH judged AS MATERIALIZED (
    SELECT call_id, title, date_formatted, participant_names, {parse_integer_id("id")} AS number,
           CASE WHEN status IS NULL THEN NULL WHEN number IS NULL THEN 'bad_id' WHEN url IS NULL THEN 'no_url'
                WHEN title IS NULL THEN 'no_title' WHEN date_formatted = '' THEN 'bad_date' END AS reason,
           CASE WHEN status IS NULL THEN 'no_document' WHEN reason IS NOT NULL THEN 'rejected' END AS failure
    FROM (
        SELECT call_id FROM progress_log WHERE outcome = 'processed' EXCEPT SELECT id::VARCHAR FROM stored_calls
    ) LEFT JOIN ({ASSEMBLE_CALL_DOCUMENTS}) USING (call_id)
),
calls_after AS (
    SELECT id, title, call_date, participant_count, 'already_stored' AS origin FROM stored_calls
    UNION ALL
    SELECT number, title, try_cast(date_formatted AS DATE), len(participant_names)::INT, 'loaded'
    FROM judged WHERE failure IS NULL AND number NOT IN (SELECT id FROM stored_calls)
    QUALIFY call_id = max(call_id) OVER (PARTITION BY number)
)
SELECT call_id, coalesce(failure, origin) AS outcome, reason, id, c.title, call_date, participant_count
FROM judged LEFT JOIN calls_after c ON c.id = number AND failure IS NULL"""

# Reuse ANALYTICS_REPORT by shadowing its source tables with CTEs that hold the post-run state.
PROCESS_CALLS_AND_REPORT = f"""
WITH written AS MATERIALIZED (
    SELECT * REPLACE (try_cast(id AS BIGINT) AS id) FROM ({_OUTCOMES}) WHERE loaded
    QUALIFY call_id = max(call_id) OVER (PARTITION BY try_cast(id AS BIGINT))
),
seats AS MATERIALIZED (SELECT id, s.* EXCLUDE (call_id) FROM written JOIN ({MAP_SPEAKER_NAMES}) s USING (call_id)),
calls_after AS (
    SELECT id, call_date, duration_minutes, host_name, company_domain, participant_count, participants_data, status
    FROM stored_calls ANTI JOIN written USING (id)
    UNION ALL
    SELECT id, date_formatted::DATE, {parse_duration_minutes("duration")}, host_name, company_domain, len(participant_names),
           coalesce(roster, []), status
    FROM written LEFT JOIN (
        SELECT id, list(struct_pack(speaker_id, name, is_host) ORDER BY speaker_rank) AS roster FROM seats GROUP BY id
    ) USING (id)
),
participants_after AS (
    SELECT call_id, name, is_host FROM call_participants WHERE call_id NOT IN (SELECT id FROM written)
    UNION ALL SELECT id, name, is_host FROM seats
),
topics_after AS (FROM call_topics WHERE call_id NOT IN (SELECT id FROM written))
SELECT * FROM (
    WITH stored_calls AS (FROM calls_after), call_participants AS (FROM participants_after),
         call_topics AS (FROM topics_after)
    {ANALYTICS_REPORT}
)"""
