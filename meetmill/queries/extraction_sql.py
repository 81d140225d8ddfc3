"""DuckDB SQL equivalents of the queries in :mod:`meetmill.queries.extraction`."""

from html.entities import name2codepoint

from meetmill.operators.cues import PARAGRAPH_TAG, QUOTE_TAG, SPEAKER_TAG
from meetmill.queries.common_sql import (
    json_array_elements,
    parse_json_object,
    json_text,
    json_is_true,
    json_value,
    trim_whitespace,
)

_CODE_POINTS = f"MAP {name2codepoint | {'apos': 39}}"
_ENTITY = "regexp_extract(piece, '^(#?[A-Za-z0-9]+);', 1)"
_CODE_POINT = f"""
    CASE WHEN starts_with({_ENTITY}, '#') THEN try_cast('0' || {_ENTITY}[2:] AS INT)
         ELSE {_CODE_POINTS}[{_ENTITY}] END"""
_DECODED_PAYLOAD = f"""array_to_string(list_transform(
    string_split(regexp_extract(html, 'data-page="([^"]*)"', 1), '&'),
    lambda piece, n: if(n = 1, piece, coalesce(chr({_CODE_POINT}) || piece[length({_ENTITY}) + 2:], '&' || piece))
), '')"""

_PAYLOADS = f"""
SELECT page_id, call_id, payload->'$.props.call' AS details, payload->'$.props.currentUser' AS viewer
FROM (SELECT *, {parse_json_object("decoded")} AS payload FROM (SELECT *, {_DECODED_PAYLOAD} AS decoded FROM call_pages))
WHERE payload IS NOT NULL"""


def _extract_number(path: str) -> str:
    return f"({json_value('details', path, 'BIGINT', 'UBIGINT', 'DOUBLE')})::DOUBLE"


def _extract_count(path: str) -> str:
    return f"coalesce(try_cast({json_value('details', path, 'BIGINT', 'UBIGINT')} AS INT), 0)"


_HOST_NAME = trim_whitespace(
    f"concat({json_text('viewer', '.first_name')}, ' ', {json_text('viewer', '.last_name')})"
)

PAGE_METADATA = f"""
SELECT page_id, call_id, {json_text("details", ".id")} AS id, {json_text("details", ".title")} AS title,
       {json_text("details", ".started_at")} AS started_at, {json_text("details", ".permalink")} AS permalink,
       {_extract_number(".duration_minutes")} AS duration_minutes,
       {_extract_number(".recording.duration_seconds")} AS recording_seconds,
       {json_text("details", ".universalShareable.shareUrl")} AS share_url,
       {_extract_count(".highlight_count")} AS highlight_count, {_extract_count(".action_item_count")} AS action_item_count,
       len({json_array_elements("details", ".speakers")})::INT AS speaker_count,
       len({json_array_elements("details", ".bookmarks")})::INT AS bookmark_count,
       {_HOST_NAME} AS host_name, {json_text("viewer", ".email")} AS host_email
FROM ({_PAYLOADS})"""

UNUSABLE_PAGES = f"""
SELECT page_id, call_id,
       CASE WHEN coalesce(html, '') = '' THEN 'no_html'
            WHEN regexp_matches(html, 'data-page="[^"]*"') THEN 'broken_payload'
            ELSE 'no_payload' END AS problem
FROM call_pages ANTI JOIN ({_PAYLOADS}) USING (page_id)"""

EXTRACT_PAGE_PARTICIPANTS = f"""
SELECT page_id, (n - 1)::INT AS speaker_order, {json_text("speaker", ".id")} AS speaker_id,
       {json_text("speaker", ".name")} AS name, {json_is_true("speaker", ".is_host")} AS is_host
FROM ({_PAYLOADS}), unnest({json_array_elements("details", ".speakers")}) WITH ORDINALITY AS s(speaker, n)"""

_ISO_TIME = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"

DERIVE_CALL_HEADERS = f"""
SELECT page_id, coalesce(day::VARCHAR, '') AS date_formatted, coalesce(strftime(day, '%b %d, %Y'), '') AS date_text,
       if(whole < 60, whole || ' mins', (whole // 60) || 'h ' || (whole % 60) || 'm') AS duration,
       coalesce(split_part(host_email, '@', 2), '') AS company_domain
FROM (
    SELECT *, trunc(coalesce(recording_seconds, 0) / 60)::BIGINT AS whole,
           CASE WHEN regexp_full_match(started_at, '{_ISO_TIME}') THEN try_cast(started_at[:10] AS DATE) END AS day
    FROM ({PAGE_METADATA})
)"""

ATTACH_CALL_SUMMARIES = f"""
SELECT page_id, summary_data IS NOT NULL AS supplied,
       if(supplied, summary_data.purpose, 'Demo e apresentação do ' || coalesce(m.title, 'produto')) AS purpose,
       coalesce(summary_data.key_takeaways, []) AS key_takeaways,
       coalesce(list_transform(summary_data.topics, lambda topic: topic.title), []) AS topic_titles,
       coalesce(summary_data.next_steps, []) AS next_steps
FROM ({PAGE_METADATA}) m LEFT JOIN stored_calls c ON c.id::VARCHAR = m.id"""


def _extract_regex_matches(*tags: str) -> str:
    """Build a query with one row per non-greedy regex match: match number ``n`` and groups ``g1``, ``g2``, etc."""
    pattern = "(?s)" + ".*?".join(tags) + "(.*?)</p>"
    groups = ", ".join(
        f"unnest(regexp_extract_all(html, '{pattern}', {n})) AS g{n}"
        for n in range(1, len(tags) + 1)
    )
    match_number = f"generate_subscripts(regexp_extract_all(html, '{pattern}'), 1)"
    return f"SELECT page_id, {match_number} AS n, {groups} FROM call_pages"


EXTRACT_PAGE_CUES = f"""
SELECT page_id, (n - 1)::INT AS cue_order, g1 AS cue_id, {trim_whitespace("g2")} AS speaker_name,
       {trim_whitespace("regexp_replace(regexp_replace(g3, '<[^>]+>', '', 'g'), '&[^;]+;', '', 'g')")} AS text
FROM ({_extract_regex_matches(QUOTE_TAG, SPEAKER_TAG, PARAGRAPH_TAG)})"""

EXTRACT_CUE_PREVIEWS = f"""
SELECT page_id, (n - 1)::INT AS preview_order, g1 AS cue_id, {trim_whitespace("regexp_replace(g2, '<[^>]+>', '', 'g')")} AS text
FROM ({_extract_regex_matches(QUOTE_TAG, PARAGRAPH_TAG)}) WHERE n <= 10"""

CARD_LINES = f"""
SELECT page_id, coalesce(roster, []) AS roster, coalesce(preview, []) AS preview
FROM ({_PAYLOADS})
LEFT JOIN (
    SELECT page_id, list(concat(if(is_host, 'Host: ', 'Participante: '), name) ORDER BY speaker_order) AS roster
    FROM ({EXTRACT_PAGE_PARTICIPANTS}) GROUP BY ALL
) USING (page_id)
LEFT JOIN (
    SELECT page_id, list('[' || cue_id || '] ' || left(text, 100) || '...' ORDER BY preview_order) AS preview
    FROM ({EXTRACT_CUE_PREVIEWS}) GROUP BY ALL
) USING (page_id)"""

_CUES_WITH_TURN_STARTS = f"""
SELECT *, speaker_name IS DISTINCT FROM lag(speaker_name) OVER (PARTITION BY page_id ORDER BY cue_order) AS opens
FROM ({EXTRACT_PAGE_CUES})"""

CUE_SPEAKER_TURNS = f"""
SELECT page_id, turn_order, speaker_name, arg_min(cue_id, cue_order) AS first_cue_id, count(*)::INT AS cue_count,
       string_agg(text, ' ' ORDER BY cue_order) AS text
FROM (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY page_id ORDER BY cue_order) - 1)::INT AS turn_order
    FROM ({_CUES_WITH_TURN_STARTS})
) GROUP BY ALL"""

CUE_TRANSCRIPTS = f"""
SELECT page_id, call_id, (count(*) FILTER (opens))::INT AS turn_count, count(*)::INT AS cue_count,
       string_agg(
           if(opens, speaker_name || ':' || chr(10), '') || '[' || cue_id || '] ' || text, chr(10) ORDER BY cue_order
       ) AS body
FROM ({_CUES_WITH_TURN_STARTS}) JOIN call_pages USING (page_id) GROUP BY ALL"""

UTTERANCES = """
SELECT transcription_id, (n - 1)::INT AS seq, call_id, coalesce(audio_channels, 1) AS audio_channels,
       u.speaker, u.channel, u.start_ms, u.end_ms, u.text, u.confidence
FROM (SELECT *, unnest(utterances) AS u, generate_subscripts(utterances, 1) AS n FROM transcriptions)"""

SPEAKER_STATS = f"""
SELECT transcription_id, coalesce(speaker, '') AS speaker,
       row_number() OVER (PARTITION BY transcription_id ORDER BY min(seq))::INT AS speaker_rank,
       first(channel ORDER BY seq) AS channel, count(*) AS utterances_count,
       coalesce(sum(end_ms - start_ms), 0)::BIGINT AS total_time, total_time / 60000 AS minutes
FROM ({UTTERANCES}) GROUP BY 1, 2"""

UTTERANCE_TIMELINE = f"""
SELECT transcription_id, row_number() OVER (PARTITION BY transcription_id ORDER BY ms, seq)::INT AS line_no, seq,
       concat(printf('[%02d:%02d] Speaker ', ms // 60000, ms // 1000 % 60),
              speaker, ' (Canal ' || nullif(channel, '') || ')', ': ', text) AS line
FROM (SELECT *, greatest(start_ms, 0) AS ms FROM ({UTTERANCES}))"""

SPEAKER_REPORT_PARTS = f"""
SELECT transcription_id, call_id, coalesce(speakers, []) AS speakers, coalesce(counts, []) AS segment_counts,
       coalesce(timeline, '') AS timeline
FROM transcriptions
LEFT JOIN (
    SELECT transcription_id, list(speaker ORDER BY speaker_rank) AS speakers,
           list(utterances_count ORDER BY speaker_rank) AS counts
    FROM ({SPEAKER_STATS}) GROUP BY ALL
) USING (transcription_id)
LEFT JOIN (
    SELECT transcription_id, string_agg(line, chr(10) ORDER BY line_no) AS timeline
    FROM ({UTTERANCE_TIMELINE}) GROUP BY ALL
) USING (transcription_id)"""

BUILD_TRANSCRIPT_TEXT = """
SELECT transcription_id, call_id, coalesce(len(utterances), 0)::INT AS utterance_count,
       coalesce(array_to_string(
           list_transform(utterances, lambda u: concat('Speaker ', u.speaker, ': ', u.text)), chr(10) || chr(10)
       ), '') AS transcript_text
FROM transcriptions"""

DETECT_QUESTIONS = f"""
SELECT transcription_id, (row_number() OVER (PARTITION BY transcription_id ORDER BY seq) - 1)::INT AS question_order,
       speaker AS speaker_id, if(length(text) > 150, left(text, 150) || '...', text) AS question
FROM ({UTTERANCES}) WHERE regexp_matches(lower(text), '[?]|como|qual|quando|onde|por que|o que')"""

_LATEST_INPUTS = """
FROM (SELECT call_id, max(page_id) AS page_id FROM call_pages GROUP BY ALL)
FULL JOIN (SELECT call_id, max(transcription_id) AS transcription_id FROM transcriptions GROUP BY ALL)
USING (call_id)"""

_NAMED_SPEAKERS = f"""
WITH names AS (
    SELECT page_id, speaker_name, row_number() OVER (PARTITION BY page_id ORDER BY min(cue_order)) AS speaker_rank
    FROM ({EXTRACT_PAGE_CUES}) GROUP BY 1, 2
)
SELECT sides.call_id, speaker AS speaker_id, speaker_rank::INT AS speaker_rank,
       coalesce(speaker_name, 'Speaker ' || speaker) AS name, coalesce(name = host_name, false) AS is_host,
       utterances_count, total_time
FROM ({_LATEST_INPUTS}) sides
JOIN ({SPEAKER_STATS}) USING (transcription_id)
LEFT JOIN names USING (page_id, speaker_rank)
LEFT JOIN ({PAGE_METADATA}) USING (page_id)
WHERE sides.page_id IN (SELECT page_id FROM names)"""

MAP_SPEAKER_NAMES = (
    f"SELECT call_id, speaker_id, speaker_rank, name, is_host FROM ({_NAMED_SPEAKERS})"
)

TALK_TIME_BY_PERSON = f"""
SELECT name, count(*) AS call_count, sum(said)::BIGINT AS utterances_count, sum(own)::BIGINT AS total_time,
       avg(own / whole) FILTER (whole > 0) AS avg_talk_share
FROM (
    SELECT call_id, name, sum(utterances_count) AS said, sum(total_time) AS own,
           sum(sum(total_time)) OVER (PARTITION BY call_id) AS whole
    FROM ({_NAMED_SPEAKERS}) GROUP BY 1, 2
) GROUP BY ALL"""

ASSEMBLE_CALL_DOCUMENTS = f"""
SELECT sides.call_id, id, permalink AS url, coalesce(share_url, '') AS share_url, title, date_text, date_formatted,
       duration, host_name, company_domain, coalesce(names, []) AS participant_names, transcript_text,
       coalesce(asked, []) AS questions, 'extracted' AS status
FROM ({_LATEST_INPUTS}) sides
JOIN ({PAGE_METADATA}) USING (page_id)
JOIN ({DERIVE_CALL_HEADERS}) USING (page_id)
JOIN ({BUILD_TRANSCRIPT_TEXT}) USING (transcription_id)
LEFT JOIN (
    SELECT transcription_id, list(question ORDER BY question_order) AS asked FROM ({DETECT_QUESTIONS}) GROUP BY ALL
) USING (transcription_id)
LEFT JOIN (
    SELECT call_id, list(name ORDER BY speaker_rank) AS names FROM ({MAP_SPEAKER_NAMES}) GROUP BY ALL
) rosters ON rosters.call_id = sides.call_id"""

CALLS_WITHOUT_DOCUMENTS = f"""
SELECT * FROM (
    SELECT sides.call_id,
           CASE WHEN sides.page_id IS NULL THEN 'no_page'
                WHEN usable.page_id IS NULL THEN 'no_metadata'
                WHEN transcription_id IS NULL THEN 'no_transcription' END AS problem
    FROM ({_LATEST_INPUTS}) sides LEFT JOIN ({_PAYLOADS}) usable ON usable.page_id = sides.page_id
) WHERE problem IS NOT NULL"""
