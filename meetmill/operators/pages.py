"""Extract call metadata from the JSON in a saved page's first ``data-page`` attribute."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    date_format,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from meetmill.functions.dates import iso_local_date
from meetmill.functions.durations import duration_label
from meetmill.functions.json_values import (
    allow_duplicate_keys,
    parse_json_strict,
    cast_to_schema_sql,
)
from meetmill.functions.text import (
    decode_entities,
    email_domain,
    full_name,
    coalesce_string,
)
from meetmill.operators.common import evaluate_once
from meetmill.operators.cues import cue_line, preview_list
from meetmill.schemas import DOUBLE, PAGE_PAYLOAD, TEXT

PAYLOAD_PATTERN = 'data-page="([^"]*)"'
CARD_PREVIEW_LENGTH = 100

METADATA_COLUMNS = (
    "page_id",
    "call_id",
    "id",
    "title",
    "started_at",
    "permalink",
    "duration_minutes",
    "recording_seconds",
    "share_url",
    "highlight_count",
    "action_item_count",
    "speaker_count",
    "bookmark_count",
    "host_name",
    "host_email",
)
HEADER_COLUMNS = ("date_formatted", "date_text", "duration", "company_domain")

_CARD_TEMPLATE = """\
Título: %s
ID: %s
Duração (min): %s
Início: %s
Link: %s
Organizador: %s <%s>

Presentes
%s

Destaques: %s
Ações: %s
Falantes: %s

Trechos
%s"""


def _props_field_sql(parent: str, name: str) -> str:
    data_type = PAGE_PAYLOAD["props"].dataType[parent].dataType[name].dataType
    return cast_to_schema_sql(f"payload.props.{parent}.{name}", data_type)


def _call_field_sql(name: str) -> str:
    return _props_field_sql("call", name)


def _current_user_field_sql(name: str) -> str:
    return _props_field_sql("currentUser", name)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add flattened metadata columns and a ``problem`` column that is null when the payload is valid.

    The host is the user who was signed in when the page was saved. Values of the wrong type are treated as missing.
    """
    allow_duplicate_keys(pages.sparkSession)
    raw_payload = regexp_extract("html", PAYLOAD_PATTERN, 1)
    parsed = pages.withColumn(
        "payload",
        evaluate_once(parse_json_strict(decode_entities(raw_payload), PAGE_PAYLOAD)),
    )
    is_valid = col("payload").isNotNull()
    error = (
        when(is_valid, None)
        .when(coalesce_string("html") == "", "no_html")
        .when(col("html").rlike(PAYLOAD_PATTERN), "broken_payload")
        .otherwise("no_payload")
    )
    host_name = when(
        is_valid,
        full_name(
            expr(_current_user_field_sql("first_name")),
            expr(_current_user_field_sql("last_name")),
        ),
    )
    seconds_sql = (
        f"try_variant_get({_call_field_sql('recording')}, '$.duration_seconds')"
    )
    share_url_sql = (
        f"try_variant_get({_call_field_sql('universalShareable')}, '$.shareUrl')"
    )
    return parsed.withColumns({"problem": error, "host_name": host_name}).selectExpr(
        "*",
        *(
            f"{_call_field_sql(name)} AS {name}"
            for name in ("id", "title", "started_at", "permalink", "duration_minutes")
        ),
        *(
            f"coalesce({_call_field_sql(name)}, 0) AS {name}"
            for name in ("highlight_count", "action_item_count")
        ),
        f"{cast_to_schema_sql(seconds_sql, DOUBLE)} AS recording_seconds",
        f"{cast_to_schema_sql(share_url_sql, TEXT)} AS share_url",
        "coalesce(array_size(payload.props.call.speakers), 0) AS speaker_count",
        "coalesce(array_size(payload.props.call.bookmarks), 0) AS bookmark_count",
        f"{_current_user_field_sql('email')} AS host_email",
        f"""transform(
            coalesce({_call_field_sql("speakers")}, array()),
            s -> named_struct('speaker_id', s.id, 'name', s.name, 'is_host', s.is_host IS TRUE)
        ) AS speakers""",
    )


def page_metadata(pages: DataFrame) -> DataFrame:
    """Parse pages and return those with a valid payload."""
    return parse_pages(pages).filter(col("payload").isNotNull())


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Return pages that have no valid payload and must be saved again, with the failure reason."""
    return (
        parse_pages(pages)
        .filter(col("payload").isNull())
        .select("page_id", "call_id", "problem")
    )


def metadata_sections(extracted_at: datetime) -> list[Column]:
    """Return the columns that group a parsed page's fields into the nested sections of the metadata dataset."""

    def call_fields_sql(*names: str) -> str:
        return ", ".join(f"{_call_field_sql(name)} AS {name}" for name in names)

    sections = {
        "call": f"""struct(
            id, title, started_at, permalink, duration_minutes, {_call_field_sql("duration")} AS duration_seconds,
            {call_fields_sql("live_stream_id", "topic", "state", "internal", "test_call", "recording_duration")})""",
        "host": f"""struct(
            {_current_user_field_sql("id")} AS id, host_name AS name, host_email AS email, {_current_user_field_sql("avatar_url")} AS avatar_url)""",
        "participants": "speakers",
        "recording": f"""struct(
            recording_seconds AS seconds, highlight_count, action_item_count,
            {call_fields_sql("video_url", "thumbnail_url")}, {_call_field_sql("recording")} AS details)""",
        "bookmarks": f"coalesce({_call_field_sql('bookmarks')}, array())",
        "sharing": f"""struct(
            share_url, {_call_field_sql("sharedRecordingWithAttendees")} IS TRUE AS shared_with_attendees,
            {_call_field_sql("universalShareable")} AS details)""",
    }
    return [
        *(expr(f"{section} AS `{name}`") for name, section in sections.items()),
        preview_list().alias("preview"),
        lit(extracted_at).alias("extracted_at"),
    ]


def page_participants(metadata: DataFrame) -> DataFrame:
    """Explode each page's metadata into one row per speaker."""
    speakers = metadata.select(
        "page_id", posexplode("speakers").alias("speaker_order", "speaker")
    )
    return speakers.select("page_id", "speaker_order", "speaker.*")


def with_headers(metadata: DataFrame) -> DataFrame:
    """Add the call document's header columns: dates, duration label and company domain. Unknown values are empty."""
    start_date = iso_local_date(col("started_at"))
    return metadata.withColumns(
        {
            "date_formatted": coalesce_string(start_date.cast("string")),
            "date_text": coalesce_string(date_format(start_date, "MMM dd, yyyy")),
            "duration": duration_label(col("recording_seconds")),
            "company_domain": email_domain(col("host_email")),
        }
    )


def with_cards(metadata: DataFrame) -> DataFrame:
    """Add a human-readable ``card`` to each parsed page, along with its ``roster`` and ``preview`` lines."""

    def format_preview_line(cue: Column) -> Column:
        return cue_line(
            cue["cue_id"],
            concat(cue["text"].substr(1, CARD_PREVIEW_LENGTH), lit("...")),
        )

    def format_fields(*names: str) -> list[Column]:
        return [expr(f"nvl(string({name}), '-')") for name in names]

    roster = expr(
        "transform(speakers, s -> if(s.is_host, 'Host: ', 'Participante: ') || nvl(s.name, ''))"
    )
    card_inputs = metadata.withColumns(
        {"roster": roster, "preview": transform(preview_list(), format_preview_line)}
    )
    card = format_string(
        _CARD_TEMPLATE,
        *format_fields(
            "title",
            "id",
            "duration_minutes",
            "started_at",
            "permalink",
            "host_name",
            "host_email",
        ),
        array_join("roster", "\n"),
        *format_fields("highlight_count", "action_item_count", "speaker_count"),
        array_join("preview", "\n"),
    )
    return card_inputs.withColumn("card", card)


def summary_cards(metadata: DataFrame) -> DataFrame:
    return with_cards(metadata).select(
        "page_id", "call_id", "roster", "preview", "card"
    )
