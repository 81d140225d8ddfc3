"""Parse and validate incoming call documents, and normalize them into the six call tables.

Call :func:`parse_documents` first; the other functions operate on its output, so each body is parsed only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from meetmill.functions.dates import parse_iso_timestamp, parse_ymd_date
from meetmill.functions.durations import duration_minutes
from meetmill.functions.json_values import (
    allow_duplicate_keys,
    parse_json_strict,
    parse_variant_sql,
)
from meetmill.functions.lists import bind, group_by_key
from meetmill.functions.text import integer_id
from meetmill.operators.common import EXTRACTED, evaluate_once, union_all
from meetmill.schemas import VARIANT, CALL_DOCUMENT, CALLS, build_struct
from meetmill.tables import CallTables

MISSING_PLACEHOLDER = "N/A"
MAX_REPORTED_ERRORS = 10

_TOP_LEVEL_SCHEMA = build_struct(**dict.fromkeys(CALL_DOCUMENT.names, VARIANT))


def _field_sql(name: str) -> str:
    return parse_variant_sql(f"json.`{name}`", CALL_DOCUMENT[name].dataType)


# The default applies only when the status key is missing; an explicit null is preserved.
_STATUS_SQL = f"nvl2(json.status, {_field_sql('status')}, '{EXTRACTED}') AS status"


def _document_id() -> Column:
    # The parser reads -0 as 0, so check the raw text for the sign when the id is zero.
    has_minus = expr("get_json_object(replace(body, '-0', '-1'), '$.id') = '-1'")
    return bind(
        integer_id(expr(_field_sql("id"))),
        lambda doc_id: when((doc_id == 0) & has_minus, None).otherwise(doc_id),
    )


def parse_documents(deliveries: DataFrame) -> DataFrame:
    """Parse and validate each ``body``.

    Adds the top-level values as ``json``, the integer ``id``, the ``call_date``, and a rejection ``reason`` that is
    null if the document is valid for the calls table.
    """
    allow_duplicate_keys(deliveries.sparkSession)
    parsed = deliveries.withColumn(
        "json", evaluate_once(parse_json_strict(col("body"), _TOP_LEVEL_SCHEMA))
    ).withColumns(
        {
            "id": _document_id(),
            "call_date": parse_ymd_date(expr(_field_sql("date_formatted"))),
        }
    )
    return parsed.selectExpr(
        "*",
        f"""CASE
            WHEN json IS NULL THEN 'bad_json'
            WHEN id IS NULL THEN 'bad_id'
            WHEN {_field_sql("url")} IS NULL THEN 'no_url'
            WHEN {_field_sql("title")} IS NULL THEN 'no_title'
            WHEN call_date IS NULL THEN 'bad_date'
        END AS reason""",
    )


def filter_readable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("json").isNotNull())


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def preview_documents(parsed: DataFrame) -> DataFrame:
    """Return one pre-import preview row per document, showing missing values as ``N/A``."""
    aliases = {
        "id": "id",
        "title": "title",
        "date": "date_text",
        "host_name": "host_name",
        "duration": "duration",
    }
    return parsed.selectExpr(
        "load_seq",
        "json IS NOT NULL AS readable",
        *(
            f"coalesce({_field_sql(key)}, '{MISSING_PLACEHOLDER}') AS {alias}"
            for key, alias in aliases.items()
        ),
        "coalesce(array_size(try_cast(json.participants AS array<variant>)), 0) AS participant_count",
    )


def conform_documents(parsed: DataFrame) -> DataFrame:
    """Cast readable documents to the declared schema, filling in empty arrays, false host flags and a default status."""
    typed = filter_readable(parsed).selectExpr(
        "load_seq",
        *(
            f"{_field_sql(name)} AS `{name}`"
            for name in CALL_DOCUMENT.names
            if name != "status"
        ),
        _STATUS_SQL,
    )
    defaults = {
        "participants": "transform(nvl(participants, array()), p -> (p.speaker_id, p.name, p.is_host IS TRUE))",
        "summary": """struct(
            summary.purpose,
            nvl(summary.key_takeaways, array()),
            transform(nvl(summary.topics, array()), t -> (t.title, nvl(t.points, array()))),
            nvl(summary.next_steps, array()))""",
        "questions": "nvl(questions, array())",
    }
    return typed.withColumns(
        {
            name: expr(sql).cast(CALL_DOCUMENT[name].dataType)
            for name, sql in defaults.items()
        }
    )


def flatten_documents(parsed: DataFrame) -> DataFrame:
    """Flatten each document into the calls table columns plus its ``questions``.

    ``duration_seq`` and ``transcript_seq`` are set to ``load_seq`` if the corresponding key is present, even if null.
    The merge needs them because a document that omits the key must not overwrite the previous value.
    """
    passthrough_fields = (
        "url",
        "share_url",
        "title",
        "date_formatted",
        "host_name",
        "company_domain",
        "questions",
    )
    count_sources = {
        "participant_count": "participants_data",
        "topics_count": "summary_data.topics",
        "questions_count": "questions",
        "key_takeaways_count": "summary_data.key_takeaways",
        "next_steps_count": "summary_data.next_steps",
    }
    typed = parsed.withColumnRenamed("body", "raw_data").selectExpr(
        "* EXCEPT (json)",
        *(f"{_field_sql(name)} AS {name}" for name in passthrough_fields),
        f"{_field_sql('duration')} AS duration_raw",
        f"{_field_sql('extracted_at')} AS extracted_at",
        f"{_field_sql('summary')} AS summary_data",
        f"coalesce({_field_sql('participants')}, array()) AS participants_data",
        f"nvl2(json.transcript_text, struct({_field_sql('transcript_text')} AS transcript_text), NULL) AS transcript_data",
        _STATUS_SQL,
        "nvl2(json.duration, load_seq, NULL) AS duration_seq",
        "nvl2(json.transcript_text, load_seq, NULL) AS transcript_seq",
    )
    return typed.withColumns(
        {
            "duration_minutes": duration_minutes(col("duration_raw")),
            "extracted_at": parse_iso_timestamp(col("extracted_at")),
            **{
                name: expr(f"coalesce(array_size({array_col}), 0)")
                for name, array_col in count_sources.items()
            },
        }
    )


def with_questions(calls: DataFrame) -> DataFrame:
    """Add ``questions`` to stored calls by parsing their raw JSON; it is the only array not stored in a column."""
    allow_duplicate_keys(calls.sparkSession)
    parsed = calls.withColumn(
        "json", parse_json_strict(col("raw_data"), build_struct(questions=VARIANT))
    )
    return parsed.selectExpr(
        "* EXCEPT (json)", f"{_field_sql('questions')} AS questions"
    )


def _explode_entries(
    calls: DataFrame, array_col: Column | str, *columns: str
) -> DataFrame:
    """Explode an array into child rows. ``columns`` are SQL expressions over each ``entry`` and its ``position``."""
    entries = calls.select(
        "id", "updated_at", posexplode(array_col).alias("position", "entry")
    )
    return entries.selectExpr("id AS call_id", *columns, "updated_at AS created_at")


def participant_rows(calls: DataFrame) -> DataFrame:
    """Return participants with a non-null speaker id and name, keeping each call's first entry per speaker id."""
    valid_entries = expr(
        "filter(participants_data, p -> p.speaker_id IS NOT NULL AND p.name IS NOT NULL)"
    )
    deduplicated = transform(
        group_by_key(valid_entries, lambda entry: entry["speaker_id"]),
        lambda group: group["items"][0],
    )
    return _explode_entries(
        calls,
        deduplicated,
        "entry.speaker_id",
        "entry.name",
        "entry.is_host IS TRUE AS is_host",
    )


def topic_rows(calls: DataFrame) -> DataFrame:
    columns = (
        "entry.title",
        "coalesce(entry.points, array()) AS points",
        "position AS topic_order",
    )
    return _explode_entries(calls, "summary_data.topics", *columns).dropna(
        subset="title"
    )


def takeaway_rows(calls: DataFrame) -> DataFrame:
    columns = ("entry AS takeaway", "position AS takeaway_order")
    return _explode_entries(calls, "summary_data.key_takeaways", *columns).dropna(
        subset="takeaway"
    )


def next_step_rows(calls: DataFrame) -> DataFrame:
    return _explode_entries(
        calls, "summary_data.next_steps", "entry AS step", "position AS step_order"
    ).dropna(subset="step")


def question_rows(calls: DataFrame) -> DataFrame:
    columns = ("entry.speaker_id", "entry.question", "position AS question_order")
    return _explode_entries(calls, "questions", *columns).dropna(subset="question")


# Maps each child table to its source column in a flattened document and the function that builds its rows.
CHILD_TABLE_BUILDERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "call_participants": ("participants_data", participant_rows),
    "call_topics": ("summary_data", topic_rows),
    "call_takeaways": ("summary_data", takeaway_rows),
    "call_next_steps": ("summary_data", next_step_rows),
    "call_questions": ("questions", question_rows),
}


def child_tables(calls: DataFrame) -> list[DataFrame]:
    return [build_rows(calls) for _, build_rows in CHILD_TABLE_BUILDERS.values()]


def normalize(calls: DataFrame) -> CallTables:
    """Normalize calls into the six tables. The input must include the ``questions`` column."""
    return CallTables(calls.selectExpr(CALLS.names), *child_tables(calls))


def import_report(parsed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return a one-row import summary with document counts, new and updated call counts, and the first errors."""
    id_counts = parsed.groupBy(when(col("reason").isNull(), col("id")).alias("id")).agg(
        count("*").alias("documents")
    )
    flagged_ids = id_counts.join(
        calls.select("id", lit(True).alias("stored")), "id", "left"
    )
    error = struct(
        "load_seq", concat_ws(": ", "file_name", "reason").alias("text")
    ).alias("error")
    first_errors = (
        filter_rejected(parsed)
        .select(error)
        .orderBy("error")
        .limit(MAX_REPORTED_ERRORS)
    )
    return union_all([flagged_ids, first_errors]).selectExpr(
        "coalesce(sum(documents), 0) AS total",
        "coalesce(sum(documents) FILTER (WHERE id IS NOT NULL), 0) AS imported",
        "coalesce(sum(documents) FILTER (WHERE id IS NULL), 0) AS failed",
        "count(id) - count(stored) AS new_calls",
        "count(stored) AS updated_calls",
        "sort_array(collect_list(error)).text AS errors",
    )
