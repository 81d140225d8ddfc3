"""Combine each call's latest page and latest transcription to resolve speaker names and build the call document."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from meetmill.functions.lists import coalesce_array
from meetmill.functions.text import coalesce_string
from meetmill.operators.common import EXTRACTED, union_all
from meetmill.operators.cues import cue_speakers
from meetmill.operators.pages import HEADER_COLUMNS, parse_pages, with_headers
from meetmill.operators.transcripts import (
    question_list,
    speaker_labels,
    speaker_list,
    stand_in_name,
    transcript_text,
)
from meetmill.schemas import SUMMARY

# Default purpose prefix for calls without a summary, and the placeholder for a missing title.
PURPOSE_TEMPLATE = "Demo e apresentação do "
UNTITLED = "produto"


def union_pages_and_transcriptions(
    pages: DataFrame, page: Column, transcriptions: DataFrame, speech: Column
) -> DataFrame:
    """Union both inputs, selecting ``page`` for each page and ``speech`` for each transcription."""
    return union_all(
        [
            pages.select("call_id", "page_id", page.alias("page")),
            transcriptions.select(
                "call_id", "transcription_id", speech.alias("speech")
            ),
        ]
    )


def merge_latest_inputs(inputs: DataFrame) -> DataFrame:
    """Return one row per call with its latest ``page`` and ``speech``, each null if that input is missing.

    The output can be merged again with this function.
    """
    return inputs.groupBy("call_id").agg(
        F.max("page_id").alias("page_id"),
        max_by("page", "page_id").alias("page"),
        F.max("transcription_id").alias("transcription_id"),
        max_by("speech", "transcription_id").alias("speech"),
    )


def pair_latest(
    pages: DataFrame, page: Column, transcriptions: DataFrame, speech: Column
) -> DataFrame:
    """Return ``page`` from the latest page and ``speech`` from the latest transcription of each call.

    Both inputs are combined in a single aggregation, so raw markup is never shuffled, and partial aggregation reduces
    a call with many saved versions to one row per task.
    """
    return merge_latest_inputs(
        union_pages_and_transcriptions(pages, page, transcriptions, speech)
    )


def _map_speaker_names(labels: Column) -> Column:
    """Map speaker labels to the page's speaker names by position. Returns an empty array if the page has no cues."""
    names = col("page.names")

    def build_participant(label: Column, position: Column) -> Column:
        name = coalesce(get(names, position), stand_in_name(label))
        return struct(
            label.alias("speaker_id"),
            name.alias("name"),
            name.eqNullSafe(col("page.host_name")).alias("is_host"),
        )

    return coalesce_array(when(size(names) > 0, transform(labels, build_participant)))


def _names_and_host() -> list[Column | str]:
    return [cue_speakers().alias("names"), "host_name"]


def speaker_names(pages: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Return one row per call and speaker label, with the name matched by order of first appearance."""
    paired = pair_latest(
        parse_pages(pages),
        struct(*_names_and_host()),
        transcriptions,
        speaker_labels("utterances"),
    )
    speakers = paired.select(
        "call_id",
        posexplode(_map_speaker_names(col("speech"))).alias("position", "seat"),
    )
    return speakers.selectExpr(
        "call_id",
        "seat.speaker_id",
        "position + 1 AS speaker_rank",
        "seat.name",
        "seat.is_host",
    )


def talk_time_by_person(pages: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Aggregate talk time per speaker name across all calls. The average share excludes calls with no talk time."""
    paired = pair_latest(
        parse_pages(pages),
        struct(*_names_and_host()),
        transcriptions,
        speaker_list("utterances"),
    )
    speakers = paired.selectExpr(
        "*", "aggregate(speech, 0L, (time, s) -> time + s.total_time) AS call_time"
    ).select(
        "call_id",
        "call_time",
        inline(arrays_zip(_map_speaker_names(col("speech.speaker")), "speech")).alias(
            "seat", "said"
        ),
    )
    per_call = (
        speakers.filter(col("seat").isNotNull())
        .groupBy("call_id", "call_time", "seat.name")
        .agg(
            F.sum("said.utterances_count").alias("utterances"),
            F.sum("said.total_time").alias("time"),
        )
    )
    return per_call.groupBy("name").agg(
        count("*").alias("call_count"),
        F.sum("utterances").alias("utterances_count"),
        F.sum("time").alias("total_time"),
        avg(when(col("call_time") > 0, try_divide("time", "call_time"))).alias(
            "avg_talk_share"
        ),
    )


def default_summary(title: Column, template: str = PURPOSE_TEMPLATE) -> Column:
    purpose = concat(lit(template), coalesce(title, lit(UNTITLED)))
    return struct(purpose, array(), array(), array()).cast(SUMMARY)


def summary_overview() -> list[Column | str]:
    """Flatten the ``summary`` struct into columns, replacing null arrays with empty ones."""
    return [
        "summary.purpose",
        coalesce_array("summary.key_takeaways").alias("key_takeaways"),
        coalesce_array("summary.topics.title").alias("topic_titles"),
        coalesce_array("summary.next_steps").alias("next_steps"),
    ]


def with_supplied_summaries(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``supplied_summary`` (null if unmatched) to a DataFrame with ``call_id`` and document ``id`` columns.

    The join key is ``call_id`` if ``summaries`` has that column, otherwise ``id``. ``summaries`` must contain either a
    ``summary_data`` struct, like the calls table, or that struct's fields as columns. Duplicate keys are resolved by
    taking the maximum summary in struct order.
    """
    join_key = "call_id" if "call_id" in summaries.columns else "id"
    summary = (
        col("summary_data")
        if "summary_data" in summaries.columns
        else struct(*SUMMARY.names)
    )
    summaries_by_key = summaries.groupBy(col(join_key).cast("string").alias(join_key))
    return df.join(
        summaries_by_key.agg(F.max(summary.cast(SUMMARY)).alias("supplied_summary")),
        join_key,
        "left",
    )


def attach_summaries(
    metadata: DataFrame, calls: DataFrame, template: str = PURPOSE_TEMPLATE
) -> DataFrame:
    """Return the stored call summary for each page, falling back to a default built from its title."""
    supplied_summary = col("supplied_summary")
    with_summary = with_supplied_summaries(metadata, calls).withColumn(
        "summary", coalesce(supplied_summary, default_summary(col("title"), template))
    )
    return with_summary.select(
        "page_id", supplied_summary.isNotNull().alias("supplied"), *summary_overview()
    )


def document_page_columns() -> list[Column | str]:
    """Return the columns needed to build a document from a parsed page with headers."""
    return [
        "problem",
        "id",
        "permalink",
        "share_url",
        "title",
        *HEADER_COLUMNS,
        *_names_and_host(),
    ]


def document_inputs(pages: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Union pages and transcriptions, selecting only the fields needed to build a document."""
    speech = coalesce_array(arrays_zip("utterances.speaker", "utterances.text"))
    return union_pages_and_transcriptions(
        with_headers(parse_pages(pages)),
        struct(*document_page_columns()),
        transcriptions,
        speech,
    )


def with_documents(
    inputs: DataFrame,
    extracted_at: datetime,
    template: str = PURPOSE_TEMPLATE,
    use_names: bool = False,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Add a nested ``document`` to each call's merged inputs, or a ``problem`` explaining why it cannot be built.

    Transcripts use speaker labels, or the matched names if ``use_names`` is set. Calls with no match in
    ``summaries`` (see :func:`with_supplied_summaries`) get a default summary built from the title.
    """
    page = col("page")
    summary = default_summary(page["title"], template)
    if summaries is not None:
        inputs = with_supplied_summaries(
            inputs.withColumn("id", page["id"]), summaries
        ).drop("id")
        summary = coalesce("supplied_summary", summary)

    def resolve_speaker_name(label: Column) -> Column:
        names_by_label = map_from_arrays("roster.speaker_id", "roster.name")
        return coalesce(try_element_at(names_by_label, label), stand_in_name(label))

    document = struct(
        "page.id",
        page["permalink"].alias("url"),
        coalesce_string("page.share_url").alias("share_url"),
        "page.title",
        page["date_text"].alias("date"),
        "page.date_formatted",
        "page.duration",
        "page.host_name",
        "page.company_domain",
        col("roster").alias("participants"),
        summary.alias("summary"),
        transcript_text(
            "speech", resolve_speaker_name if use_names else stand_in_name
        ).alias("transcript_text"),
        question_list("speech").alias("questions"),
        lit(f"{extracted_at.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%fZ}").alias(
            "extracted_at"
        ),
        lit(EXTRACTED).alias("status"),
    )
    problem = (
        when(page.isNull(), "no_page")
        .when(page["problem"].isNotNull(), "no_metadata")
        .when(col("speech").isNull(), "no_transcription")
    )
    validated = inputs.withColumns(
        {"problem": problem, "roster": _map_speaker_names(speaker_labels("speech"))}
    )
    return validated.withColumn("document", when(col("problem").isNull(), document))


def assemble_documents(
    pages: DataFrame,
    transcriptions: DataFrame,
    extracted_at: datetime,
    template: str = PURPOSE_TEMPLATE,
    use_names: bool = False,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return the ``document`` or ``problem`` for every call that has a page or a transcription."""
    inputs = merge_latest_inputs(document_inputs(pages, transcriptions))
    return with_documents(inputs, extracted_at, template, use_names, summaries).select(
        "call_id", "problem", "document"
    )


def finished_documents(assembled: DataFrame) -> DataFrame:
    """Return the successfully assembled documents in the import schema, along with their ``call_id``."""
    return assembled.filter(col("problem").isNull()).select("call_id", "document.*")


def excluded_calls(assembled: DataFrame) -> DataFrame:
    return assembled.filter(col("problem").isNotNull()).select("call_id", "problem")


def document_overview(documents: DataFrame) -> DataFrame:
    """Flatten assembled documents, with participants and questions as string arrays."""
    return documents.selectExpr(
        "call_id",
        "id",
        "url",
        "share_url",
        "title",
        "date AS date_text",
        "date_formatted",
        "duration",
        "host_name",
        "company_domain",
        "participants.name AS participant_names",
        "transcript_text",
        "questions.question AS questions",
        "status",
    )
