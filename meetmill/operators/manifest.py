"""Reconcile the call manifest with the progress log. Call ids are compared as exact strings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from meetmill.functions.dates import free_form_date
from meetmill.functions.durations import duration_minutes
from meetmill.functions.filenames import (
    AUXILIARY_SUFFIXES,
    FINAL_SUFFIX,
    file_stem,
    folder_name,
)
from meetmill.operators.common import earliest_per_key, latest_per_key, union_all

PROCESSED = "processed"
FAILED = "failed"
SKIPPED = "skipped"

PLAYLIST_EXTENSION = ".m3u8"


def _outcome_is(outcome: str) -> Column:
    return col("outcome") == outcome


def manifest_call_ids(manifest: DataFrame) -> DataFrame:
    return manifest.select("call_id").dropna().distinct()


def normalize_entries(manifest: DataFrame, today: date) -> DataFrame:
    """Flag entries missing an id, url or title, and coalesce ``date_formatted``, parsed ``date_text`` and ``today``."""
    day = coalesce(
        nullif("date_formatted", lit("")),
        free_form_date(col("date_text")).cast("string"),
        lit(str(today)),
    )
    is_complete = expr("call_id IS NOT NULL AND url IS NOT NULL AND title IS NOT NULL")
    return manifest.select(
        "entry_no",
        "call_id",
        "url",
        "title",
        is_complete.alias("is_complete"),
        day.alias("day_text"),
    )


def entry_durations(manifest: DataFrame) -> DataFrame:
    """Parse each entry's duration in minutes, both as the loader does and with ``m`` accepted as a minutes unit."""
    duration_text = col("duration")
    return manifest.select(
        "entry_no",
        duration_minutes(duration_text).alias("duration_minutes"),
        duration_minutes(duration_text, short_minutes=True).alias("corrected_minutes"),
    )


def build_file_paths(manifest: DataFrame, today: date) -> DataFrame:
    """Build each call's eleven file paths from its first complete manifest entry."""
    calls = earliest_per_key(
        normalize_entries(manifest, today).filter("is_complete"), "call_id", "entry_no"
    )
    day, call_id = col("day_text"), col("call_id")
    path_parts = calls.select(
        "call_id",
        "url",
        folder_name(day, call_id).alias("folder_name"),
        file_stem(col("title"), day, call_id).alias("file_stem"),
    )
    return path_parts.selectExpr(
        "*",
        f"file_stem || '{FINAL_SUFFIX}' AS final_path",
        *(
            f"folder_name || '/' || file_stem || '{suffix}' AS {file_type}_path"
            for file_type, suffix in AUXILIARY_SUFFIXES.items()
        ),
    )


def pending_downloads(
    manifest: DataFrame, progress: DataFrame, today: date
) -> DataFrame:
    """Return unprocessed calls, including previously failed ones, with their file paths."""
    processed_ids = progress.filter(_outcome_is(PROCESSED)).select("call_id").distinct()
    return build_file_paths(manifest, today).join(processed_ids, "call_id", "left_anti")


def _playlist_url() -> Column:
    return get(
        F.filter("request_urls", lambda url: url.contains(PLAYLIST_EXTENSION)), 0
    ).alias("media_url")


def media_urls(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the first playlist URL requested by each manifest call's latest page. Set ``failed`` if there is none."""
    latest_pages = latest_per_key(
        pages.select("call_id", "page_id", _playlist_url()), "call_id", "page_id"
    )
    return (
        manifest_call_ids(manifest)
        .join(latest_pages, "call_id", "left")
        .withColumn("failed", col("media_url").isNull())
    )


def plan_attempts(
    manifest: DataFrame,
    progress: DataFrame,
    pages: DataFrame,
    transcriptions: DataFrame,
    require_media: bool = True,
) -> DataFrame:
    """Determine each manifest call's outcome for this run, and select its latest page and transcription.

    A call fails if its page requested no playlist, unless ``require_media`` is disabled. Disable it for pages whose
    requests were not recorded. Page and transcription bodies are not read, and the four inputs share one aggregation.
    """
    combined = union_all(
        [
            manifest.select("call_id", "entry_no", "title"),
            progress.select("call_id", "outcome"),
            pages.select("call_id", "page_id", _playlist_url()),
            transcriptions.select("call_id", "transcription_id"),
        ]
    )
    calls = combined.groupBy("call_id").agg(
        count("entry_no").alias("entries"),
        min_by("title", "entry_no").alias("title"),
        bool_or(_outcome_is(PROCESSED)).alias("done"),
        F.max("page_id").alias("page_id"),
        max_by("media_url", "page_id").alias("media_url"),
        F.max("transcription_id").alias("transcription_id"),
    )
    error = (
        when(col("done"), None)
        .when(col("media_url" if require_media else "page_id").isNull(), "no_media")
        .when(col("transcription_id").isNull(), "no_transcription")
    )
    outcome = (
        when(col("done"), SKIPPED).when(error.isNull(), PROCESSED).otherwise(FAILED)
    )
    return calls.filter("call_id IS NOT NULL AND entries > 0").select(
        "call_id",
        outcome.alias("outcome"),
        error.alias("error"),
        "title",
        "page_id",
        "transcription_id",
    )


def _entry_counts() -> list[Column]:
    return [
        count_if(_outcome_is(outcome)).alias(f"{outcome}_entries")
        for outcome in (PROCESSED, FAILED)
    ]


def call_states(progress: DataFrame) -> DataFrame:
    """Count successes and failures per logged call. A call with at least one success has state ``processed``."""
    counts = (
        progress.filter(col("outcome").isin(PROCESSED, FAILED))
        .groupBy("call_id")
        .agg(*_entry_counts())
    )
    state = when(col("processed_entries") > 0, PROCESSED).otherwise(FAILED)
    return counts.select(
        "call_id", state.alias("state"), "processed_entries", "failed_entries"
    )


def progress_report(manifest: DataFrame, progress: DataFrame) -> DataFrame:
    """Return a single-row summary of processing progress for the manifest."""
    combined = union_all(
        [manifest.select("call_id", "entry_no"), progress.select("call_id", "outcome")]
    )
    calls = combined.groupBy("call_id").agg(
        count("entry_no").alias("entries"), *_entry_counts()
    )
    in_manifest = col("call_id").isNotNull() & (col("entries") > 0)
    is_processed = col("processed_entries") > 0
    return calls.agg(
        zeroifnull(F.sum("entries")).alias("total_entries"),
        count_if(in_manifest).alias("total_calls"),
        count_if(in_manifest & is_processed).alias("processed_calls"),
        count_if(in_manifest & ~is_processed).alias("remaining_calls"),
        count_if(in_manifest & ~is_processed & (col("failed_entries") > 0)).alias(
            "failed_calls"
        ),
        zeroifnull(F.sum("failed_entries")).alias("failed_attempts"),
    )


def failed_calls(progress: DataFrame) -> DataFrame:
    """Return calls that failed at least once, with their failure count, latest error and recovery flag."""
    is_failed = _outcome_is(FAILED)
    latest_failure = F.max(when(is_failed, struct("attempted_at", "error", "title")))
    return (
        progress.groupBy("call_id")
        .agg(
            count_if(is_failed).alias("attempts"),
            F.min(when(is_failed, col("attempted_at"))).alias("first_failed_at"),
            latest_failure["attempted_at"].alias("last_failed_at"),
            latest_failure["title"].alias("title"),
            latest_failure["error"].alias("last_error"),
            bool_or(_outcome_is(PROCESSED)).alias("recovered"),
        )
        .filter("attempts > 0")
    )
