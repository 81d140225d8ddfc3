"""Queries for the call manifest, download progress and pending work."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meetmill.operators import artifacts, manifest
from meetmill.plans import audio
from meetmill.queries import TODAY
from meetmill.session import new_temp_path
from meetmill.sources.datasets import save_json, save_table
from meetmill.sources.parquet import read_table, read_tables


def parse_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest's free-form durations into minutes."""
    return manifest.entry_durations(read_table(spark, data_dir, "call_manifest"))


def plan_pending_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Write the pending calls with all their file paths, and return them with only the main paths."""
    pending = manifest.pending_downloads(
        *read_tables(spark, data_dir, "call_manifest", "progress_log"), today
    )
    work_list = save_table(pending, output_dir or new_temp_path(spark, "work-list"))
    return work_list.select(
        "call_id", "url", "folder_name", "file_stem", "final_path", "audio_path"
    )


def first_media_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist URL to fetch for each call in the manifest."""
    return manifest.media_urls(
        *read_tables(spark, data_dir, "call_manifest", "call_pages")
    )


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, processed, remaining and failed calls in the manifest."""
    return manifest.progress_report(
        *read_tables(spark, data_dir, "call_manifest", "progress_log")
    )


def call_progress_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each call in the progress log, with its success and failure counts."""
    return manifest.call_states(read_table(spark, data_dir, "progress_log"))


def failed_calls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call that has ever failed, with its failed attempt count and latest error."""
    return manifest.failed_calls(read_table(spark, data_dir, "progress_log"))


def missing_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing artifacts (page, audio or transcript) for each call in the manifest."""
    return artifacts.missing_artifacts(
        *read_tables(spark, data_dir, "call_manifest", "artifact_files")
    )


def reclaimable_storage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the size of each completed call's auxiliary files and save the totals as JSON. Nothing is deleted."""
    files = read_table(spark, data_dir, "artifact_files")
    save_json(
        artifacts.reclaimable_totals(files),
        output_dir or new_temp_path(spark, "reclaimable-totals"),
    )
    return artifacts.reclaimable_storage(files)


def reclaimable_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the folders and bytes a cleanup would free, and the final documents it would retain."""
    return artifacts.reclaimable_totals(read_table(spark, data_dir, "artifact_files"))


def plan_file_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the renames and moves needed to migrate the download directory to the current layout."""
    return artifacts.plan_file_moves(read_table(spark, data_dir, "artifact_files"))


def plan_audio_transcriptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return calls without a transcript and the pending step for each. Nothing is fetched or transcribed."""
    inputs = read_tables(
        spark, data_dir, "call_manifest", "call_pages", "artifact_files"
    )
    return audio.pending_transcriptions(*inputs, today).select(*audio.OUTCOME_COLUMNS)
