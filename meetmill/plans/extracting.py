"""Standalone extraction steps. Each parses its input once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from meetmill.functions.filenames import document_file_name
from meetmill.operators import assembly, pages, transcripts
from meetmill.schemas import CALL_DOCUMENT, PAGE_METADATA
from meetmill.session import run_in_parallel, materialize
from meetmill.sources.datasets import JSON_OPTIONS, save_json, save_table
from meetmill.sources.whole_files import write_files


def save_page_metadata(
    saved_pages: DataFrame, folder: str, run_time: datetime
) -> DataFrame:
    """Write nested ``metadata`` and the ``unusable_pages`` as JSON, and return the flat metadata."""
    parsed = pages.parse_pages(saved_pages).select(
        *pages.METADATA_COLUMNS, "problem", *pages.metadata_sections(run_time)
    )
    parsed = materialize(parsed, "page-metadata")
    valid_pages = parsed.filter("problem IS NULL")
    invalid_pages = parsed.filter("problem IS NOT NULL")
    run_in_parallel(
        parsed.sparkSession,
        [
            lambda: save_json(
                valid_pages.select("page_id", "call_id", *PAGE_METADATA.names),
                f"{folder}/metadata",
            ),
            lambda: save_json(
                invalid_pages.select("page_id", "call_id", "problem"),
                f"{folder}/unusable_pages",
            ),
        ],
    )
    return valid_pages.select(*pages.METADATA_COLUMNS)


def save_utterances(transcriptions: DataFrame, path: str) -> DataFrame:
    """Write a table with one row per utterance, and return it."""
    return save_table(transcripts.flatten_utterances(transcriptions), path)


def save_documents(
    saved_pages: DataFrame, transcriptions: DataFrame, folder: str, run_time: datetime
) -> DataFrame:
    """Write call ``documents`` and excluded calls (``left_out_calls/``) as JSON, and return the saved documents."""
    assembled = materialize(
        assembly.assemble_documents(saved_pages, transcriptions, run_time),
        "assembled-calls",
    )
    documents, _ = run_in_parallel(
        assembled.sparkSession,
        [
            lambda: save_json(
                assembly.finished_documents(assembled), f"{folder}/documents"
            ),
            lambda: save_json(
                assembly.excluded_calls(assembled), f"{folder}/left_out_calls"
            ),
        ],
    )
    return documents


def save_document_files(documents: DataFrame, folder: str) -> int:
    """Write each final document to its own ``_final.json`` file in a new folder, and return the file count."""
    file_name = document_file_name(col("title"), col("date_formatted"), col("call_id"))
    content = to_json(struct(*CALL_DOCUMENT.names), {**JSON_OPTIONS, "pretty": "true"})
    return write_files(
        documents.select(file_name.alias("file_path"), content.alias("content")), folder
    )
