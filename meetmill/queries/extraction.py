"""Queries that extract metadata, transcripts, speakers and call documents from saved pages and transcriptions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meetmill.functions.filenames import sanitize_title
from meetmill.functions.text import coalesce_string
from meetmill.operators import assembly, cues, pages, transcripts
from meetmill.operators.documents import flatten_documents, parse_documents
from meetmill.plans.extracting import save_document_files, save_documents
from meetmill.queries import RUN_TIME
from meetmill.session import new_temp_path
from meetmill.sources.datasets import save_json, save_texts
from meetmill.sources.inputs import read_documents
from meetmill.sources.parquet import read_calls, read_for_parsing


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "call_pages")


def _read_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_metadata(_read_pages(spark, data_dir))


def _read_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "transcriptions")


def unusable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that must be downloaded again because they have no parseable metadata."""
    return pages.unusable_pages(_read_pages(spark, data_dir))


def extract_page_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the speakers from each page's metadata."""
    return pages.page_participants(_read_page_metadata(spark, data_dir))


def derive_call_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the call document's dates, duration label and company domain from each page."""
    return pages.with_headers(_read_page_metadata(spark, data_dir)).select(
        "page_id", *pages.HEADER_COLUMNS
    )


def call_summary_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable summary card for each page."""
    cards = pages.summary_cards(_read_page_metadata(spark, data_dir))
    return save_texts(cards, output_dir or new_temp_path(spark, "summary-cards")).drop(
        "call_id"
    )


def attach_call_summaries(
    spark: SparkSession, data_dir: str, template: str = assembly.PURPOSE_TEMPLATE
) -> DataFrame:
    """Return each page's stored summary, falling back to a default built from its title."""
    return assembly.attach_summaries(
        _read_page_metadata(spark, data_dir), read_calls(spark, data_dir), template
    )


def extract_page_cues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's embedded transcript as a JSON dataset of cues."""
    return save_json(
        cues.page_cues(_read_pages(spark, data_dir)),
        output_dir or new_temp_path(spark, "cues"),
    ).drop("call_id")


def extract_cue_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first ten transcript quotes from each page."""
    return cues.cue_previews(_read_pages(spark, data_dir))


def cue_speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each page's cues into speaker turns."""
    return cues.speaker_turns(_read_pages(spark, data_dir))


def cue_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's embedded transcript as human-readable text."""
    return save_texts(
        cues.cue_transcripts(_read_pages(spark, data_dir)),
        output_dir or new_temp_path(spark, "cue-transcripts"),
    )


def speaker_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON dataset of speakers with their segments, and return each speaker's totals."""
    speakers = transcripts.speaker_stats(_read_transcriptions(spark, data_dir))
    return save_json(speakers, output_dir or new_temp_path(spark, "speakers")).drop(
        "call_id", "segments"
    )


def utterance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcription's utterances as timestamped lines in chronological order."""
    return transcripts.utterance_timeline(_read_transcriptions(spark, data_dir))


def speaker_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable speaker and timeline report for each transcription."""
    reports = transcripts.speaker_reports(_read_transcriptions(spark, data_dir))
    return save_texts(reports, output_dir or new_temp_path(spark, "speaker-reports"))


def build_transcript_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transcription as one speaker-labelled text."""
    texts = transcripts.transcript_texts(_read_transcriptions(spark, data_dir))
    return save_texts(texts, output_dir or new_temp_path(spark, "transcripts"))


def detect_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utterances that match the question heuristic."""
    return transcripts.detect_questions(_read_transcriptions(spark, data_dir))


def map_speaker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each call's speaker labels to participant names."""
    return assembly.speaker_names(
        _read_pages(spark, data_dir), _read_transcriptions(spark, data_dir)
    )


def talk_time_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate talk time per person across all transcribed calls."""
    return assembly.talk_time_by_person(
        _read_pages(spark, data_dir), _read_transcriptions(spark, data_dir)
    )


def assemble_call_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write a document for each call that has a usable page and a transcription, and return them flattened."""
    target_dir = output_dir or new_temp_path(spark, "call-documents")
    documents = save_documents(
        _read_pages(spark, data_dir),
        _read_transcriptions(spark, data_dir),
        target_dir,
        run_time,
    )
    return assembly.document_overview(documents)


def export_document_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each assembled document to a separate file, and return each file's import validation result.

    ``title_shortened`` flags files whose sanitized title was truncated to fit the file name length limit.
    """
    target_dir = output_dir or new_temp_path(spark, "document-files")
    assembled = assembly.assemble_documents(
        _read_pages(spark, data_dir), _read_transcriptions(spark, data_dir), run_time
    )
    save_document_files(assembly.finished_documents(assembled), target_dir)
    exported = flatten_documents(parse_documents(read_documents(spark, target_dir)))
    is_truncated = ~col("file_name").startswith(
        coalesce_string(sanitize_title(col("title")))
    )
    return exported.select(
        "file_name", "id", "reason", is_truncated.alias("title_shortened")
    )


def calls_without_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that cannot be assembled yet, with the missing input: page, metadata or transcription."""
    assembled = assembly.assemble_documents(
        _read_pages(spark, data_dir), _read_transcriptions(spark, data_dir), RUN_TIME
    )
    return assembly.excluded_calls(assembled)
