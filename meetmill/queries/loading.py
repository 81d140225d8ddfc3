"""Validate call documents and load them into the call tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from meetmill.functions.text import integer_id
from meetmill.operators import assembly, documents, merge, reports, validation
from meetmill.plans import importing, processing
from meetmill.plans.reporting import write_report
from meetmill.queries import RUN_TIME
from meetmill.schemas import CALLS
from meetmill.session import materialize, new_temp_path
from meetmill.sources.datasets import save_table
from meetmill.sources.parquet import (
    read_call_tables,
    read_calls,
    read_for_parsing,
    read_table,
    read_tables,
)
from meetmill.sources.store import CallStore

COUNT_COLUMNS = [name for name in CALLS.names if name.endswith("_count")]


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "call_documents")


def _read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(_read_raw_documents(spark, data_dir))


def build_call_overview(calls: DataFrame) -> DataFrame:
    """Select a flat overview of the calls table, excluding the raw JSON."""
    return calls.selectExpr(
        *(
            "id",
            "uuid",
            "url",
            "title",
            "call_date",
            "duration_raw",
            "duration_minutes",
            "host_name",
            "company_domain",
        ),
        *COUNT_COLUMNS,
        *("transcript_data.transcript_text", "status", "created_at", "updated_at"),
    )


def validate_call_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each input document field that fails schema validation."""
    return validation.validate_documents(_read_parsed_documents(spark, data_dir))


def conform_call_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parseable document to typed, nested columns with defaults applied."""
    return documents.conform_documents(_read_parsed_documents(spark, data_dir))


def quarantine_rejected_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw documents to ``verdict=accepted`` and ``verdict=rejected`` partitions and return the rejected rows."""
    validated_df = _read_parsed_documents(spark, data_dir).selectExpr(
        "load_seq",
        "file_name",
        "reason",
        "body",
        "modified_at",
        "nvl2(reason, 'rejected', 'accepted') AS verdict",
    )
    saved_df = save_table(
        validated_df,
        output_dir or new_temp_path(spark, "judged-documents"),
        partition_by="verdict",
    )
    return saved_df.filter("verdict = 'rejected'").select(
        "load_seq", "file_name", "reason"
    )


def flatten_call_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted document into a typed row for the calls table."""
    return documents.flatten_documents(
        documents.filter_accepted(_read_parsed_documents(spark, data_dir))
    ).selectExpr(
        *("load_seq", "id", "url", "share_url", "title", "call_date", "date_formatted"),
        *("duration_raw", "duration_minutes", "host_name", "company_domain"),
        *COUNT_COLUMNS,
        *(
            "summary_data.purpose",
            "transcript_data.transcript_text",
            "extracted_at",
            "status",
        ),
    )


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report of what a document import would load and reject."""
    validated_df = materialize(
        _read_parsed_documents(spark, data_dir).select(
            "load_seq", "file_name", "id", "reason"
        ),
        "verdicts",
    )
    return documents.import_report(validated_df, read_calls(spark, data_dir))


def _reload_child_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None, *columns: str
) -> DataFrame:
    child_df = importing.reload_child_table(
        name,
        read_table(spark, data_dir, name),
        _read_raw_documents(spark, data_dir),
        RUN_TIME,
    )
    return save_table(child_df, output_dir or new_temp_path(spark, name)).select(
        "call_id", *columns
    )


def load_call_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the participants table, reloading each imported call's rows from its latest document."""
    return _reload_child_table(
        spark,
        data_dir,
        "call_participants",
        output_dir,
        "speaker_id",
        "name",
        "is_host",
    )


def load_call_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the topics table, reloading each imported call's rows from its latest document."""
    return _reload_child_table(
        spark, data_dir, "call_topics", output_dir, "topic_order", "title", "points"
    )


def load_call_takeaways(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the takeaways table, reloading each imported call's rows from its latest document."""
    return _reload_child_table(
        spark, data_dir, "call_takeaways", output_dir, "takeaway_order", "takeaway"
    )


def load_call_next_steps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next steps table, reloading each imported call's rows from its latest document."""
    return _reload_child_table(
        spark, data_dir, "call_next_steps", output_dir, "step_order", "step"
    )


def load_call_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the questions table, reloading each imported call's rows from its latest document."""
    return _reload_child_table(
        spark,
        data_dir,
        "call_questions",
        output_dir,
        "question_order",
        "speaker_id",
        "question",
    )


def insert_new_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run an insert-only import and return all calls, flagging the newly inserted ones."""
    tables = read_call_tables(spark, data_dir)
    store = CallStore(spark, output_dir or new_temp_path(spark, "store"), tables)
    importing.import_documents(
        store, _read_raw_documents(spark, data_dir), run_time, insert_only=True
    )
    calls = store.calls().join(
        tables.calls.select("id", lit(True).alias("was_stored")), "id", "left"
    )
    return calls.selectExpr(
        "id",
        "title",
        "call_date",
        "duration_minutes",
        "host_name",
        "status",
        "was_stored IS NULL AS inserted",
    )


def _open_workspace(
    spark: SparkSession, data_dir: str, root: str | None
) -> processing.Workspace:
    initial_tables = read_call_tables(spark, data_dir)
    progress_log = read_table(spark, data_dir, "progress_log")
    return processing.open_workspace(
        spark, root or new_temp_path(spark, "workspace"), initial_tables, progress_log
    )


def _run_processing(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    run_time: datetime,
    **options: object,
) -> tuple[processing.Workspace, DataFrame]:
    workspace = _open_workspace(spark, data_dir, root)
    inputs = read_tables(
        spark, data_dir, "call_manifest", "call_pages", "transcriptions"
    )
    return workspace, processing.process_calls(workspace, *inputs, run_time, **options)


def process_call_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and load documents for unprocessed manifest calls, log progress and return each call's outcome."""
    _, outcomes = _run_processing(spark, data_dir, output_dir, run_time)
    return outcomes


def process_calls_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process the manifest, write the analytics report for the updated tables and return its metrics."""
    root = output_dir or new_temp_path(spark, "workspace")
    store = _run_processing(spark, data_dir, root, run_time)[0].store
    return reports.report_metrics(
        write_report(store.tables(), f"{root}/reports/version-{store.version}")
    )


def process_calls_with_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process the manifest and return each processed call's transcript, speaker report, card and cue transcript."""
    workspace, _ = _run_processing(
        spark, data_dir, output_dir, run_time, with_texts=True
    )
    return processing.read_texts(workspace)


def process_calls_with_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Process the manifest with the given summaries, defaulting to the stored ones so reprocessing preserves them.

    Returns the summary of each written document and, for loaded calls, the current child table row counts.
    """
    summaries = read_calls(spark, data_dir) if summaries is None else summaries
    workspace, outcomes = _run_processing(
        spark, data_dir, output_dir, run_time, summaries=summaries
    )
    written_df = workspace.outputs.read("documents").join(
        outcomes.filter("document_written"), "call_id"
    )
    written_df = assembly.with_supplied_summaries(written_df, summaries).withColumn(
        "id", integer_id(col("id"))
    )
    point_count_sql = "aggregate(summary.topics, 0L, (total, topic) -> total + coalesce(array_size(topic.points), 0))"
    return merge.with_child_row_counts(written_df, workspace.store.tables()).select(
        "call_id",
        "loaded",
        col("supplied_summary").isNotNull().alias("supplied"),
        *assembly.summary_overview(),
        expr(f"coalesce({point_count_sql}, 0) AS point_count"),
        *(
            expr(f"if(loaded, call_{entity}s, NULL) AS {entity}_rows")
            for entity in ("topic", "takeaway", "next_step")
        ),
    )


def recover_unloaded_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill calls that are logged as processed but missing from the tables, and return each call's outcome."""
    workspace = _open_workspace(spark, data_dir, output_dir)
    inputs = read_tables(spark, data_dir, "call_pages", "transcriptions")
    outcomes = processing.recover_calls(workspace, *inputs, run_time)
    joined_df = outcomes.join(workspace.store.calls(), "id", "left")
    return joined_df.select(
        *outcomes.columns, "title", "call_date", "participant_count"
    )
