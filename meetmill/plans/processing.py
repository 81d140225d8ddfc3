"""Main pipeline: turn the manifest, saved pages and transcriptions into call documents, tables and a progress log."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from meetmill.functions.lists import group_consecutive
from meetmill.operators import assembly, documents, pages
from meetmill.operators.common import semi_join_keys, evaluate_once, union_all
from meetmill.operators.cues import cue_list, format_turns
from meetmill.operators.keys import Keys, build_key_set
from meetmill.operators.manifest import FAILED, PROCESSED, SKIPPED, plan_attempts
from meetmill.operators.merge import revised_calls
from meetmill.operators.transcripts import (
    speaker_list,
    transcript_text,
    with_speaker_reports,
)
from meetmill.schemas import (
    CALL_DOCUMENT,
    CUES,
    BOOLEAN,
    LONG,
    PAGE_METADATA,
    SPEAKERS,
    TEXT,
    build_struct,
)
from meetmill.session import (
    run_in_parallel,
    materialize,
    new_temp_path,
    scratch_tables,
    repartition_for_parsing,
)
from meetmill.sources.datasets import JSON_OPTIONS, save_table
from meetmill.sources.layouts import WIDE_ROWS, PlainLayout
from meetmill.sources.progress import ProgressLog
from meetmill.sources.store import CallStore
from meetmill.sources.versions import Dataset, VersionedFolder
from meetmill.tables import CallTables

log = logging.getLogger(__name__)


def _per_call_dataset(fields: StructType) -> Dataset:
    return Dataset(
        StructType([*build_struct(call_id=TEXT), *fields]),
        key="call_id",
        layout=PlainLayout("json"),
    )


# Human-readable text outputs, looked up by call id.
TEXT_KINDS = ("transcript", "speaker_report", "summary_card", "cue_transcript")
_TEXT_DATASET = Dataset(
    build_struct(call_id=TEXT, page_id=LONG, transcription_id=LONG, text=TEXT),
    "call_id",
    layout=WIDE_ROWS,
)

# Keyed by call id, so reprocessing a call after an interruption replaces its earlier output.
OUTPUT_DATASETS = {
    "documents": _per_call_dataset(CALL_DOCUMENT),
    "metadata": _per_call_dataset(PAGE_METADATA),
    "cues": _per_call_dataset(build_struct(cues=CUES)),
    "speakers": _per_call_dataset(build_struct(speakers=SPEAKERS)),
    "rejected": _per_call_dataset(build_struct(reason=TEXT, body=TEXT)),
    **dict.fromkeys(TEXT_KINDS, _TEXT_DATASET),
}
OUTCOME_SCHEMA = build_struct(
    call_id=TEXT, outcome=TEXT, error=TEXT, document_written=BOOLEAN, loaded=BOOLEAN
)


@dataclass(frozen=True)
class Workspace:
    """Storage for a run's results and progress. Resuming a run requires only this folder and the inputs."""

    store: CallStore
    outputs: VersionedFolder
    progress: ProgressLog


def open_workspace(
    spark: SparkSession,
    root: str,
    initial: CallTables | None = None,
    initial_progress: DataFrame | None = None,
) -> Workspace:
    """Open the workspace under ``root``, optionally seeded with tables and a progress log stored elsewhere."""
    return Workspace(
        CallStore(spark, f"{root}/store", initial),
        VersionedFolder(spark, f"{root}/outputs", OUTPUT_DATASETS),
        ProgressLog(spark, f"{root}/progress", initial_progress),
    )


def process_calls(
    workspace: Workspace,
    manifest: DataFrame,
    saved_pages: DataFrame,
    transcriptions: DataFrame,
    run_time: datetime,
    slices: int = 1,
    stop_after: int | None = None,
    require_media: bool = True,
    summaries: DataFrame | None = None,
    with_texts: bool = False,
) -> DataFrame:
    """Process all unprocessed calls in the manifest, and return the outcome of each call.

    Inputs are read and parsed once. Results are then saved in ``slices`` batches, with progress recorded after each,
    so a restart skips completed slices. ``stop_after`` ends the run after that many slices and leaves the
    remaining calls for the next run. ``summaries`` supplies the document summaries; see
    :func:`assembly.with_supplied_summaries`. ``with_texts`` also writes the outputs in ``TEXT_KINDS``.
    """
    attempts = plan_attempts(
        manifest, workspace.progress.read(), saved_pages, transcriptions, require_media
    )
    attempts = materialize(attempts, "attempts")
    is_skipped = col("outcome") == SKIPPED
    slice_ids = range(slices)[:stop_after]
    scheduled = _assign_slices(attempts.filter(~is_skipped), slices).filter(
        col("slice") < len(slice_ids)
    )
    parsed_inputs = _parse_inputs(
        scheduled.filter(col("outcome") == PROCESSED),
        saved_pages,
        transcriptions,
        run_time,
        with_texts,
    )
    assembled = assembly.with_documents(
        parsed_inputs, run_time, summaries=summaries
    ).select("call_id", "document", "speech", "page.metadata", "page.cues", "page.card")
    results = _validate_documents(
        scheduled.withColumnRenamed("title", "listed_title").join(
            assembled, "call_id", "left"
        )
    )
    results = save_table(
        results,
        new_temp_path(results.sparkSession, "processed-calls"),
        partition_by="slice",
    )
    for slice_id in slice_ids:
        _save_results(
            workspace, results.filter(col("slice") == slice_id), run_time, with_texts
        )
        log.info("Saved part %d of %d", slice_id + 1, slices)
    outcome_columns = ("call_id", "outcome", "error")
    outcomes = results.selectExpr(
        *outcome_columns, "has_document AS document_written", "reason IS NULL AS loaded"
    )
    return (
        union_all([attempts.filter(is_skipped).select(*outcome_columns), outcomes])
        .to(OUTCOME_SCHEMA)
        .fillna(False)
    )


def recover_calls(
    workspace: Workspace,
    saved_pages: DataFrame,
    transcriptions: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Backfill calls that are missing from the tables but logged as processed, which normal runs would skip.

    Returns each call's ``outcome``: ``no_document``, ``rejected`` (with a ``reason``), or ``already_stored`` or
    ``loaded`` (with the document's ``id``). Existing calls and the progress log are unchanged; a rerun loads nothing.
    """
    stored_ids = workspace.store.calls().select("id", lit(True).alias("was_stored"))
    processed_ids = (
        workspace.progress.read()
        .filter(col("outcome") == PROCESSED)
        .select("call_id")
        .distinct()
    )
    outcome = F.expr(
        """CASE WHEN NOT has_document THEN 'no_document' WHEN reason IS NOT NULL THEN 'rejected'
                             WHEN was_stored THEN 'already_stored' ELSE 'loaded' END"""
    )
    with scratch_tables(workspace.store.spark) as persist:
        missing_ids = persist(
            processed_ids.join(
                stored_ids.selectExpr("string(id) AS call_id"), "call_id", "left_anti"
            )
        )
        inputs = (
            repartition_for_parsing(
                semi_join_keys(df, missing_ids, "call_id"), "call_id"
            )
            for df in (saved_pages, transcriptions)
        )
        results = _validate_documents(
            missing_ids.join(
                assembly.assemble_documents(*inputs, run_time), "call_id", "left"
            )
        )
        results = persist(
            results.join(stored_ids, "id", "left").withColumn("outcome", outcome)
        )
        workspace.outputs.write(changes={"rejected": _rejected_documents(results)})
        recovered = results.filter("outcome = 'loaded'")
        if not recovered.isEmpty():
            _load(workspace.store, recovered, run_time)
        detail_exprs = (
            "if(outcome = 'rejected', reason, NULL) AS reason",
            "if(reason IS NULL, id, NULL) AS id",
        )
        return materialize(
            results.selectExpr("call_id", "outcome", *detail_exprs), "recovered-calls"
        )


def read_texts(workspace: Workspace, call_ids: Keys | None = None) -> DataFrame:
    """Read saved text outputs for the given calls, or all calls: one row per call, one column per ``TEXT_KINDS``."""
    read_fn = (
        partial(workspace.outputs.lookup, keys=call_ids)
        if call_ids
        else workspace.outputs.read
    )
    joined, *remaining = (
        read_fn(kind).withColumnRenamed("text", kind) for kind in TEXT_KINDS
    )
    for texts in remaining:
        joined = joined.join(
            texts.drop("page_id", "transcription_id"), "call_id", "left"
        )
    return joined


def _assign_slices(attempts: DataFrame, slices: int) -> DataFrame:
    """Assign ``slice`` numbers to ascending call id ranges, so load order does not depend on the slice count."""
    if slices == 1:
        return attempts.withColumn("slice", lit(0))
    partitioned = attempts.repartitionByRange(
        slices * attempts.sparkSession.sparkContext.defaultParallelism, "call_id"
    )
    with_partition_ids = materialize(
        partitioned.withColumn("slice", spark_partition_id()), "id-ranges"
    )
    [num_partitions] = with_partition_ids.agg(zeroifnull(F.max("slice")) + 1).first()
    return with_partition_ids.withColumn(
        "slice", F.expr(f"int(slice * {slices}L DIV {num_partitions})")
    )


def _parse_inputs(
    ready_calls: DataFrame,
    saved_pages: DataFrame,
    transcriptions: DataFrame,
    run_time: datetime,
    with_cards: bool,
) -> DataFrame:
    """Return each ready call's latest parsed page and utterances. Filtering and joining share the key ``call_id``."""

    def filter_latest(df: DataFrame, version_column: str) -> DataFrame:
        # An equality condition would make the version column part of the shuffle key.
        is_latest = F.expr(f"call_id = ready_id AND {version_column} >= newest")
        return df.join(
            ready_calls.selectExpr(
                "call_id AS ready_id", f"{version_column} AS newest"
            ),
            is_latest,
            "left_semi",
        )

    parsed = pages.with_headers(
        pages.parse_pages(
            repartition_for_parsing(filter_latest(saved_pages, "page_id"), "call_id")
        )
    )
    parsed = (
        pages.with_cards(parsed)
        if with_cards
        else parsed.withColumn("card", lit(None).cast(TEXT))
    )
    is_valid = col("problem").isNull()
    page = struct(
        *assembly.document_page_columns(),
        when(is_valid, struct(*pages.metadata_sections(run_time))).alias("metadata"),
        when(is_valid, col("card")).alias("card"),
        cue_list().alias("cues"),
    )
    utterances = coalesce("utterances", array())
    return assembly.pair_latest(
        parsed, page, filter_latest(transcriptions, "transcription_id"), utterances
    )


def _validate_documents(calls: DataFrame) -> DataFrame:
    """Serialize each call's ``document`` to JSON and run the import parser on it, so the same validation applies.

    The transcript is retained only in the JSON column, ``raw_data``.
    """
    raw_documents = calls.withColumns(
        {"load_seq": col("call_id"), "body": to_json("document", JSON_OPTIONS)}
    )
    flattened = documents.flatten_documents(
        documents.parse_documents(raw_documents.drop("document"))
    )
    return flattened.withColumn("has_document", col("raw_data").isNotNull()).drop(
        "transcript_data"
    )


def _rejected_documents(results: DataFrame) -> DataFrame:
    return documents.filter_rejected(results.filter("has_document")).withColumnRenamed(
        "raw_data", "body"
    )


def _load(store: CallStore, results: DataFrame, run_time: datetime) -> None:
    transcript = from_json("raw_data", build_struct(transcript_text=TEXT), JSON_OPTIONS)
    revisions = documents.filter_accepted(results).withColumn(
        "transcript_data", transcript
    )
    stored_calls = store.calls_among(build_key_set(revisions, "id"))
    with scratch_tables(store.spark) as persist:
        store.upsert(
            documents.normalize(
                persist(revised_calls(revisions, stored_calls, run_time))
            )
        )


def _render_texts(processed: DataFrame) -> dict[str, DataFrame]:
    with_reports = with_speaker_reports(
        processed.withColumnRenamed("speech", "utterances")
    )
    cue_transcript = format_turns(group_consecutive(col("cues"), "speaker_name"))
    text_exprs = {
        "transcript": transcript_text("utterances"),
        "speaker_report": col("report"),
        "summary_card": col("card"),
        "cue_transcript": when(
            F.expr("has_document AND size(cues) > 0"), cue_transcript
        ),
    }
    return {
        kind: with_reports.withColumn("text", evaluate_once(expr)).dropna(subset="text")
        for kind, expr in text_exprs.items()
    }


def _save_results(
    workspace: Workspace, results: DataFrame, run_time: datetime, with_texts: bool
) -> None:
    """Write the outputs and tables for a batch of calls, and log their outcomes only after the writes succeed."""
    processed = results.filter(col("outcome") == PROCESSED)
    document = evaluate_once(from_json("raw_data", CALL_DOCUMENT, JSON_OPTIONS)).alias(
        "document"
    )
    outputs = {
        "documents": results.filter("has_document")
        .select("call_id", document)
        .select("call_id", "document.*"),
        "metadata": results.filter("metadata IS NOT NULL").select(
            "call_id", "metadata.*"
        ),
        "cues": processed,
        "speakers": processed.withColumn(
            "speakers", speaker_list("speech", with_segments=True)
        ),
        "rejected": _rejected_documents(results),
        **(_render_texts(processed) if with_texts else {}),
    }
    writes = [
        lambda: _load(workspace.store, results, run_time),
        lambda: workspace.outputs.write(changes=outputs),
    ]
    run_in_parallel(results.sparkSession, writes)
    title = when(col("outcome") == FAILED, col("listed_title"))
    workspace.progress.append(
        results.withColumns({"title": title, "attempted_at": lit(run_time)})
    )
