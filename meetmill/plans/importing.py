"""Load call documents into a call store."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, inline, lit

from meetmill.operators import documents, merge
from meetmill.operators.common import latest_per_key, replace_rows
from meetmill.operators.keys import build_key_set
from meetmill.operators.validation import fault_list
from meetmill.session import PersistFn, materialize, scratch_tables
from meetmill.sources.inputs import read_documents
from meetmill.sources.store import LOAD_WATERMARKS, QUARANTINE, WARNINGS, CallStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportCounts:
    """Document counts for an import. ``with_warnings`` counts those that violate the document model, loaded or not."""

    total: int
    imported: int
    failed: int
    with_warnings: int


def stage_documents(
    raw_documents: DataFrame, persist: PersistFn
) -> tuple[DataFrame, ImportCounts]:
    """Parse, accept or reject, validate and flatten documents in one pass, and persist them for downstream writes."""
    parsed = documents.parse_documents(raw_documents).withColumn("faults", fault_list())
    observation = Observation()
    observed = documents.flatten_documents(parsed).observe(
        observation,
        expr("count(*) AS total"),
        expr("count(*) - count(reason) AS imported"),
        expr("count(reason) AS failed"),
        expr("count_if(size(faults) > 0) AS with_warnings"),
    )
    staged = persist(observed)
    counts = ImportCounts(**observation.get)
    if counts.with_warnings:
        log.warning(
            "%d of %d documents break the document model; see %s",
            counts.with_warnings,
            counts.total,
            WARNINGS,
        )
    return staged, counts


def problem_records(staged: DataFrame) -> Mapping[str, DataFrame]:
    """Return the store's quarantine records (rejected documents with their raw text) and validation warnings."""
    return {
        QUARANTINE: documents.filter_rejected(staged).withColumnRenamed(
            "raw_data", "body"
        ),
        WARNINGS: staged.select("load_seq", "file_name", inline("faults")),
    }


def import_documents(
    store: CallStore,
    raw_documents: DataFrame,
    run_time: datetime,
    insert_only: bool = False,
) -> ImportCounts:
    """Upsert accepted documents in ``load_seq`` order, replace their child rows and quarantine rejected documents.

    With ``insert_only``, existing calls are unchanged and each new call uses its first document. Changes are committed
    atomically at the end, so an interrupted import is safe to rerun. Each written call's ``load_seq`` is stored as a
    watermark, so a stream cannot overwrite the imported call with an older document.
    """
    merge_fn = merge.new_calls if insert_only else merge.revised_calls
    with scratch_tables(store.spark) as persist:
        staged, counts = stage_documents(raw_documents, persist)
        revisions = documents.filter_accepted(staged)
        call_ids = build_key_set(revisions, "id", counts.imported)
        upserts = persist(merge_fn(revisions, store.calls_among(call_ids), run_time))
        watermarks = merge.load_marks(upserts, store.lookup(LOAD_WATERMARKS, call_ids))
        store.upsert(
            documents.normalize(upserts),
            {**problem_records(staged), LOAD_WATERMARKS: watermarks},
        )
    log.info(
        "Imported %d of %d documents; %d failed",
        counts.imported,
        counts.total,
        counts.failed,
    )
    return counts


def preview_folder(
    spark: SparkSession, folder: str, load_seq: Column | None = None
) -> DataFrame:
    """Return one preview row for each document file that :func:`import_folder` would read."""
    return documents.preview_documents(
        documents.parse_documents(read_documents(spark, folder, load_seq))
    )


def import_folder(
    store: CallStore,
    folder: str,
    run_time: datetime,
    insert_only: bool = False,
    load_seq: Column | None = None,
    listing: DataFrame | None = None,
) -> ImportCounts:
    """Read a folder of ``_final.json`` files with :func:`read_documents` and load it with :func:`import_documents`."""
    return import_documents(
        store,
        read_documents(store.spark, folder, load_seq, listing),
        run_time,
        insert_only,
    )


def latest_documents(raw_documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``load_seq`` and the given columns of the latest accepted document for each id."""
    flattened = documents.flatten_documents(
        documents.filter_accepted(documents.parse_documents(raw_documents))
    )
    return materialize(
        latest_per_key(flattened.select("id", "load_seq", *columns), "id", "load_seq"),
        "latest-documents",
    )


def reload_child_table(
    name: str, existing_rows: DataFrame, raw_documents: DataFrame, run_time: datetime
) -> DataFrame:
    """Return a child table with the imported calls' rows replaced, for refreshing that table on its own."""
    source_column, build_child_rows = documents.CHILD_TABLE_BUILDERS[name]
    latest = latest_documents(raw_documents, source_column).withColumn(
        "updated_at", lit(run_time)
    )
    return replace_rows(
        existing_rows, latest.selectExpr("id AS call_id"), build_child_rows(latest)
    )
