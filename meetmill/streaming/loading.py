"""Load call documents into the six tables and the search index as they arrive."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from meetmill.operators import documents
from meetmill.operators.common import join_aggregates, union_all
from meetmill.operators.keys import build_key_set
from meetmill.operators.merge import revised_calls, with_child_row_counts
from meetmill.plans.importing import problem_records, stage_documents
from meetmill.session import scratch_tables
from meetmill.sources.store import LOAD_WATERMARKS, RECEIPTS, CallStore
from meetmill.streaming.arrivals import (
    COMPACTION_THRESHOLD,
    BatchId,
    for_each_batch,
    start,
)
from meetmill.tables import CHILD_TABLES, CallTables


def load_batch(
    store: CallStore, deliveries: DataFrame, batch: BatchId, run_time: datetime
) -> None:
    """Upsert one batch into the store. Skip already committed batches.

    ``load_seq``, not arrival order, determines the latest document. Previously loaded calls are therefore included
    in the merge, with the sequence numbers their values came from.
    """
    if store.has_batch(*batch):
        return
    if "size_bytes" not in deliveries.columns:
        deliveries = deliveries.withColumn(
            "size_bytes", octet_length("body").cast("long")
        )
    with scratch_tables(store.spark) as persist:
        staged, counts = stage_documents(deliveries, persist)
        revisions = documents.filter_accepted(staged)
        ids = build_key_set(revisions, "id", counts.imported)
        stored_calls = store.calls_among(ids)
        if store.paths(LOAD_WATERMARKS):
            stored_calls = persist(stored_calls)
            prior_revisions = documents.with_questions(
                stored_calls.join(store.lookup(LOAD_WATERMARKS, ids), "id")
            )
            revisions = union_all([revisions, prior_revisions])
        merged_calls = persist(revised_calls(revisions, stored_calls, run_time))
        receipts = staged.withColumn("id", when(col("reason").isNull(), col("id")))
        records = {
            **problem_records(staged),
            LOAD_WATERMARKS: merged_calls,
            RECEIPTS: receipts,
        }
        store.upsert(documents.normalize(merged_calls), records, batch)


def start_loading(
    deliveries: DataFrame,
    root: str,
    initial: CallTables | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    interval: str | None = None,
    fold_beyond: int = COMPACTION_THRESHOLD,
    build_index: bool = True,
    name: str = "loading",
) -> StreamingQuery:
    """Stream documents into the call store under ``root``. Batches after the first read and write only their calls.

    Deltas are compacted once there are more than ``fold_beyond``. Without ``build_index``, the search index is
    updated only if the store already has one. Each source of deliveries is checkpointed under its own ``name``.
    """
    spark = deliveries.sparkSession

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        store = CallStore(spark, root, initial)
        load_batch(store, batch_df, batch, clock())
        if build_index and not store.has_index:
            store.build_index()
        store.fold(fold_beyond)

    return start(
        for_each_batch(deliveries, process_batch),
        f"{root}/_checkpoints/{name}",
        interval,
    )


def build_ingestion_report(store: CallStore) -> DataFrame:
    """Return the outcome of every streamed document, with its call's current values and ``child_rows`` count.

    The ``outcome`` is ``rejected`` with a ``reason``, ``current`` for the document that the call was last written from,
    or ``superseded`` otherwise.
    """
    tables = store.tables()
    call_columns = ["id", "title", "call_date", "duration_minutes"]
    calls = (
        store.read(LOAD_WATERMARKS)
        .selectExpr("id", "load_seq AS current_seq")
        .join(tables.calls.select(call_columns), "id")
    )
    return join_aggregates(
        store.read(RECEIPTS), with_child_row_counts(calls, tables), ["id"], "left"
    ).selectExpr(
        *("load_seq", "file_name", "size_bytes"),
        "nvl2(reason, 'rejected', if(load_seq = current_seq, 'current', 'superseded')) AS outcome",
        *("reason", *call_columns),
        f"{' + '.join(CHILD_TABLES)} AS child_rows",
    )
