"""Assemble a call's document as soon as both its page and its transcription have arrived."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meetmill.operators.assembly import (
    document_inputs,
    merge_latest_inputs,
    with_documents,
)
from meetmill.schemas import CALL_DOCUMENT, TEXT, build_struct
from meetmill.session import scratch_tables
from meetmill.sources.layouts import WIDE_ROWS
from meetmill.sources.versions import Dataset, VersionedFolder
from meetmill.streaming.arrivals import (
    COMPACTION_THRESHOLD,
    BatchId,
    for_each_batch,
    start,
)

ASSEMBLED = "assembled_calls"
LATEST_INPUTS = "latest_sides"
DATASETS = {
    ASSEMBLED: Dataset(
        build_struct(call_id=TEXT, problem=TEXT, document=CALL_DOCUMENT),
        "call_id",
        layout=WIDE_ROWS,
    )
}


def open_assembly(inputs: DataFrame, root: str) -> VersionedFolder:
    """Open the datasets under ``root`` that hold the assembled documents and each call's latest ``inputs``."""
    inputs_dataset = Dataset(inputs.schema, "call_id", layout=WIDE_ROWS)
    return VersionedFolder(
        inputs.sparkSession, root, {**DATASETS, LATEST_INPUTS: inputs_dataset}
    )


def assemble_batch(
    folder: VersionedFolder, inputs: DataFrame, batch: BatchId, run_time: datetime
) -> None:
    """Reassemble the calls that have a new page or transcription in a batch. Skip already committed batches."""
    if folder.has_batch(*batch):
        return
    with scratch_tables(folder.spark) as persist:
        inputs = persist(inputs)
        latest = persist(
            merge_latest_inputs(
                folder.lookup(LATEST_INPUTS, inputs).unionByName(inputs)
            )
        )
        folder.write(
            changes={
                LATEST_INPUTS: latest,
                ASSEMBLED: with_documents(latest, run_time),
            },
            batch=batch,
        )


def start_assembly(
    pages: DataFrame,
    transcriptions: DataFrame,
    root: str,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    interval: str | None = None,
    fold_beyond: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table with each call's current document, or the reason it cannot be assembled yet.

    Either input can arrive arbitrarily late, so each call's latest page and transcription are stored in a separate
    table and the query itself is stateless. Each batch reads and writes only the calls it affects.
    """
    inputs = document_inputs(pages, transcriptions)
    folder = open_assembly(inputs, root)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        assemble_batch(folder, batch_df, batch, clock())
        folder.fold(fold_beyond)

    return start(
        for_each_batch(inputs, process_batch), f"{root}/_checkpoints/assembly", interval
    )


def read_assembled(spark: SparkSession, root: str) -> DataFrame:
    """Return every call seen so far, with its ``document`` or its ``problem``."""
    return VersionedFolder(spark, root, DATASETS).read(ASSEMBLED)
