"""Shared streaming helpers for reading an input folder and processing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

BatchId = tuple[str, int]

# Each batch adds a delta folder that readers must join. Above this count, a stream compacts the latest deltas.
COMPACTION_THRESHOLD = 32


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from new files in a folder. Each file is read once, so a correction needs a new file name.

    No watermark is used, so corrections are applied however late they arrive.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(input_path)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, e.g. ``"5 minutes"``. If unset, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, BatchId], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and a ``(query_id, batch_id)`` pair that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            (
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    return stream.writeStream.foreachBatch(process_batch)
