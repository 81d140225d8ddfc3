"""Watch the download folder and stream each completed ``_final.json`` file once, as a single row.

Spark's file source cannot watch this folder directly: it skips empty files and names that start with ``_`` or
``.``, treats brackets in a name as a glob, and tracks every name it has seen on the driver. Instead, a Spark job
anti-joins the folder listing against a Parquet log of discovered files and appends the new ones. Spark streams and
checkpoints that log, and tasks read the files listed in each batch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meetmill.functions.filenames import FINAL_SUFFIX
from meetmill.schemas import FILE_LISTING, LONG, build_struct
from meetmill.session import scratch_tables
from meetmill.sources.filesystem import Location
from meetmill.sources.inputs import assign_load_seq
from meetmill.sources.store import CallStore
from meetmill.sources.whole_files import describe_files, list_names, with_contents
from meetmill.streaming.arrivals import read_file_stream
from meetmill.streaming.intake import read_intake, start_intake
from meetmill.streaming.loading import build_ingestion_report, start_loading
from meetmill.tables import CallTables

DISCOVERED_FILES = StructType([*build_struct(load_seq=LONG), *FILE_LISTING])


@dataclass(frozen=True)
class WatchedFolder:
    """A landing folder for document files. It is never modified.

    A file is picked up as soon as it is visible, so it should be renamed into place when complete. For files written
    in place, ``min_age`` skips them until they have been unmodified for that long. With ``reload_changed``, a file
    whose size or modification time changes is ingested again. See :func:`assign_load_seq` for ``load_seq``. Each batch
    contains at most ``files_per_batch`` files.
    """

    spark: SparkSession
    path: str
    load_seq: Column | None = None
    min_age: timedelta | None = None
    reload_changed: bool = False
    files_per_batch: int = 1_000_000

    def announce(self, log_path: str) -> int:
        """Append newly discovered files to the log and return their count. Safe to retry after an interruption."""
        Location(self.spark, log_path).make_folder()
        seen_files = self.spark.read.schema(DISCOVERED_FILES).parquet(log_path)
        names = list_names(self.spark, self.path).filter(
            col("file_path").endswith(FINAL_SUFFIX)
        )
        if self.reload_changed:
            new_files = describe_files(names, self.path).join(
                seen_files, FILE_LISTING.names, "left_anti"
            )
        else:
            new_files = describe_files(
                names.join(seen_files, "file_path", "left_anti"), self.path
            )
        if self.min_age:
            new_files = new_files.filter(
                col("modified_at") <= current_timestamp() - self.min_age
            )
        with scratch_tables(self.spark) as persist:
            new_files = persist(new_files)
            if num_files := new_files.count():
                # Write few log files, since each becomes a batch that may scan the whole store.
                num_batches = math.ceil(num_files / self.files_per_batch)
                writer = (
                    assign_load_seq(new_files, self.load_seq, seen_files)
                    .repartitionByRange(num_batches, "load_seq")
                    .write
                )
                writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                    log_path, mode="append"
                )
        return num_files

    def deliveries(self, log_path: str) -> DataFrame:
        """Stream the discovered files as deliveries, each with its ``size_bytes``."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        files = read_file_stream(
            self.spark, log_path, DISCOVERED_FILES, files_per_batch=1
        ).repartition(num_partitions, "file_path")
        return with_contents(files, self.path).withColumnsRenamed(
            {"file_path": "file_name", "content": "body"}
        )

    def follow(
        self,
        log_path: str,
        start_query: Callable[..., StreamingQuery],
        every_seconds: int | None = None,
    ) -> None:
        """Run ``start_query(deliveries, interval=...)`` on the available files, or poll until the query is stopped."""
        self.announce(log_path)
        query = start_query(
            self.deliveries(log_path), interval="1 second" if every_seconds else None
        )
        try:
            while query.awaitTermination(every_seconds) is False:
                self.announce(log_path)
        finally:
            query.stop()


def load_downloads(
    folder: WatchedFolder,
    root: str,
    initial: CallTables | None = None,
    every_seconds: int | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> DataFrame:
    """Load a folder's new document files into the call store under ``root``, and report on all files so far.

    Each store tracks a single folder. Later runs resume from the checkpoint, so no file is loaded twice.
    """
    start_query = partial(
        start_loading,
        root=root,
        initial=initial,
        clock=clock,
        build_index=False,
        name="downloads",
    )
    folder.follow(f"{root}/announced_files", start_query, every_seconds)
    return build_ingestion_report(CallStore(folder.spark, root, initial))


def take_in_downloads(
    folder: WatchedFolder, root: str, every_seconds: int | None = None
) -> DataFrame:
    """Append a folder's new document files to the intake table under ``root``, and return that table."""
    folder.follow(
        f"{root}/announced_files", partial(start_intake, root=root), every_seconds
    )
    return read_intake(folder.spark, root)
