"""A Spark data source that reads whole files and plans its partitions from a saved file listing.

The listing is a Parquet table split into files ("pages") with a bounded row count, plus an index of each page's
estimated read cost. Planning reads only the index. It splits large pages and combines small ones, so that all partitions
read roughly the same number of bytes. Each task opens only its own pages, and no paths or contents are shuffled.

    save_listing(inventory, "s3a://bucket/listings/today")
    spark.dataSource.register(ListedFiles)
    spark.read.format("listed_files").option("listing", "s3a://bucket/listings/today").load("s3a://bucket/downloads")
"""

import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.dataset import dataset
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StringType, StructType

from meetmill.sources.datasets import save_table

FILES_PER_PAGE = 65_536
# Target bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 128 * 1024**2
OPENING_BYTES = 16 * 1024

_BATCH_CHARACTERS = 8 * 1024**2

# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSplit(NamedTuple):
    """The files in a listing page whose start offset, measured in cumulative read cost, is in ``[start, end)``."""

    page: str
    start: int
    end: int


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to a serializable Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def save_listing(
    listing: DataFrame, path: str, files_per_page: int = FILES_PER_PAGE
) -> None:
    """Write a listing to a new directory. ``file_path`` and ``size_bytes`` are required; other columns are preserved.

    Sizes are used only to balance tasks, so a file with a null or stale size is still read in full.
    """
    listing.write.option("maxRecordsPerFile", files_per_page).parquet(f"{path}/pages")
    pages_df = listing.sparkSession.read.schema(listing.schema).parquet(f"{path}/pages")
    file_cost = greatest(col("size_bytes").cast("long"), lit(0)) + OPENING_BYTES
    index_df = pages_df.groupBy(col("_metadata.file_name").alias("page")).agg(
        F.sum(file_cost).alias("work")
    )
    save_table(index_df, f"{path}/index")


def plan_splits(
    pages: Iterable[tuple[str, int]], target_cost: int
) -> Iterator[list[FileSplit]]:
    """Pack ``(name, cost)`` pages into groups of splits that cost ``target_cost`` each. The last may be smaller."""
    splits, remaining = [], target_cost
    for page, page_cost in pages:
        start = 0
        while start < page_cost:
            end = min(page_cost, start + remaining)
            splits.append(FileSplit(page, start, end))
            start, remaining = end, remaining - (end - start)
            if not remaining:
                yield splits
                splits, remaining = [], target_cost
    if splits:
        yield splits


def _read_content(fs: FileSystem, root: str, path: str | None) -> str | None:
    if path is None:
        return None
    try:
        with fs.open_input_stream(
            posixpath.join(root, path), compression=None
        ) as stream:
            return stream.read().decode(errors="replace")
    except FileNotFoundError:
        if fs.get_file_info(root).type == FileType.NotFound:
            raise
        return None


def read_content_batches(
    files: pa.RecordBatch, fs: FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    """Read each ``file_path`` into a ``content`` column, yielding a batch whenever a few megabytes are buffered.

    Invalid UTF-8 bytes become replacement characters. A file deleted since it was listed gets null content, but a
    missing root directory raises an error, since it may simply not be mounted on this machine.
    """
    contents, buffered_chars = [], 0
    for num_read, path in enumerate(files["file_path"].to_pylist(), 1):
        contents.append(_read_content(fs, root, path))
        buffered_chars += len(contents[-1] or "")
        if buffered_chars >= _BATCH_CHARACTERS or num_read == len(files):
            batch = files.slice(num_read - len(contents), len(contents))
            yield batch.append_column("content", pa.array(contents, pa.string()))
            contents, buffered_chars = [], 0


class _ListedFilesReader(DataSourceReader):
    def __init__(
        self,
        folder: str,
        listing: str,
        schema: StructType,
        task_bytes: int,
        min_tasks: int,
    ):
        self._folder = folder
        self._listing = listing
        self._schema = to_arrow_schema(schema)
        self._task_bytes = task_bytes
        self._min_tasks = min_tasks

    def partitions(self) -> list[InputPartition]:
        fs, root = resolve_uri(self._listing)
        index = (
            pq.read_table(f"{root}/index", filesystem=fs).sort_by("page").to_pydict()
        )
        cost_per_task = -(-sum(index["work"]) // self._min_tasks)
        target_cost = max(min(self._task_bytes, cost_per_task), OPENING_BYTES)
        split_groups = list(plan_splits(zip(index["page"], index["work"]), target_cost))
        return [InputPartition(splits) for splits in split_groups or [[]]]

    def _files(self, split: FileSplit) -> pa.Table:
        fs, root = resolve_uri(self._listing)
        with fs.open_input_file(f"{root}/pages/{split.page}") as stream:
            page = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us").read(
                use_threads=False
            )
        file_costs = (
            np.maximum(page["size_bytes"].cast(pa.int64()).fill_null(0).to_numpy(), 0)
            + OPENING_BYTES
        )
        start_row, end_row = np.searchsorted(
            np.cumsum(file_costs) - file_costs, [split.start, split.end]
        )
        return page.slice(start_row, end_row - start_row)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_uri(self._folder)
        for split in partition.value:
            for files in self._files(split).to_batches():
                for batch in read_content_batches(files, fs, root):
                    yield batch.select(self._schema.names).cast(self._schema)


class ListedFiles(DataSource):
    """A data source that returns each listing row with the ``content`` of its file, resolved against the load path.

    Options: ``listing``, a directory written by :func:`save_listing`; ``task_bytes``, the approximate maximum bytes
    per task; and ``min_tasks``, the number of tasks to spread a small listing across.
    """

    @classmethod
    def name(cls) -> str:
        return "listed_files"

    def schema(self) -> StructType:
        fs, root = resolve_uri(self.options["listing"])
        listing_schema = dataset(f"{root}/pages", filesystem=fs).schema
        return from_arrow_schema(listing_schema, prefer_timestamp_ntz=False).add(
            "content", StringType()
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        task_bytes = int(self.options.get("task_bytes", TASK_BYTES))
        min_tasks = int(self.options.get("min_tasks", 1))
        return _ListedFilesReader(
            self.options["path"], self.options["listing"], schema, task_bytes, min_tasks
        )
