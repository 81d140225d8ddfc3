"""List, read and write whole UTF-8 files on the executors, one file per row.

Spark's built-in readers silently skip empty files and names that start with ``_`` or ``.``. Call files are named
after their titles, so both occur, and an empty document must be quarantined rather than dropped.

Task functions are closures over Arrow file systems, so this package does not need to be installed on executors.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from meetmill.schemas import TEXT
from meetmill.session import new_temp_path
from meetmill.sources.filesystem import Location
from meetmill.sources.listed_files import (
    ListedFiles,
    read_content_batches,
    resolve_uri,
    save_listing,
)

Batches = Iterator[pa.RecordBatch]

NAMES_PER_BATCH, NAMES_PER_PAGE = 4096, 65_536


def open_folder(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return a folder's Arrow file system, which can be serialized to tasks, and its path on that file system."""
    return resolve_uri(Location(spark, folder).uri())


def list_names(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's direct children as ``file_path``. No process holds more than one page of names in memory.

    Listing a folder is sequential, so a single task streams a mounted folder. Arrow would load a remote listing all at
    once, so remote folders are paginated through Hadoop's file system instead and written page by page.
    """
    fs, root = open_folder(spark, folder)
    if not isinstance(fs, LocalFileSystem):
        temp_path = new_temp_path(spark, "file-names")
        for page in chain(
            [()], batched(Location(spark, folder).each_name(), NAMES_PER_PAGE)
        ):
            names = spark.createDataFrame(
                pa.table({"file_path": pa.array(page, pa.string())})
            )
            names.coalesce(1).write.parquet(temp_path, mode="append")
        return spark.read.schema("file_path string").parquet(temp_path)

    def iter_name_batches(_: Batches) -> Batches:
        for chunk in batched(
            (entry.name for entry in os.scandir(root)), NAMES_PER_BATCH
        ):
            yield pa.record_batch({"file_path": chunk})

    return spark.range(1, numPartitions=1).mapInArrow(
        iter_name_batches, "file_path string"
    )


def describe_files(names: DataFrame, folder: str, recursive: bool = False) -> DataFrame:
    """Return ``(file_path, size_bytes, modified_at)`` for the files in ``names``, optionally recursing into folders."""
    fs, root = open_folder(names.sparkSession, folder)
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_micros": pa.int64(),
        }
    )

    def walk_folder(path: str) -> Iterator[FileInfo]:
        if not isinstance(fs, LocalFileSystem):
            yield from fs.get_file_info(FileSelector(path, recursive=True))
            return
        for entry in os.scandir(path):
            is_folder = entry.is_dir(follow_symlinks=False)
            yield from (
                walk_folder(entry.path) if is_folder else [fs.get_file_info(entry.path)]
            )

    def stat_files(names: list[str]) -> Iterator[tuple[str, int, int]]:
        for entry in fs.get_file_info([posixpath.join(root, name) for name in names]):
            for info in (
                walk_folder(entry.path)
                if recursive and entry.type == FileType.Directory
                else [entry]
            ):
                if info.is_file:
                    yield posixpath.relpath(info.path, root), info.size, (
                        info.mtime_ns or 0
                    ) // 1000

    def describe_partition(batches: Batches) -> Batches:
        for batch in batches:
            for files in batched(
                stat_files(batch["file_path"].to_pylist()), NAMES_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*files)), arrow_schema)

    # Rows are tiny relative to the I/O they trigger, so adaptive query execution must not coalesce these partitions.
    names = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    files = names.mapInArrow(
        describe_partition, "file_path string, size_bytes long, modified_micros long"
    )
    return files.selectExpr(
        "file_path", "size_bytes", "timestamp_micros(modified_micros) AS modified_at"
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder's files, distributing metadata lookups and subfolder traversal across tasks."""
    return describe_files(list_names(spark, folder), folder, recursive)


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each ``file_path``, preserving the partitioning of the batch or streaming input.

    Invalid UTF-8 bytes become replacement characters. Content is null for a file deleted since it was listed.
    """
    fs, root = open_folder(files.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from read_content_batches(batch, fs, root)

    return files.mapInArrow(
        read_partition, StructType(list(files.schema)).add("content", TEXT)
    )


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Like :func:`with_contents`, but with partitions planned by :class:`ListedFiles` from ``size_bytes``."""
    spark = listing.sparkSession
    listing_path = new_temp_path(listing.sparkSession, "files-to-read")
    save_listing(listing, listing_path)
    spark.dataSource.register(ListedFiles)
    return spark.read.load(
        Location(spark, folder).uri(),
        ListedFiles.name(),
        StructType(list(listing.schema)).add("content", TEXT),
        listing=Location(spark, listing_path).uri(),
        min_tasks=spark.sparkContext.defaultParallelism,
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``file_path`` inside a new folder, and return the number of files."""
    if Location(files.sparkSession, folder).exists():
        raise FileExistsError(folder)
    return add_files(files, folder)


def add_files(files: DataFrame, folder: str) -> int:
    """Like :func:`write_files`, but the folder may already exist. Existing files are not overwritten."""
    fs, root = open_folder(files.sparkSession, folder)
    fs.create_dir(root)

    def write_partition(batches: Batches) -> Batches:
        for batch in batches:
            for name, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                path = posixpath.normpath(posixpath.join(root, name))
                if not path.startswith(root + "/"):
                    raise ValueError(f"{name!r} lies outside the folder")
                if fs.get_file_info(path).is_file:
                    continue
                fs.create_dir(posixpath.dirname(path))
                # A task can fail at any time, even while another attempt runs. Write and rename to avoid partial files.
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write((content.as_py() or "").encode())
                fs.move(temp_path, path)
            yield pa.record_batch({"files": [len(batch)]})

    file_counts = files.select("file_path", "content").mapInArrow(
        write_partition, "files long"
    )
    return file_counts.agg(zeroifnull(F.sum("files"))).first()[0]
