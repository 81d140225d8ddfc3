"""Tests for the whole-file data source. All names and contents are synthetic, and some are deliberately malformed."""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from meetmill.sources import listed_files
from meetmill.sources.listed_files import (
    OPENING_BYTES,
    ListedFiles,
    read_content_batches,
    plan_splits,
    save_listing,
)
from meetmill.sources.whole_files import list_files, read_files
from tests.support import assert_rows_equal

LISTING_SCHEMA = "file_path string, size_bytes long"


def test_splits_cover_every_page_once_in_equal_partitions():
    rng = random.Random(1)
    for _ in range(200):
        pages, task_bytes = [
            (f"page {n}", rng.randint(1, 40)) for n in range(rng.randint(0, 8))
        ], rng.randint(1, 50)
        partitions = [
            [
                (split.page, offset)
                for split in partition
                for offset in range(split.start, split.end)
            ]
            for partition in plan_splits(pages, task_bytes)
        ]
        assert sum(partitions, []) == [
            (page, offset) for page, page_bytes in pages for offset in range(page_bytes)
        ]
        assert all(len(partition) == task_bytes for partition in partitions[:-1])


def test_partitions_are_balanced_by_listed_size_and_include_every_file(spark, tmp_path):
    rng = random.Random(2)
    folder = tmp_path / "two words"
    listing = str(tmp_path / "listing")
    files = {
        f"{rng.choice('_.a')}[{n}] é.json": "x" * rng.choice([0, 10, 100_000])
        for n in range(120)
    }
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)
    save_listing(list_files(spark, str(folder)), listing, files_per_page=7)
    page_counts = (
        spark.read.parquet(f"{listing}/pages").groupBy("_metadata.file_name").count()
    )
    assert page_counts.agg(F.max("count")).first()[0] == 7

    spark.dataSource.register(ListedFiles)
    result = spark.read.format("listed_files").load(
        str(folder), listing=listing, task_bytes=500_000
    )
    assert result.dtypes == [
        *list_files(spark, str(folder)).dtypes,
        ("content", "string"),
    ]
    assert_rows_equal(result.select("file_path", "content"), files.items())
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    partition_sizes = result.groupBy(spark_partition_id()).agg(
        F.sum(col("size_bytes") + OPENING_BYTES)
    )
    *full_sizes, _ = [size for _, size in sorted(partition_sizes.collect())]
    assert len(full_sizes) > 8 and all(
        abs(size - 500_000) <= 100_000 + OPENING_BYTES for size in full_sizes
    )


def test_read_files_tolerates_stale_listing_and_preserves_extra_columns(
    spark, tmp_path
):
    (tmp_path / "a").write_bytes(b"ol\xff")
    seen_at = datetime(2500, 1, 2, 3, 4, 5, 6, UTC)
    rows = [
        ("a", None, seen_at),
        ("a", -5, seen_at),
        ("a", 10**8, seen_at),
        ("gone", 3, seen_at),
        (None, 0, seen_at),
    ]
    result = read_files(
        spark.createDataFrame(rows, f"{LISTING_SCHEMA}, seen timestamp"), str(tmp_path)
    )
    expected = [
        (size, True, "ol\ufffd" if name == "a" else None) for name, size, _ in rows
    ]
    assert_rows_equal(
        result.select("size_bytes", col("seen") == seen_at, "content"), expected
    )


def test_empty_listing_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert (
        read_files(spark.createDataFrame([], LISTING_SCHEMA), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_files(
            spark.createDataFrame([("a", 1)], LISTING_SCHEMA), str(tmp_path / "absent")
        ).collect()


def test_batches_are_split_by_content_size(tmp_path, monkeypatch):
    monkeypatch.setattr(listed_files, "_BATCH_CHARACTERS", 10)
    sizes = {"a": 4, "b": 6, "c": 50, "d": 0, "e": 1}
    for name, size in sizes.items():
        (tmp_path / name).write_text("x" * size)
    batches = read_content_batches(
        pa.record_batch({"file_path": list(sizes)}), LocalFileSystem(), str(tmp_path)
    )
    assert ["".join(batch["file_path"].to_pylist()) for batch in batches] == [
        "ab",
        "c",
        "de",
    ]
