"""Tests for reading and writing files on disk. Contents are synthetic, and some are deliberately malformed."""

import json
import os
import random
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit

from meetmill.functions.filenames import document_file_name
from meetmill.plans.reporting import export_calls
from meetmill.sources import datasets, inputs, whole_files
from meetmill.sources.parquet import read_calls
from meetmill.sources.progress import ProgressLog, read_progress_files
from meetmill.sources.whole_files import list_files, read_files, write_files
from tests.awkward import SPECIAL_CHARS_TEXT
from tests.samples import EARLIER, evaluate_expression, make_df
from tests.support import assert_rows_equal, assert_dataframes_equal


def write_files_in_mtime_order(folder, files):
    """Write the files with modification times increasing in one-second steps."""
    for offset_seconds, (name, content) in enumerate(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (1_700_000_000 + offset_seconds,) * 2)
    return str(folder)


def test_documents_are_ordered_by_mtime_regardless_of_name(spark, tmp_path):
    expected = {
        "z_final.json": SPECIAL_CHARS_TEXT,
        "_sob - 1_final.json": "{\n}",
        "[a] {b} 100%: c_final.json": "x",
        ".v_final.json": "",
    }
    folder = write_files_in_mtime_order(
        tmp_path / "my calls",
        {**expected, "notes.json": "{}", "sub/a_final.json": "{}"},
    )
    rows = inputs.read_documents(spark, folder).orderBy("load_seq").collect()
    assert [(row["file_name"], row["body"]) for row in rows] == list(expected.items())


def test_files_with_same_mtime_get_unique_load_seq_in_name_order(spark, tmp_path):
    for number in range(6000):
        (path := tmp_path / f"{number}_final.json").touch()
        os.utime(path, (1_700_000_000,) * 2)
    rows = sorted(
        inputs.read_documents(spark, str(tmp_path))
        .select("load_seq", "file_name")
        .collect()
    )
    assert len(dict(rows)) == 6000 and [name for _, name in rows] == sorted(
        os.listdir(tmp_path)
    )


def test_read_documents_uses_supplied_listing_and_handles_tiebreaker_overflow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "_TIE_BITS", 1)
    mtime_offsets = {
        f"{number}_final.json": [0, 1, 2, 500][number % 4] for number in range(80)
    }
    folder = write_files_in_mtime_order(
        tmp_path, dict.fromkeys([*mtime_offsets, "unlisted_final.json"], "")
    )
    listing = [
        {
            "file_path": name,
            "size_bytes": 0,
            "modified_at": EARLIER + timedelta(milliseconds=offset_ms),
        }
        for name, offset_ms in {**mtime_offsets, "sub/a_final.json": 0}.items()
    ]
    rows = sorted(
        inputs.read_documents(
            spark, folder, listing=make_df(spark, "artifact_files", listing)
        ).collect()
    )
    assert len({row["load_seq"] for row in rows}) == 80
    assert [row["file_name"] for row in rows] == sorted(
        mtime_offsets, key=lambda name: (mtime_offsets[name], name)
    )


def test_long_title_is_truncated_to_file_name_byte_limit(spark):
    name = document_file_name(col("value"), lit("2024-03-04"), lit("7"))
    assert evaluate_expression(spark, name, ["😀" * 80, "a/b", None]) == [
        "😀" * 56 + " - 2024-03-04 - 7_final.json",
        "a_b - 2024-03-04 - 7_final.json",
        "2024-03-04 - 7_final.json",
    ]


def test_page_and_transcription_call_ids_are_parsed_from_paths(spark, tmp_path):
    transcription_json = json.dumps(
        {
            "utterances": [
                {"speaker": "A", "start": 1, "end": 2, "text": "olá", "words": []}
            ]
        },
        indent=2,
    )
    files = {
        "d - 7/_t - d - 7.html": "<p>\n",
        "d - a+é/t - d - a+é_transcript_details.json": transcription_json,
        "d - 7/t - 7_speakers.json": "{}",
    }
    folder = write_files_in_mtime_order(tmp_path, files)
    assert_rows_equal(
        inputs.read_pages(spark, folder).select("call_id", "html"), [("7", "<p>\n")]
    )
    transcriptions = inputs.read_transcription_files(spark, folder)
    assert_rows_equal(
        transcriptions.selectExpr(
            "call_id", "utterances[0].end_ms", "utterances[0].text"
        ),
        [("a+é", 2, "olá")],
    )


def test_whole_files_round_trip(spark, tmp_path):
    files = [("a.txt", SPECIAL_CHARS_TEXT), ("x/y/_b.gz", "plain"), ("x/empty", "")]
    files_df = spark.createDataFrame(files, "file_path string, content string")
    folder = str(tmp_path / "new")
    assert write_files(files_df, folder) == 3
    result = read_files(list_files(spark, folder, recursive=True), folder)
    assert_rows_equal(
        result.drop("modified_at"),
        [(name, len(content.encode()), content) for name, content in files],
    )
    with pytest.raises(FileExistsError):
        write_files(files_df, folder)
    with pytest.raises(PythonException, match="outside the folder"):
        write_files(
            spark.sql("SELECT '../escaped' AS file_path, '' AS content"),
            str(tmp_path / "other"),
        )


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    files = {
        **{f"_{number} [a]_final.json": "x" * number for number in range(7)},
        "sub/deep/.b": "y",
    }
    folder = write_files_in_mtime_order(tmp_path, files)
    monkeypatch.setattr(whole_files, "NAMES_PER_PAGE", 3)
    remote_fs = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    monkeypatch.setattr(
        whole_files, "open_folder", lambda *_: (remote_fs, tmp_path.name)
    )
    page_counts = (
        whole_files.list_names(spark, folder).groupBy("_metadata.file_name").count()
    )
    assert_rows_equal(page_counts.select("count"), [(3,), (3,), (2,)])
    result = read_files(list_files(spark, folder, recursive=True), folder)
    assert_rows_equal(result.select("file_path", "content"), files.items())


def test_read_manifest_accepts_numeric_ids_and_preserves_order(spark, tmp_path):
    entries = [
        {"id": 5_000_000_000, "url": "u", "title": "t", "date": "Jul 1, 2025"},
        {"id": "007"},
        {"title": "sem id"},
    ]
    folder = write_files_in_mtime_order(
        tmp_path,
        {"good.json": json.dumps(entries, indent=2), "cut.json": '[{"id": 1}, {"id"'},
    )
    result = inputs.read_manifest(spark, f"{folder}/good.json").select(
        "entry_no", "call_id", "date_text"
    )
    assert_rows_equal(
        result, [(1, "5000000000", "Jul 1, 2025"), (2, "007", None), (3, None, None)]
    )
    with pytest.raises(Py4JJavaError, match="cut.json"):
        inputs.read_manifest(spark, f"{folder}/cut.json").collect()


def test_progress_log_resumes_from_json_files(spark, tmp_path):
    assert read_progress_files(spark, str(tmp_path / "missing.json")).isEmpty()
    failure = {
        "id": "2",
        "title": "t",
        "error": "e",
        "timestamp": EARLIER.replace(tzinfo=None).isoformat(),
    }
    log = ProgressLog(
        spark,
        write_files_in_mtime_order(
            tmp_path,
            {
                "old.json": json.dumps(
                    {"processed_ids": ["1", 1], "failed_ids": [failure]}, indent=2
                )
            },
        ),
    )
    log.append(
        make_df(spark, "progress_log", [{"call_id": "2", "outcome": "processed"}])
    )
    processed_rows = [(call_id, "processed", None, None, None) for call_id in "112"]
    assert_rows_equal(log.read(), [*processed_rows, ("2", "failed", "t", "e", EARLIER)])


def test_texts_can_be_looked_up_by_call_and_are_never_overwritten(spark, tmp_path):
    texts = spark.sql("VALUES ('1', 'a'), ('2', 'b') AS texts(call_id, body)")
    path = str(tmp_path / "texts")
    datasets.save_texts(texts, path)
    assert_rows_equal(datasets.read_call_texts(spark, path, "2"), [("2", "b")])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        datasets.save_texts(texts, path)


def test_exports_round_trip_all_columns(spark, awkward_dir, tmp_path):
    calls = read_calls(spark, awkward_dir)
    assert_dataframes_equal(
        export_calls(calls, str(tmp_path / "json"), "json", None), calls
    )
    assert_dataframes_equal(
        export_calls(calls, str(tmp_path / "csv"), "csv"), calls.replace("", None)
    )
    with pytest.raises(ValueError, match="xlsx"):
        export_calls(calls, str(tmp_path / "xlsx"), "xlsx")
