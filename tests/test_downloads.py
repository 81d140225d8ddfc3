"""Test streaming ingestion from a download folder. Files are synthetic, and some are intentionally malformed."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

from meetmill.session import session_settings
from meetmill.sources.store import QUARANTINE, CallStore
from meetmill.streaming.downloads import (
    WatchedFolder,
    load_downloads,
    take_in_downloads,
)
from tests.samples import NOW, document
from tests.support import assert_rows_equal


def write_files_atomically(folder, files, modified_at=1_700_000_000):
    for name, content in files.items():
        temp_file = folder.parent / "draft"
        temp_file.write_bytes(content.encode())
        os.utime(temp_file, (modified_at, modified_at))
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        temp_file.rename(folder / name)


def test_files_are_loaded_exactly_once_across_restarts_and_crash(spark, tmp_path):
    def run_load():
        return load_downloads(
            WatchedFolder(spark, str(watched_dir)), str(root), clock=lambda: NOW
        )

    def snapshot_files():
        return {
            path: (path.read_bytes(), path.stat().st_mtime_ns)
            for path in watched_dir.rglob("*.json")
        }

    watched_dir = tmp_path / "my downloads"
    root = tmp_path / "store"
    initial_files = {
        "_a - 1_final.json": document(1, title="Nova"),
        "vazio_final.json": "",
    }
    write_files_atomically(
        watched_dir,
        {
            **initial_files,
            "notes.json": document(8),
            "sub/a_final.json": document(9),
            "dir_final.json/a.txt": "",
        },
    )
    run_load()
    # The late file is older than the loaded version of its call; the others have the same mtime as the initial files.
    late_files = {"[a] {b} 100%_final.json": document(1)}
    same_mtime_files = {".b_final.json": document(2), "c_final.json": "{"}
    write_files_atomically(watched_dir, late_files, modified_at=1_600_000_000)
    write_files_atomically(watched_dir, same_mtime_files)
    (watched_dir / "dir_final.json").rename(watched_dir / "dir")
    snapshot_before = snapshot_files()
    run_load()
    commits = list(root.glob("_checkpoints/*/commits/*1*"))
    for path in commits:
        path.unlink()
    report_df = run_load()

    sizes = {
        name: len(content.encode())
        for name, content in (initial_files | late_files | same_mtime_files).items()
    }
    expected = {
        "_a - 1_final.json": ("current", None, 1, "Nova", 5),
        "vazio_final.json": ("rejected", "bad_json", None, None, None),
        "[a] {b} 100%_final.json": ("superseded", None, 1, "Nova", 5),
        ".b_final.json": ("current", None, 2, "Revisão do piloto", 5),
        "c_final.json": ("rejected", "bad_json", None, None, None),
    }
    assert_rows_equal(
        report_df.select(
            "file_name", "size_bytes", "outcome", "reason", "id", "title", "child_rows"
        ),
        [(name, sizes[name], *fields) for name, fields in expected.items()],
    )
    store = CallStore(spark, str(root))
    assert_rows_equal(
        store.read(QUARANTINE).select("file_name", "body"),
        [("vazio_final.json", ""), ("c_final.json", "{")],
    )
    assert commits and store.version == 2 and snapshot_files() == snapshot_before


def test_handles_recent_modified_and_deleted_files(spark, tmp_path):
    watched_dir = tmp_path / "downloads"
    root = str(tmp_path / "intake")
    folder = WatchedFolder(
        spark, str(watched_dir), min_age=timedelta(hours=1), files_per_batch=2
    )
    write_files_atomically(
        watched_dir, {f"{n}_final.json": document(n) for n in (1, 2, 3)}
    )
    write_files_atomically(
        watched_dir, {"4_final.json": document(4)[:50]}, modified_at=time.time()
    )
    assert folder.announce(f"{root}/announced_files") == 3
    (watched_dir / "3_final.json").unlink()
    assert_rows_equal(
        take_in_downloads(folder, root).select("id", "reason"),
        [(1, None), (2, None), (None, "bad_json")],
    )
    assert len(list(tmp_path.glob("intake/_checkpoints/*/commits/[0-9]"))) == 2

    write_files_atomically(
        watched_dir,
        {"1_final.json": document(11), "4_final.json": document(4)},
        modified_at=1_700_000_001,
    )
    assert folder.announce(f"{root}/announced_files") == 1
    ingested_df = take_in_downloads(replace(folder, reload_changed=True), root)
    assert [row["id"] for row in ingested_df.orderBy("load_seq").collect()] == [
        1,
        2,
        None,
        4,
        11,
    ]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    watched_dir = tmp_path / "downloads"
    watched_dir.mkdir()

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            take_in_downloads,
            WatchedFolder(session, str(watched_dir)),
            str(tmp_path / "intake"),
            1,
        )
        try:
            wait_for(lambda: session.streams.active)
            write_files_atomically(watched_dir, {"1_final.json": document(1)})
            wait_for(lambda: list(tmp_path.glob("intake/_checkpoints/*/commits/0")))
        finally:
            for query in session.streams.active:
                query.stop()
        assert_rows_equal(future.result().select("id"), [(1,)])


def test_files_arriving_together_use_minimum_batch_count(spark, tmp_path):
    watched_dir = tmp_path / "downloads"
    root = tmp_path / "intake"
    write_files_atomically(
        watched_dir, {f"{n}_final.json": document(n) for n in range(60)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingested_df = take_in_downloads(
            WatchedFolder(spark, str(watched_dir), files_per_batch=40), str(root)
        )
    assert_rows_equal(ingested_df.select("id"), zip(range(60)))
    assert len(list(root.glob("_checkpoints/*/commits/[0-9]*"))) == 2
