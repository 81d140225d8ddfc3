"""Tests for the call store: imports, versioning, deletion, repair, compaction and the catalog."""

import os
import random
import uuid
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, repeat
from meetmill.operators import merge
from meetmill.plans import catalog
from meetmill.plans.importing import ImportCounts, import_documents
from meetmill.plans.searching import search_store
from meetmill.queries import loading_sql
from meetmill.queries.loading import build_call_overview
from meetmill.schemas import LONG, TEXT, build_struct
from meetmill.sources.parquet import read_call_tables, read_table
from meetmill.sources.store import QUARANTINE, SEARCH_INDEX, WARNINGS, CallStore
from meetmill.sources.versions import Dataset, VersionedFolder
from tests.samples import (
    MISSING,
    NOW,
    make_call,
    make_call_tables,
    deliveries,
    document,
    make_df,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    load_duckdb_tables,
)

NOTE_DATASETS = {
    "notes": Dataset(build_struct(id=LONG, note=TEXT), "id"),
    "tags": Dataset(build_struct(note_id=LONG), "note_id", "notes"),
}


def load(store, *bodies, run_time=NOW, **options):
    return import_documents(
        store,
        make_df(store.spark, "call_documents", deliveries(*bodies)),
        run_time,
        **options,
    )


def sizes(store):
    return [row["row_count"] for row in merge.row_counts(store.tables()).collect()]


def test_upsert_replaces_rows_by_key(spark, tmp_path):
    rng, expected_notes, expected_tag_counts = random.Random(3), {}, {}
    for version in "abcd":
        tag_counts = {key: rng.randrange(3) for key in rng.sample(range(8), 4)}
        expected_notes |= dict.fromkeys(tag_counts, version)
        expected_tag_counts |= tag_counts
        changes = {
            "notes": spark.createDataFrame(
                [(key, version) for key in tag_counts], NOTE_DATASETS["notes"].schema
            ),
            "tags": spark.createDataFrame(
                [(key,) for key, n in tag_counts.items() for _ in range(n)],
                NOTE_DATASETS["tags"].schema,
            ),
        }
        VersionedFolder(spark, str(tmp_path), NOTE_DATASETS).write(changes=changes)
    folder = VersionedFolder(spark, str(tmp_path), NOTE_DATASETS)
    for expected_path_count in (4, 1):
        assert len(folder.paths("tags")) == expected_path_count
        assert_rows_equal(folder.read("notes"), expected_notes.items())
        assert_rows_equal(
            folder.read("tags"),
            [(key,) for key, n in expected_tag_counts.items() for _ in range(n)],
        )
        folder.fold()


def test_compaction_limits_active_path_count(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "my notes"), NOTE_DATASETS)
    active_path_counts = []
    for version in range(7):
        folder.write(
            changes={
                "notes": spark.range(version, version + 2).withColumn(
                    "note", lit(f"v{version}")
                )
            }
        )
        folder.fold(beyond=2)
        active_path_counts.append(len(folder.paths("notes")))
    assert active_path_counts == [1, 2, 3, 1, 2, 3, 1]
    assert_rows_equal(
        folder.lookup("notes", spark.range(5, 100)), [(5, "v5"), (6, "v6"), (7, "v6")]
    )


def test_failed_or_conflicting_write_leaves_data_unchanged(spark, tmp_path):
    notes_df = spark.range(3).withColumn("note", lit("first"))
    writer, stale_writer = (
        VersionedFolder(spark, str(tmp_path), NOTE_DATASETS) for _ in range(2)
    )
    writer.write({"notes": notes_df})
    with pytest.raises(Exception, match="disk is gone"):
        writer.write(
            {
                "notes": notes_df.limit(1),
                "tags": notes_df.selectExpr(
                    "bigint(raise_error('disk is gone')) AS note_id"
                ),
            }
        )
    with pytest.raises(FileExistsError):
        stale_writer.write({"notes": notes_df.limit(2)})
    assert_dataframes_equal(
        VersionedFolder(spark, str(tmp_path), NOTE_DATASETS).read("notes"), notes_df
    )


def test_reimport_updates_existing_call_unless_insert_only(spark, tmp_path):
    store = CallStore(spark, str(tmp_path))
    next_day = NOW + timedelta(days=1)
    assert load(
        store, document(9, transcript_text="olá", date=MISSING), document("abc")
    ) == ImportCounts(2, 1, 1, 1)
    assert sizes(store) == [1] * 6
    assert_rows_equal(
        store.read(QUARANTINE).select("reason", "body"), [("bad_id", document("abc"))]
    )
    assert_rows_equal(
        store.read(WARNINGS).select("field", "problem"), [("date", "missing")]
    )
    first_uuid = store.calls().first()["uuid"]
    assert uuid.UUID(first_uuid).version == 8

    load(
        store,
        document("09", duration=MISSING, participants=[], host_name=MISSING),
        run_time=next_day,
    )
    assert sizes(store) == [1, 0, 1, 1, 1, 1]
    columns = (
        "uuid",
        "host_name",
        "duration_raw",
        "duration_minutes",
        "transcript_data.*",
        "created_at",
        "updated_at",
    )
    assert_rows_equal(
        store.calls().select(*columns),
        [(first_uuid, None, None, 15, "olá", NOW, next_day)],
    )

    load(
        store,
        document(9, title="Ignorada"),
        document(10, title="Primeira"),
        document(10),
        insert_only=True,
    )
    assert_rows_equal(
        store.calls().select("id", "title"),
        [(9, "Revisão do piloto"), (10, "Primeira")],
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_import_is_idempotent(spark, request, tables, tmp_path):
    source_dir = request.getfixturevalue(tables)
    store = CallStore(spark, str(tmp_path), read_call_tables(spark, source_dir))
    import_documents(store, read_table(spark, source_dir, "call_documents"), NOW)
    first_snapshot = store.tables()
    assert_matches_sql(
        build_call_overview(first_snapshot.calls).drop("uuid"),
        load_duckdb_tables(source_dir),
        loading_sql.IMPORTED_CALLS,
    )
    import_documents(
        store, read_table(spark, source_dir, "call_documents").repartition(5), NOW
    )
    for actual_df, expected_df in zip(store.tables(), first_snapshot):
        assert_dataframes_equal(actual_df, expected_df)


def test_search_index_handles_empty_store_and_empty_update(spark, tmp_path):
    store = CallStore(spark, str(tmp_path))
    store.build_index()
    load(store, document(1))
    load(store, document("abc"))
    assert_rows_equal(search_store(store, "piloto").select("id"), [(1,)])
    store.fold()
    assert_rows_equal(search_store(store, "piloto").select("id"), [(1,)])


def test_imports_and_indexes_21_million_character_transcript(spark, tmp_path):
    prefix, suffix = document(1, transcript_text="começo | fim").split("|")
    body = concat(
        lit(prefix), repeat(lit("."), (col("id") + 21_000_000).cast("int")), lit(suffix)
    )
    documents_df = (
        spark.range(1)
        .withColumn("body", body)
        .selectExpr("id AS load_seq", "'long' AS file_name", "body")
    )
    store = CallStore(spark, str(tmp_path))
    assert import_documents(store, documents_df, NOW).imported == 1
    store.build_index()
    assert_rows_equal(
        store.read(SEARCH_INDEX).filter("weights = 'D'").select("lexeme"),
        [("começo",), ("fim",)],
    )


def test_rejects_negative_zero_id_and_trailing_text(spark, tmp_path):
    store = CallStore(spark, str(tmp_path))
    suffixes = [',"end of the JSON text"', ",0]", "]"]
    load(
        store,
        document(0),
        document(0).replace('"id": 0', '"id": -0'),
        *(document(1) + suffix for suffix in suffixes),
    )
    assert_rows_equal(store.calls().select("id"), [(0,)])
    assert_rows_equal(
        store.read(QUARANTINE).select("reason"), [("bad_id",), *[("bad_json",)] * 3]
    )


def test_monthly_view_is_sorted_by_month_descending(spark):
    months = [date(2024, month, 1) for month in (3, 11, 1, 7, 5, 9)]
    catalog.register_tables(
        make_call_tables(
            spark,
            stored_calls=[make_call(n, call_date=day) for n, day in enumerate(months)],
        )
    )
    assert [row["month"] for row in spark.table("call_stats").collect()] == sorted(
        months, reverse=True
    )


def test_publish_exposes_new_imports_and_summary_function(spark, tmp_path):
    session = spark.newSession()
    store = CallStore(session, os.path.relpath(tmp_path))
    catalog.publish(store, "published")
    assert {
        row["row_count"]
        for row in catalog.object_row_counts(session, "published").collect()
    } == {0}
    load(store, document(1))
    catalog.publish(store, "published")
    session.sql("USE published")
    assert {
        row["row_count"]
        for row in catalog.object_row_counts(session, "published").collect()
    } == {1}
    assert (
        catalog.first_row(
            session, "SELECT * FROM calls_summary(?)", [date(2024, 1, 1)]
        )["most_active_host"]
        == "Ana Lima"
    )
