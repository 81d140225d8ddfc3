"""Tests that streaming output matches a single batch run despite out-of-order data and micro-batch replay."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from meetmill.operators import analytics
from meetmill.operators.assembly import assemble_documents
from meetmill.operators.search_index import BUCKET, index_rows
from meetmill.plans.importing import import_documents
from meetmill.schemas import TABLES
from meetmill.sources.parquet import (
    read_call_tables,
    read_calls,
    read_table,
    read_tables,
)
from meetmill.sources.store import QUARANTINE, SEARCH_INDEX, CallStore
from meetmill.sources.versions import VersionedFolder
from meetmill.streaming import assembly, intake, loading, monthly
from meetmill.streaming.arrivals import read_file_stream
from tests.samples import MISSING, NOW, deliveries, document, make_df
from tests.support import assert_rows_equal, assert_dataframes_equal

# Documents 2 and 7 arrive before the ones that they correct; document 2 lacks the duration that 1 has.
DOCUMENT_BATCH_FILTERS = [
    ["load_seq IN (2, 7, 9)"],
    ["load_seq = 1 OR load_seq > 9"],
    ["load_seq IN (3, 4, 5, 6, 8)"],
]


def run_stream_with_replay(
    spark, source_dir, root, table_names, batch_filters, start_query
):
    """Run the stream once per batch, then delete the last checkpoint commit to simulate a crash and replay that batch."""

    def run_query():
        start_query(
            *(
                read_file_stream(spark, str(root / name), TABLES[name])
                for name in table_names
            )
        ).awaitTermination()

    for filters in batch_filters:
        for name, condition in zip(table_names, filters):
            read_table(spark, source_dir, name).filter(condition).write.parquet(
                str(root / name), mode="append"
            )
        run_query()
    commit_files = [
        path
        for path in root.glob("out/_checkpoints/*/commits/*")
        if str(len(batch_filters) - 1) in path.name
    ]
    assert commit_files
    for path in commit_files:
        path.unlink()
    run_query()


@pytest.fixture(scope="module")
def imported(spark, awkward_dir, tmp_path_factory):
    store = CallStore(
        spark,
        str(tmp_path_factory.mktemp("imported")),
        read_call_tables(spark, awkward_dir),
    )
    import_documents(store, read_table(spark, awkward_dir, "call_documents"), NOW)
    return store


def test_intake_ingests_each_document_exactly_once(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    run_stream_with_replay(
        spark,
        awkward_dir,
        tmp_path,
        ["call_documents"],
        DOCUMENT_BATCH_FILTERS,
        lambda df: intake.start_intake(df, output_dir),
    )
    ingested_df = intake.read_intake(spark, output_dir)
    assert_dataframes_equal(
        ingested_df.select("load_seq", "body"),
        read_table(spark, awkward_dir, "call_documents").select("load_seq", "body"),
    )
    assert ingested_df.filter(col("id").isNull() == col("reason").isNull()).isEmpty()


def test_streaming_load_matches_batch_import(spark, awkward_dir, imported, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_tables = read_call_tables(spark, awkward_dir)
    run_stream_with_replay(
        spark,
        awkward_dir,
        tmp_path,
        ["call_documents"],
        DOCUMENT_BATCH_FILTERS,
        lambda df: loading.start_loading(df, output_dir, initial_tables, lambda: NOW),
    )
    store = CallStore(spark, output_dir)
    for actual_df, expected_df in zip(store.tables(), imported.tables()):
        assert_dataframes_equal(actual_df, expected_df)
    assert_dataframes_equal(store.read(QUARANTINE), imported.read(QUARANTINE))
    assert_dataframes_equal(
        store.read(SEARCH_INDEX).drop(BUCKET), index_rows(imported.calls())
    )
    assert len(store.paths("stored_calls")) == len(DOCUMENT_BATCH_FILTERS)


def test_late_document_does_not_overwrite_newer_import(spark, tmp_path):
    def make_document_df(load_seq, **fields):
        [row] = deliveries(document(1, title=f"v{load_seq}", **fields))
        return make_df(spark, "call_documents", [{**row, "load_seq": load_seq}])

    store = CallStore(spark, str(tmp_path))
    loading.load_batch(store, make_document_df(6, duration="6min"), ("stream", 0), NOW)
    import_documents(store, make_document_df(9, duration=MISSING), NOW)
    loading.load_batch(
        store,
        make_document_df(7, duration=MISSING).union(
            make_document_df(5, duration="5min")
        ),
        ("stream", 1),
        NOW,
    )
    assert_rows_equal(store.calls().select("title", "duration_minutes"), [("v9", 6)])


def test_monthly_aggregates_retract_superseded_values(
    spark, awkward_dir, imported, tmp_path
):
    output_dir = str(tmp_path / "out")
    calls_df = read_calls(spark, awkward_dir)
    run_stream_with_replay(
        spark,
        awkward_dir,
        tmp_path,
        ["call_documents"],
        DOCUMENT_BATCH_FILTERS,
        lambda df: monthly.start_monthly_activity(
            df, calls_df, output_dir, fold_beyond=len(DOCUMENT_BATCH_FILTERS) - 1
        ),
    )
    assert (
        len(VersionedFolder(spark, output_dir, monthly.DATASETS).paths(monthly.FACTS))
        == 1
    )
    assert_dataframes_equal(
        monthly.read_monthly_activity(spark, output_dir),
        analytics.monthly_activity(imported.calls(), 1000).drop("place"),
    )


def test_assembly_uses_latest_page_and_transcription(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    table_names = ["call_pages", "transcriptions"]
    # Call 1's older page and transcription arrive last. Call 5 has a document until its malformed page 7 arrives.
    batch_filters = [
        ["page_id IN (2, 3, 6)", "transcription_id > 10"],
        ["page_id NOT IN (1, 2, 3, 6, 7)", "transcription_id BETWEEN 2 AND 10"],
        ["page_id IN (1, 7)", "transcription_id = 1"],
    ]
    start_query = partial(
        assembly.start_assembly, root=output_dir, clock=lambda: NOW, fold_beyond=1
    )
    run_stream_with_replay(
        spark, awkward_dir, tmp_path, table_names, batch_filters, start_query
    )
    assert (
        len(
            VersionedFolder(spark, output_dir, assembly.DATASETS).paths(
                assembly.ASSEMBLED
            )
        )
        == 1
    )
    assert not list(tmp_path.glob("out/_checkpoints/*/state"))
    assert_dataframes_equal(
        assembly.read_assembled(spark, output_dir),
        assemble_documents(*read_tables(spark, awkward_dir, *table_names), NOW),
    )
