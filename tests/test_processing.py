"""Tests for the main processing pipeline, including restarts after interruption at different stages."""

from datetime import date

import pytest

from meetmill.operators import cues, pages, transcripts
from meetmill.operators.manifest import call_states
from meetmill.plans.processing import (
    OUTPUT_DATASETS,
    open_workspace,
    process_calls,
    read_texts,
)
from meetmill.queries import loading
from meetmill.sources.parquet import read_call_tables, read_table, read_tables
from meetmill.sources.progress import ProgressLog
from meetmill.sources.store import CallStore
from tests.samples import (
    NOW,
    make_call,
    page,
    make_payload_html,
    make_cue_html,
    make_utterance,
    make_participants,
    make_transcription,
    write_tables,
)
from tests.support import assert_rows_equal, assert_dataframes_equal


def run(spark, input_dir, root, **options):
    workspace = open_workspace(
        spark,
        str(root),
        read_call_tables(spark, input_dir),
        read_table(spark, input_dir, "progress_log"),
    )
    inputs = read_tables(
        spark, input_dir, "call_manifest", "call_pages", "transcriptions"
    )
    return workspace, process_calls(workspace, *inputs, NOW, with_texts=True, **options)


@pytest.fixture(scope="module")
def uninterrupted(spark, awkward_dir, tmp_path_factory):
    return run(spark, awkward_dir, tmp_path_factory.mktemp("uninterrupted"))


def assert_same_results(actual, expected):
    for actual_df, expected_df in zip(actual.store.tables(), expected.store.tables()):
        assert_dataframes_equal(actual_df, expected_df)
    for name in OUTPUT_DATASETS:
        assert_dataframes_equal(
            *(
                workspace.outputs.read(name).selectExpr("to_json(struct(*)) AS line")
                for workspace in (actual, expected)
            )
        )
    assert_dataframes_equal(
        *(
            call_states(workspace.progress.read()).drop("failed_entries")
            for workspace in (actual, expected)
        )
    )


def test_run_writes_every_output(uninterrupted):
    workspace, outcomes = uninterrupted
    for name, condition in [
        ("documents", "document_written"),
        ("cues", "outcome = 'processed'"),
        ("speakers", "outcome = 'processed'"),
    ]:
        assert_dataframes_equal(
            workspace.outputs.read(name).select("call_id"),
            outcomes.filter(condition).select("call_id"),
        )
    assert_rows_equal(
        workspace.outputs.read("rejected").drop("body"),
        [("4", "no_title"), ("9", "bad_id")],
    )
    assert (
        workspace.outputs.read("metadata")
        .filter("call_id = '1'")
        .first()["host"]["name"]
        == "Ana Lima"
    )
    failure = workspace.progress.read().filter("call_id = '11'")
    assert_rows_equal(
        failure.selectExpr("outcome", "title IS NOT NULL", "error", "attempted_at"),
        [("failed", True, "no_transcription", NOW)],
    )


def test_duplicate_id_keeps_latest_call(uninterrupted):
    assert (
        uninterrupted[0].store.calls().filter("id = 2").first()["title"] == "Mesmo id"
    )


def test_restart_processes_remaining_calls(spark, awkward_dir, uninterrupted, tmp_path):
    _, first_outcomes = run(spark, awkward_dir, tmp_path, slices=3, stop_after=2)
    workspace, second_outcomes = run(spark, awkward_dir, tmp_path)
    first_processed, second_processed = (
        outcomes.filter("outcome = 'processed'")
        for outcomes in (first_outcomes, second_outcomes)
    )
    assert not first_processed.isEmpty() and not second_processed.isEmpty()
    assert_dataframes_equal(
        first_processed.union(second_processed),
        uninterrupted[1].filter("outcome = 'processed'"),
    )
    assert_dataframes_equal(
        second_outcomes.filter("outcome = 'failed'"),
        uninterrupted[1].filter("outcome = 'failed'"),
    )
    assert_same_results(workspace, uninterrupted[0])


def test_crash_between_output_and_progress_writes_creates_no_duplicates(
    spark, awkward_dir, uninterrupted, tmp_path, monkeypatch
):
    def crash(log, attempts):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProgressLog, "append", crash)
        run(spark, awkward_dir, tmp_path)
    assert_same_results(run(spark, awkward_dir, tmp_path)[0], uninterrupted[0])


def test_texts_use_latest_page_and_transcription(spark, awkward_dir, uninterrupted):
    workspace, outcomes = uninterrupted
    pages_df, transcriptions_df = read_tables(
        spark, awkward_dir, "call_pages", "transcriptions"
    )
    latest_page_ids = dict(pages_df.groupBy("call_id").max("page_id").collect())
    latest_transcription_ids = dict(
        transcriptions_df.groupBy("call_id").max("transcription_id").collect()
    )
    texts = dict(
        transcripts.transcript_texts(transcriptions_df)
        .select("transcription_id", "transcript_text")
        .collect()
    )
    reports = dict(
        transcripts.speaker_reports(transcriptions_df)
        .select("transcription_id", "report")
        .collect()
    )
    cards = dict(
        pages.summary_cards(pages.page_metadata(pages_df))
        .select("page_id", "card")
        .collect()
    )
    cue_texts = dict(cues.cue_transcripts(pages_df).select("page_id", "body").collect())
    expected = []
    processed = outcomes.filter("outcome = 'processed'")
    for call_id, has_document in processed.select(
        "call_id", "document_written"
    ).collect():
        page_id = latest_page_ids[call_id]
        transcription_id = latest_transcription_ids[call_id]
        page_texts = (
            cards.get(page_id),
            cue_texts.get(page_id) if has_document else None,
        )
        expected.append(
            (
                call_id,
                page_id,
                transcription_id,
                texts[transcription_id],
                reports[transcription_id],
                *page_texts,
            )
        )
    assert_rows_equal(read_texts(workspace), expected)


def make_input_tables(html_by_call_id):
    """Build input tables with a manifest entry, a page with the given HTML and a transcription for each call."""
    return {
        "call_manifest": [
            {"entry_no": n, "call_id": call_id}
            for n, call_id in enumerate(html_by_call_id)
        ],
        "call_pages": [
            page(n, *item) for n, item in enumerate(html_by_call_id.items())
        ],
        "transcriptions": [
            make_transcription(n, call_id, [make_utterance("A")])
            for n, call_id in enumerate(html_by_call_id)
        ],
    }


def test_supplied_summaries_propagate_to_documents_and_child_rows(spark, tmp_path):
    topics = [
        {"title": "T", "points": ["p", None]},
        {"title": None, "points": ["q"]},
        None,
    ]
    summary = {"purpose": None, "key_takeaways": ["k", "k", None], "topics": topics}
    tables = make_input_tables(
        {
            "a": make_payload_html(1),
            "b": make_payload_html(2, title=None),
            "c": make_payload_html("03"),
            "d": "no payload",
        }
    )
    folder = write_tables(
        tmp_path,
        {
            **tables,
            "stored_calls": [make_call(n, summary_data=summary) for n in (1, 2, 3)],
        },
    )
    supplied = (True, None, ["k", "k", None], ["T", None, None], [], 3)
    default = (False, "Demo e apresentação do Revisão do piloto", [], [], [], 0)
    assert_rows_equal(
        loading.process_calls_with_summaries(spark, folder),
        [
            ("a", True, *supplied, 1, 2, 0),
            ("b", False, *supplied, None, None, None),
            ("c", True, *default, 0, 0, 0),
        ],
    )
    summaries_df = spark.sql(
        """SELECT 'c' AS call_id, 'p' AS purpose, array('k') AS key_takeaways, array('s') AS next_steps,
                               array(struct('T' AS title, array('x') AS points)) AS topics"""
    )
    result = loading.process_calls_with_summaries(spark, folder, summaries=summaries_df)
    assert_rows_equal(
        result.filter("supplied"),
        [("c", True, True, "p", ["k"], ["T"], ["s"], 1, 1, 1, 1)],
    )


def test_calls_logged_as_processed_but_not_stored_are_recovered_once(spark, tmp_path):
    updated_html = make_payload_html(2, title="Depois") + make_cue_html(1, "Bia", "oi")
    tables = make_input_tables(
        {
            "1": make_payload_html(1),
            "01": make_payload_html(1),
            "02": make_payload_html(2),
            "2": updated_html,
            "3": make_payload_html("x"),
            "4": "",
        }
    )
    log = [
        {"call_id": call_id, "outcome": "processed"}
        for call_id in ["1", "01", "02", "2", "2", "3", "4", "5"]
    ]
    tables["progress_log"] = [*log, {"call_id": "6", "outcome": "failed"}]
    participants = [*make_participants(1, "Ana"), *make_participants(2, "Órfã")]
    folder = write_tables(
        tmp_path,
        {**tables, "stored_calls": [make_call(1)], "call_participants": participants},
    )
    root = str(tmp_path / "work")
    call_date = date(2024, 3, 4)
    nulls = (None,) * 4
    assert_rows_equal(
        loading.recover_unloaded_calls(spark, folder, root),
        [
            ("01", "already_stored", None, 1, "Chamada", call_date, None),
            *(
                (call_id, "loaded", None, 2, "Depois", call_date, 1)
                for call_id in ("02", "2")
            ),
            ("3", "rejected", "bad_id", *nulls),
            *((call_id, "no_document", None, *nulls) for call_id in ("4", "5")),
        ],
    )
    assert_rows_equal(
        CallStore(spark, f"{root}/store").tables().participants.select("name"),
        [("Ana",), ("Bia",)],
    )
    assert (
        loading.recover_unloaded_calls(spark, folder, root)
        .filter("outcome = 'loaded'")
        .isEmpty()
    )
    assert CallStore(spark, f"{root}/store").version == 1
