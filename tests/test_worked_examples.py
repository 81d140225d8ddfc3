"""Test queries against hand-computed results on a small synthetic dataset with ties, nulls, duplicates and boundary values."""

import json
from datetime import date

import pytest

from meetmill.queries import analytics, downloads, extraction, loading, reporting
from tests.samples import (
    MISSING,
    EARLIER,
    NOW,
    make_call,
    deliveries,
    document,
    page,
    make_payload_html,
    make_cue_html,
    make_utterance,
    make_participants,
    make_transcription,
    write_tables,
)
from tests.support import assert_rows_equal

MONDAY = date(2024, 1, 1)
SUNDAY = date(2024, 1, 7)
FEBRUARY = date(2024, 2, 5)
APRIL = date(2024, 4, 1)
ANA = {"speaker_id": "A", "name": "Ana"}
BIA = {"speaker_id": "B", "name": "Bia"}
LETTERS = "ABCDEFGHIJ"


def make_stored_call(
    call_id, call_date, minutes, host, domain, participants, raw_data=None, **columns
):
    base_columns = {
        "call_date": call_date,
        "duration_minutes": minutes,
        "host_name": host,
        "company_domain": domain,
    }
    return make_call(
        call_id,
        **base_columns,
        participants_data=participants,
        raw_data=json.dumps(raw_data),
        **columns,
    )


def make_recurring_text_rows(column):
    """Build rows with one text occurring three times across two calls and ten texts tied at one occurrence.

    Also include a test-call row and an orphan row, which queries should exclude.
    """
    rows = [
        (1, "x"),
        (1, "x"),
        (3, "x"),
        *((2, letter) for letter in LETTERS),
        (6, "J"),
        (99, "J"),
    ]
    return [{"call_id": call_id, column: text} for call_id, text in rows]


def make_failed_attempt(call_id, attempted_at, error, title):
    return {
        "call_id": call_id,
        "outcome": "failed",
        "attempted_at": attempted_at,
        "error": error,
        "title": title,
    }


FILE_SIZES = {
    "t - d - 1_final.json": 9,
    "u - d - 1_final.json": 9,
    "d - 1/t - d - 1.html": 1000,
    "e - 1/t - d - 1_page_transcript.txt": 280,
    "d - 1/deep/t - d - 1_1.75x.mp3": 0,
    "t - d - 006_final.json": 9,
    "d - 006/t - d - 006_1.75x.mp3": 1023,
    "d - 006/t - d - 006_transcript.txt": 0,
    "d - x/t - d - 1_transcript.txt": 5,
    "t - d - 1_unified.json": 9,
    "t - d - x_1.75x.mp3": 9,
}
SUMMARY = {
    "purpose": None,
    "key_takeaways": ["k", None, "k"],
    "topics": [{"title": "T"}, {"title": None}],
}
CUES_HTML = make_cue_html(1, "Ana", "oi") + make_cue_html(2, "Bia", "olá")
TABLES = {
    "stored_calls": [
        make_stored_call(
            1,
            MONDAY,
            9,
            "Ana",
            "a",
            [ANA, BIA],
            {"crm": {"stage": "won"}, "tags": [7, "b"]},
        ),
        make_stored_call(
            2, SUNDAY, 10, "Ana", "a", [ANA, BIA], {"crm": {"stage": True}, "tags": []}
        ),
        make_stored_call(
            3,
            FEBRUARY,
            30,
            "ana",
            "a",
            [BIA, ANA],
            {"crm": {"stage": 1.5}, "tags": "b"},
        ),
        make_stored_call(4, APRIL, 31, "", "a", []),
        make_stored_call(5, APRIL, None, None, "", None, {"tags": ["é"]}),
        make_stored_call(
            6, APRIL, 500, "Caio", "c", [ANA], status="test", summary_data=SUMMARY
        ),
    ],
    "call_participants": [
        *make_participants(1, "Ana", "Bia", "Ana"),
        *make_participants(3, "Bia", "Ana"),
        *make_participants(5, "Ú", "z"),
        *make_participants(6, "z"),
    ],
    "call_topics": [
        {**row, "points": points}
        for row, points in zip(
            make_recurring_text_rows("title"), [["a", None], [], ["b"]] + [None] * 12
        )
    ],
    "call_takeaways": make_recurring_text_rows("takeaway"),
    "call_next_steps": make_recurring_text_rows("step"),
    "call_questions": [
        {"call_id": call_id, "speaker_id": speaker, "question": "?"}
        for call_id, speaker in [
            (1, "S0"),
            (1, "S0"),
            (1, "S2"),
            (1, None),
            (1, "S9"),
            (3, "S0"),
            (6, "S0"),
        ]
    ],
    "call_manifest": [
        {"entry_no": n, "call_id": call_id}
        for n, call_id in enumerate(["1", "1", "006", "x", None])
    ],
    "progress_log": [
        *[make_failed_attempt("1", NOW, "b", "t")] * 2,
        make_failed_attempt("1", NOW, "a", "z"),
        make_failed_attempt("1", EARLIER, "z", "z"),
        make_failed_attempt("x", None, None, "z"),
        make_failed_attempt("x", None, "a", None),
        {"call_id": "1", "outcome": "processed"},
        {"call_id": "006", "outcome": "Failed"},
    ],
    "artifact_files": [
        {"file_path": path, "size_bytes": size, "modified_at": NOW}
        for path, size in FILE_SIZES.items()
    ],
    "call_pages": [
        page(1, "6", make_payload_html(6) + CUES_HTML),
        page(
            2, "06", make_payload_html("06", title=None) + make_cue_html(1, "Ana", "oi")
        ),
        page(3, "1", make_payload_html(1) + make_cue_html(1, "Mudo", "")),
        page(4, "2", None),
    ],
    "transcriptions": [
        make_transcription(1, "6", [make_utterance("Z", end=99)]),
        make_transcription(
            2,
            "6",
            [
                make_utterance("B", end=10),
                make_utterance("A", end=60),
                make_utterance("B", end=10),
            ],
        ),
        make_transcription(
            3, "06", [make_utterance("A", end=30), make_utterance("C", end=10)]
        ),
        make_transcription(4, "1", [make_utterance("A", end=0)]),
    ],
    "call_documents": deliveries(
        document("007"), document(7), document(6), document(8, url=MISSING), *["{"] * 10
    ),
}

EXPECTED = {
    analytics.basic_stats: [(5, 80, 20.0, 3, 2, 3)],
    analytics.duration_distribution: [(1, 2, 1, 9, 31)],
    analytics.top_topics: [
        (1, "x", 3, 2, 1.5),
        *((rank, title, 1, 1, None) for rank, title in enumerate(LETTERS[:9], 2)),
    ],
    analytics.top_participants: [
        (1, "Ana", 3, 1, 16.0),
        (2, "Bia", 2, 1, 19.5),
        (3, "z", 1, 0, None),
        (4, "Ú", 1, 1, None),
    ],
    analytics.activity_patterns: [
        ("a", 1, 3, 70, 0.75),
        ("a", 7, 1, 10, 0.25),
        ("", 1, 1, None, 1.0),
    ],
    analytics.duration_trend: [
        ("a", MONDAY, 2, 9.5, 9.5, None),
        ("a", date(2024, 2, 1), 1, 30.0, 30.0, 9.5),
        ("a", APRIL, 1, 31.0, 31.0, None),
    ],
    analytics.questions_by_participant: [
        ("Ana", 2, 3, 1, 1.5),
        ("Bia", 2, 1, 1, 0.5),
        ("z", 1, 0, 0, 0.0),
        ("Ú", 1, 0, 0, 0.0),
    ],
    **dict.fromkeys(
        [analytics.frequent_takeaways, analytics.frequent_next_steps],
        [
            (1, "x", 3, 2, FEBRUARY),
            *((rank, text, 1, 1, SUNDAY) for rank, text in enumerate(LETTERS[:9], 2)),
        ],
    ),
    analytics.query_raw_json_fields: [
        ("won", "7", 1, 9),
        ("true", "", 1, 10),
        ("", "", 3, 561),
        ("", "é", 1, None),
    ],
    analytics.lookup_calls_by_id: [
        ("1", True, 1, "Chamada", MONDAY, 9, "Ana", "extracted"),
        ("006", True, 6, "Chamada", APRIL, 500, "Caio", "test"),
        ("x", False, None, None, None, None, None, None),
    ],
    downloads.failed_calls_report: [
        ("1", 4, EARLIER, NOW, "t", "b", True),
        ("x", 2, None, None, None, "a", False),
    ],
    downloads.missing_artifacts: [
        *(("1", "audio"), ("1", "transcript"), ("006", "page")),
        *(("x", "page"), ("x", "audio"), ("x", "transcript")),
    ],
    downloads.reclaimable_storage: [
        ("1", 3, 1280, "1.2 KB"),
        ("006", 2, 1023, "1023.0 B"),
    ],
    downloads.plan_file_moves: [
        ("t - d - 1_unified.json", "t - d - 1_final.json", True),
        ("t - d - x_1.75x.mp3", "d - x/t - d - x_1.75x.mp3", False),
    ],
    extraction.talk_time_by_person: [
        ("Ana", 2, 3, 50, 0.5),
        ("Bia", 1, 1, 60, 0.75),
        ("Speaker C", 1, 1, 10, 0.25),
        ("Mudo", 1, 1, 0, None),
    ],
    extraction.attach_call_summaries: [
        (1, True, None, ["k", None, "k"], ["T", None], []),
        (2, False, "Demo e apresentação do produto", [], [], []),
        (3, False, "Demo e apresentação do Revisão do piloto", [], [], []),
    ],
    loading.import_report: [
        (
            14,
            3,
            11,
            1,
            1,
            [
                "call 4_final.json: no_url",
                *(f"call {n}_final.json: bad_json" for n in range(5, 14)),
            ],
        )
    ],
    reporting.dashboard_series: [
        (series, position, label, value)
        for series, values in {
            "headline": {
                "total_calls": 5,
                "total_duration": 80,
                "unique_participants": 3,
                "unique_hosts": 3,
            },
            "monthly": {"2024-04-01": 2, "2024-02-01": 1, "2024-01-01": 2},
            "hosts": {"Ana": 2, "": 1, "ana": 1},
            "topics": {"x": 3, **dict.fromkeys(LETTERS[:9], 1)},
            "duration": {"short_calls": 1, "medium_calls": 2, "long_calls": 1},
        }.items()
        for position, (label, value) in enumerate(values.items(), start=1)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])
