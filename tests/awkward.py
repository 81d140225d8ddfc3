"""Edge-case rows for every table. All data is synthetic, and malformed records are intentional."""

import json
from datetime import date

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
)

NBSP = "\N{NO-BREAK SPACE}"
EMOJI = "\N{ROCKET}"
SPECIAL_CHARS_TEXT = f' a,"b" \\ \\" \r\n x\ry\n\t{EMOJI}\N{LINE SEPARATOR}#\\'
DURATIONS = [
    "1h 30m",
    "1.5 mins",
    "30 min 1h",
    "1h2h3min",
    f"{NBSP}2 H",
    "0 mins",
    "",
    None,
    "99999999999 min",
    "h5min",
]
DATES = [
    "jUL 1, 2025",
    "2025-7-1",
    "31/2/2025",
    "1/7/2025",
    " 2025-7-1",
    "2025-7-1\n",
    "July 1, 2025",
    "Xyz 1, 2025",
    None,
]

_MANIFEST_CALL_IDS = [
    *map(str, range(1, 15)),
    "1",
    "007",
    " 1",
    "",
    None,
    "abc",
    "9" * 20,
]
_TITLES = [
    'Q3: <a>/"b"\\|?*',
    f"{NBSP}x{NBSP}",
    "x" * 78 + "???y",
    "x" * 79 + "?",
    EMOJI * 90,
    "",
    None,
]

_SCHEMALESS_OBJECT = {
    "": {},
    "a": 1e300,
    "A": [10**37, 1e-37, None],
    "a.b c;{}": [[], [{}]],
    "typed_value": {"value": SPECIAL_CHARS_TEXT},
}
_PAGES = [
    page(1, "1", make_payload_html(1) + make_cue_html(1, "Velho", "antes")),
    page(
        2,
        "1",
        make_payload_html(
            1,
            speakers=[
                {"id": 5, "name": " Ana ", "is_host": True},
                None,
                7,
                {"name": {}, "is_host": "true"},
            ],
        )
        + make_cue_html(1, f"{NBSP}Ana Lima\n", "<b>R&amp;D</b> a & b; c")
        + make_cue_html(1, "Ana Lima", "")
        + make_cue_html(2, None, "sem nome")
        + make_cue_html(3, "", EMOJI * 120)
        + make_cue_html(4, "Bo &amp; Cia", "1 < 2\nlinha"),
    ),
    page(
        3,
        "2",
        make_payload_html(
            "002",
            viewer={"first_name": None, "last_name": 7, "email": "a@b@c"},
            started_at="2024-02-29",
        ),
    ),
    page(
        4,
        "3",
        make_payload_html(
            2,
            title="Mesmo id",
            highlight_count=2.5,
            action_item_count=3,
            bookmarks=[{}, None],
            duration_minutes="7",
        ),
    ),
    page(
        5,
        "4",
        make_payload_html(
            4,
            viewer=None,
            title=True,
            recording=[],
            started_at="2024-02-30T10:00:00Z",
            speakers="x",
        ),
    ),
    page(6, "5", make_payload_html(5)),
    page(
        15,
        "13",
        make_payload_html(
            13,
            recording=_SCHEMALESS_OBJECT,
            universalShareable=_SCHEMALESS_OBJECT,
            bookmarks=[_SCHEMALESS_OBJECT],
        ),
    ),
    page(
        7,
        "5",
        '<i data-page="{broken">'
        + make_payload_html(5)
        + "".join(make_cue_html(n, "Bo", "oi") for n in range(12)),
    ),
    page(8, "6", None),
    page(9, "7", '<i data-page="7">', [None, "a.M3U8"]),
    page(10, "8", make_payload_html(8, started_at="2024-03-04T25:00:00"), None),
    page(
        11,
        "9",
        '<i data-page="{}">'
        + make_cue_html(1, "", "x")
        + make_cue_html(2, "Cortado", "y")[:-40],
        [None, "x?a.m3u8&b", "b.m3u8"],
    ),
    page(
        12,
        "10",
        make_payload_html(10, title="@@", recording={"duration_seconds": 59.9}).replace(
            "@@", "&amp;quot;&#x1F680;&ccedil;&apos;&#233;"
        ),
    ),
    page(13, "11", make_payload_html(11)),
    page(
        14,
        "",
        make_payload_html(99, viewer={"email": "nobody"})
        + make_cue_html(1, "Speaker B", "x"),
    ),
]

_UTTERANCES = [
    make_utterance("B", "A QUALIDADE subiu", 61_999, 60_000, channel="2"),
    None,
    make_utterance(
        "A", "x" * 150 + "?", 7_503_000, 7_504_000, channel="", confidence=0.25
    ),
    make_utterance("B", EMOJI * 149 + "?", -5, None, channel="1"),
    make_utterance("", None, None, 5),
    make_utterance(None, f"por{NBSP}que"),
    make_utterance("C", SPECIAL_CHARS_TEXT),
    make_utterance("C", SPECIAL_CHARS_TEXT),
    make_utterance("D", "o que", 0, 90_000),
]

_DOCUMENTS = deliveries(
    document(
        1, transcript_text="reuniões novas", extracted_at="2024-03-04T10:00:00.5-03:00"
    ),
    document(
        "001",
        duration=MISSING,
        title="Segunda",
        status=None,
        participants=[],
        extracted_at="ontem",
    ),
    document(
        2,
        duration=MISSING,
        summary=None,
        questions=None,
        extracted_at="2024-03-04T10:00:00",
    ),
    document(
        3, duration=None, transcript_text=None, date=MISSING, date_formatted="2025-3-5"
    ),
    document(
        50,
        url="",
        title=7,
        duration=45,
        host_name=1.5,
        status=3,
        share_url=[],
        participants="todos",
    ),
    document(
        51,
        participants=[
            {"speaker_id": "A"},
            {"speaker_id": "A", "name": "Bo", "is_host": "true"},
            None,
            {"speaker_id": 1, "name": 2},
            {"speaker_id": "A", "name": "Cy"},
        ],
        summary={
            "purpose": 5,
            "topics": [
                None,
                {"title": "T", "points": [1, None, True, "p"]},
                {"title": "T"},
                {"points": []},
            ],
            "key_takeaways": [None, "", 3, {}],
            "next_steps": "x",
        },
        questions=[
            {"speaker_id": None, "question": "a?"},
            {"speaker_id": "Z"},
            {"question": "a?"},
        ],
    ),
    document(
        50,
        title="Depois",
        summary={"topics": [{"title": "T", "points": None}]},
        transcript_text=12,
    ),
    document(2**63 - 1, title=SPECIAL_CHARS_TEXT),
    *(
        document(invalid_id)
        for invalid_id in (2**63, -1, 1.0, "1 ", "1\n", "", None, True, MISSING, [1])
    ),
    *(document(60, url=invalid_url) for invalid_url in (None, MISSING, False)),
    document(60, title={}),
    *(
        document(60, date_formatted=invalid_date)
        for invalid_date in (
            "2024-02-30",
            "2024-03-04 ",
            "24-03-04",
            "2024-03-04T10:00",
            20240304,
            None,
        )
    ),
    *(
        "",
        " ",
        "null",
        "[]",
        "7",
        f"[{document(61)}]",
        document(61)[:-9],
        document(61) + "x",
        document(61) * 2,
        "{'id': 1}",
        "{}",
    ),
)

_PARTICIPANTS = [{"speaker_id": "A", "name": "Ana", "is_host": None}, None]
_SUMMARY = {
    "purpose": "Rever o fim",
    "key_takeaways": [None, "x"],
    "topics": [None, {"title": "T", "points": None}],
}

_CALLS = [
    make_call(
        1,
        "do mês: contratos, reunião e REUNIÕES",
        host_name="Ana",
        company_domain="a",
        duration_minutes=10,
        summary_data=_SUMMARY,
        participant_count=2,
        participants_data=_PARTICIPANTS,
        extracted_at=EARLIER,
    ),
    make_call(
        2,
        "fim deste mês contrato pilotos orçamentos margem",
        host_name="Bo",
        company_domain="a",
        duration_minutes=31,
        uuid=None,
        created_at=None,
        participants_data=_PARTICIPANTS,
    ),
    make_call(
        3,
        "CRM " + "x " * 100 + "integrações",
        host_name="Bo",
        company_domain="",
        participants_data=[],
        uuid="same",
    ),
    make_call(
        4,
        SPECIAL_CHARS_TEXT,
        title=SPECIAL_CHARS_TEXT,
        host_name="",
        status="test",
        uuid="same",
        summary_data={},
        call_date=date(2024, 7, 1),
    ),
    make_call(
        5,
        "integração crm crm",
        title="Integração",
        host_name="CRM",
        status=None,
        call_date=date(2025, 6, 1),
    ),
    make_call(
        6,
        "",
        title="",
        raw_data="{cut",
        company_domain="a",
        duration_minutes=9,
        call_date=date(2024, 4, 30),
    ),
    make_call(
        7,
        raw_data=json.dumps(
            {"crm": {"stage": 3}, "tags": [False], "transcript_text": 2024}
        ),
        status="Extracted",
    ),
    make_call(
        8,
        raw_data=json.dumps({"crm": {"stage": 1.0}, "tags": "x"}),
        title="reunia\N{COMBINING TILDE}o pães uns",
        company_domain="a",
        duration_minutes=30,
        call_date=date(2024, 6, 30),
        participants_data=[{"name": "Ana"}],
    ),
    make_call(
        -9,
        "reunião",
        company_domain="brumavel.example",
        host_name=EMOJI,
        call_date=date(2031, 1, 5),
    ),
]

_FILES = {
    "t - d - 1_final.json": 5,
    "u - d - 1_final.json": 5,
    "d - 1/t - d - 1.html": 1000,
    "e - 1/t - e - 1_page_transcript.txt": 280,
    "d - 1/sub/t - d - 1_1.75x.mp3": 0,
    "d - 2/t - d - 3.html": 0,
    "d - 2/t - d - 2_transcript.txt": 0,
    "t - - 2_final.json": 1,
    "d - 3/t - d - 3_1.75x.mp3": 3 * 1024**5,
    "t - 3_final.json": 1,
    "4/t - 4.html": 1,
    "4_final.json": 1,
    "d - 5/t - 5_final.json": 1,
    "d - /t - .html": 1,
    "t - d - 1_unified.json": 1,
    "a - b - d - 6_page_transcript.txt": 1,
    "t - d - 1.html": 1,
    "index.html": 1,
}

TABLES = {
    "call_manifest": [
        {
            "entry_no": n,
            "call_id": call_id,
            "url": None if n == 3 else "u",
            "title": _TITLES[n % len(_TITLES)],
            "date_text": DATES[n % len(DATES)],
            "date_formatted": {10: "", 11: "em breve"}.get(n),
            "duration": DURATIONS[n % len(DURATIONS)],
        }
        for n, call_id in enumerate(_MANIFEST_CALL_IDS)
    ],
    "progress_log": [
        *[{"call_id": "12", "outcome": "processed"}] * 2,
        {"call_id": "12", "outcome": "failed", "error": "z"},
        *[
            {
                "call_id": "1",
                "outcome": "failed",
                "error": "a",
                "title": "z",
                "attempted_at": NOW,
            }
        ]
        * 2,
        {"call_id": "1", "outcome": "failed", "error": "b", "attempted_at": NOW},
        {
            "call_id": "1",
            "outcome": "failed",
            "error": SPECIAL_CHARS_TEXT,
            "attempted_at": EARLIER,
        },
        {"call_id": "2", "outcome": "Processed"},
        {"call_id": "gone", "outcome": "failed"},
    ],
    "artifact_files": [
        {"file_path": path, "size_bytes": size, "modified_at": NOW}
        for path, size in _FILES.items()
    ],
    "call_pages": _PAGES,
    "transcriptions": [
        make_transcription(1, "1", [make_utterance("Z")]),
        make_transcription(2, "1", _UTTERANCES),
        make_transcription(3, "2", None),
        make_transcription(4, "3", []),
        make_transcription(
            5,
            "",
            [make_utterance("A", start=5, end=0), make_utterance("B", start=0, end=5)],
        ),
        *(
            make_transcription(
                10 + n, str(n), [make_utterance("A"), make_utterance("B")]
            )
            for n in (4, 5, 6, 7, 8, 9, 10, 13)
        ),
    ],
    "call_documents": _DOCUMENTS,
    "stored_calls": _CALLS,
    "call_participants": [
        *make_participants(1, "Ana", "Bo", "Ana"),
        *make_participants(2, "Bo", "Ana", ""),
        *make_participants(4, "Teste"),
        *make_participants(-9, "Ana", EMOJI, "\N{FULLWIDTH TILDE}"),
        *make_participants(404, "Órfã"),
        {"call_id": 6, "speaker_id": "A", "name": "Só"},
    ],
    "call_topics": [
        *[{"call_id": 1, "title": "Preço", "points": ["a", None], "topic_order": 0}]
        * 2,
        {"call_id": 2, "title": "Preço", "points": [], "topic_order": 0},
        {"call_id": 3, "title": ""},
        {"call_id": 404, "title": "Órfão"},
    ],
    "call_takeaways": [
        {"call_id": n, "takeaway": text}
        for n, text in [
            (1, "x"),
            (1, "x"),
            (2, "X"),
            (4, SPECIAL_CHARS_TEXT),
            (50, "y"),
        ]
    ],
    "call_next_steps": [
        {"call_id": n, "step": "passo", "step_order": 0} for n in (3, 4, 4, 404)
    ],
    "call_questions": [
        {"call_id": 1, "speaker_id": label, "question": "?"}
        for label in ("S0", "S0", "S2", "Z", None)
    ],
}
