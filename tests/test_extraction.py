"""Test page and transcription parsing and document assembly. The HTML is synthetic and often intentionally malformed."""

import json
import random
import re
from pathlib import Path

from meetmill.operators import assembly, cues, documents, transcripts
from meetmill.plans.extracting import save_page_metadata
from meetmill.queries.extraction import export_document_files
from meetmill.sources.parquet import read_tables
from tests.samples import (
    NOW,
    deliveries,
    make_df,
    page,
    make_payload_html,
    make_cue_html,
    make_utterance,
    make_transcription,
)
from tests.support import assert_rows_equal, collect_rows


def read_json_lines(folder: Path) -> list[str]:
    return [
        line
        for path in folder.glob("*.json")
        for line in path.read_text("utf-8").splitlines()
    ]


def test_cues_match_non_greedy_reference_regex(spark):
    fragments = [
        make_cue_html(1, "Ana", "a"),
        make_cue_html(2, None, "b"),
        make_cue_html(3, "<b>", "c")[:75],
        "<cite>",
        "</cite>",
        "<pre>",
        "</p>",
        "<",
        ">",
        "x\n",
    ]
    rng = random.Random(1)
    html_samples = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
    ]
    reference_regex = re.compile(
        f"{cues.QUOTE_TAG}.*?{cues.SPEAKER_TAG}.*?{cues.PARAGRAPH_TAG}(.*?)</p>",
        re.DOTALL,
    )
    expected = [
        (
            page_id,
            "1",
            position,
            cue_id,
            speaker.strip(),
            re.sub("<[^>]+>", "", text).strip(),
        )
        for page_id, markup in enumerate(html_samples)
        for position, (cue_id, speaker, text) in enumerate(
            reference_regex.findall(markup)
        )
    ]
    assert_rows_equal(
        cues.page_cues(
            make_df(
                spark,
                "call_pages",
                [page(n, "1", markup) for n, markup in enumerate(html_samples)],
            )
        ),
        expected,
    )


def test_large_pages_and_unclosed_tags_are_parsed_in_one_pass(spark):
    unclosed_html = make_cue_html(1, "Ana", "x").replace("</p>", "") * 5000
    long_call_html = "<i></i>" * 100_000 + "".join(
        make_cue_html(n, f"Falante {n % 2}", "x") for n in range(30_000)
    )
    transcripts_df = cues.cue_transcripts(
        make_df(
            spark,
            "call_pages",
            [page(1, "1", unclosed_html), page(2, "2", long_call_html)],
        )
    )
    assert_rows_equal(transcripts_df.drop("body"), [(2, "2", 30_000, 30_000)])


def test_html_entities_in_cues_are_dropped_or_optionally_decoded(spark):
    pages_df = make_df(
        spark,
        "call_pages",
        [page(1, "1", make_cue_html(7, "Ana", "<b>R&amp;D</b> ok"))],
    )
    assert [
        cues.page_cues(pages_df, keep_entities).first()["text"]
        for keep_entities in (False, True)
    ] == ["RD ok", "R&D ok"]
    assert cues.cue_previews(pages_df).first()["text"] == "R&amp;D ok"


def test_question_detection_supports_whole_word_matching(spark):
    texts = ["A qualidade subiu", "Qual o prazo", "Tudo bem?", "Bom dia", "Acomodação"]
    transcriptions_df = make_df(
        spark,
        "transcriptions",
        [make_transcription(1, "1", [make_utterance("A", text) for text in texts])],
    )
    assert transcripts.detect_questions(transcriptions_df).count() == 4
    assert_rows_equal(
        transcripts.detect_questions(transcriptions_df, whole_words=True),
        [(1, 0, "A", texts[1]), (1, 1, "A", texts[2])],
    )


def test_utterance_times_can_be_rescaled_to_original_speed(spark):
    transcriptions_df = make_df(
        spark,
        "transcriptions",
        [make_transcription(1, "1", [make_utterance("A", start=1000, end=5000), None])],
    )
    stats_df = transcripts.speaker_stats(
        transcripts.rescale_times(transcriptions_df, 1.75)
    )
    assert_rows_equal(stats_df.select("speaker", "total_time"), [("A", 7000), ("", 0)])


def make_single_call_inputs(spark):
    markup = (
        make_payload_html(7, bookmarks=[{"at": 3}])
        + make_cue_html(1, "Ana Lima", "a")
        + make_cue_html(2, "Bo", "b")
        + make_cue_html(3, "Ana Lima", "c")
    )
    utterances = [
        make_utterance("B", "Olá"),
        make_utterance("A", "Como vai"),
        make_utterance("B", "Bem"),
        make_utterance("C", "Oi"),
    ]
    pages_df = make_df(
        spark,
        "call_pages",
        [
            page(1, "7", markup),
            page(2, "8", "<p>Entrar</p>"),
            page(3, "9", make_payload_html(9)),
        ],
    )
    return pages_df, make_df(
        spark,
        "transcriptions",
        [make_transcription(1, "7", utterances), make_transcription(2, "10", [])],
    )


def test_speaker_labels_map_to_names_in_order_of_first_appearance(spark):
    expected = [
        ("7", "B", 1, "Ana Lima", True),
        ("7", "A", 2, "Bo", False),
        ("7", "C", 3, "Speaker C", False),
    ]
    assert_rows_equal(assembly.speaker_names(*make_single_call_inputs(spark)), expected)


def test_transcripts_can_use_speaker_names(spark):
    documents_df = assembly.finished_documents(
        assembly.assemble_documents(
            *make_single_call_inputs(spark), NOW, use_names=True
        )
    )
    assert (
        documents_df.first()["transcript_text"]
        == "Ana Lima: Olá\n\nBo: Como vai\n\nAna Lima: Bem\n\nSpeaker C: Oi"
    )


def test_metadata_is_written_as_nested_json_with_schemaless_fields(spark, tmp_path):
    assert (
        save_page_metadata(
            make_single_call_inputs(spark)[0], str(tmp_path), NOW
        ).count()
        == 2
    )
    metadata = min(
        map(json.loads, read_json_lines(tmp_path / "metadata")),
        key=lambda row: row["page_id"],
    )
    assert metadata["host"] == {
        "id": None,
        "name": "Ana Lima",
        "email": "ana@acme.example",
        "avatar_url": None,
    }
    assert (metadata["bookmarks"], metadata["recording"]["details"]) == (
        [{"at": 3}],
        {"duration_seconds": 5400},
    )
    assert [entry["text"] for entry in metadata["preview"]] == ["a", "b", "c"]
    assert [
        json.loads(line)["problem"]
        for line in read_json_lines(tmp_path / "unusable_pages")
    ] == ["no_payload"]


def test_exported_files_match_assembled_documents(spark, awkward_dir, tmp_path):
    validation_df = export_document_files(spark, awkward_dir, str(tmp_path / "files"))
    assembled_df = assembly.assemble_documents(
        *read_tables(spark, awkward_dir, "call_pages", "transcriptions"), NOW
    )
    exported = {
        path.name.split(" - ")[-1]: json.loads(path.read_bytes())
        for path in (tmp_path / "files").iterdir()
    }
    assert exported == {
        f"{call_id}_final.json": document
        for call_id, _, document in collect_rows(assembled_df)
        if document
    }
    assert_rows_equal(
        validation_df.dropna(subset="reason").select("reason"),
        [("bad_date",), ("bad_id",), ("no_title",)],
    )


def test_conform_documents_fills_defaults(spark):
    bodies = [
        '{"id": 7, "participants": [{"name": "Bo"}], "summary": {"topics": [{"title": "T"}]}}',
        '{"status": null}',
        "[]",
    ]
    conformed_df = documents.conform_documents(
        documents.parse_documents(make_df(spark, "call_documents", deliveries(*bodies)))
    )
    empty_summary = {
        "purpose": None,
        "key_takeaways": [],
        "topics": [],
        "next_steps": [],
    }
    participants = [{"speaker_id": None, "name": "Bo", "is_host": False}]
    summary = empty_summary | {"topics": [{"title": "T", "points": []}]}
    expected = [
        ("7", participants, summary, [], "extracted"),
        (None, [], empty_summary, [], None),
    ]
    assert_rows_equal(
        conformed_df.select("id", "participants", "summary", "questions", "status"),
        expected,
    )
