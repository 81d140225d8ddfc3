"""Builders for small test inputs. All calls, people, pages and utterances in the tests are synthetic."""

import html
import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meetmill.schemas import TABLES
from meetmill.tables import CallTables

EARLIER = datetime(2024, 1, 2, 3, 4, 5, 678901, UTC)
NOW = datetime(2025, 7, 1, tzinfo=UTC)
MISSING = object()


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def make_call_tables(spark: SparkSession, **rows_by_table: list[dict]) -> CallTables:
    return CallTables.from_names(
        lambda name: make_df(spark, name, rows_by_table.get(name, []))
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: list,
    data_type: pa.DataType = pa.string(),
) -> list:
    """Evaluate the expression against a ``value`` column containing the given values."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(expression).collect()]


def make_call(call_id: int, transcript: str | None = None, **columns) -> dict:
    return {
        "id": call_id,
        "uuid": f"uuid-{call_id}",
        "url": f"https://calls.example/{call_id}",
        "title": "Chamada",
        "call_date": date(2024, 3, 4),
        "date_formatted": "2024-03-04",
        "raw_data": json.dumps({"transcript_text": transcript}),
        "transcript_data": (
            None if transcript is None else {"transcript_text": transcript}
        ),
        "status": "extracted",
        "created_at": EARLIER,
        "updated_at": EARLIER,
        **columns,
    }


def make_participants(call_id: int, *names: str) -> list[dict]:
    return [
        {"call_id": call_id, "speaker_id": f"S{n}", "name": name, "is_host": n == 0}
        for n, name in enumerate(names)
    ]


def _drop_missing_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not MISSING}


def document(call_id: object, **fields) -> str:
    """Build a valid JSON call document with one entry in each list. Fields set to ``MISSING`` are omitted."""
    defaults = {
        "id": call_id,
        "url": "https://calls.example/piloto",
        "title": "Revisão do piloto",
        "date": "Mar 04, 2024",
        "date_formatted": "2024-03-04",
        "duration": "15min",
        "host_name": "Ana Lima",
        "participants": [{"speaker_id": "A", "name": "Ana Lima", "is_host": True}],
        "summary": {
            "topics": [{"title": "Prazos", "points": ["Entrega", "Riscos"]}],
            "key_takeaways": ["Piloto aprovado"],
            "next_steps": ["Enviar contrato"],
        },
        "questions": [{"speaker_id": "A", "question": "Quando começamos?"}],
    }
    return json.dumps(
        _drop_missing_fields({**defaults, **fields}), ensure_ascii=False, indent=2
    )


def deliveries(*bodies: str) -> list[dict]:
    return [
        {
            "load_seq": n,
            "file_name": f"call {n}_final.json",
            "body": body,
            "modified_at": EARLIER,
        }
        for n, body in enumerate(bodies, start=1)
    ]


def make_cue_html(cue_id: object, speaker: str | None, text: str) -> str:
    cite = "" if speaker is None else f"<cite>{speaker}</cite>"
    tag = "page-call-detail-transcript-quote"
    return f'<{tag} class="q" data-cue-id="{cue_id}">\n{cite}<p class="said">{text}</p></{tag}>'


def make_payload_html(call_id: object, viewer: object = MISSING, **fields) -> str:
    defaults = {
        "id": call_id,
        "title": "Revisão do piloto",
        "permalink": f"https://calls.example/{call_id}",
        "started_at": "2024-03-04T23:30:00-03:00",
        "recording": {"duration_seconds": 5400},
    }
    if viewer is MISSING:
        viewer = {"first_name": "Ana", "last_name": "Lima", "email": "ana@acme.example"}
    payload = {
        "props": {
            "call": _drop_missing_fields({**defaults, **fields}),
            "currentUser": viewer,
        }
    }
    return f'<div data-page="{html.escape(json.dumps(payload, ensure_ascii=False))}">'


def page(
    page_id: int,
    call_id: str,
    page_html: str | None,
    request_urls: list | None = ("https://media.example/a.m3u8",),
) -> dict:
    return {
        "page_id": page_id,
        "call_id": call_id,
        "saved_at": EARLIER,
        "html": page_html,
        "request_urls": request_urls,
    }


def make_utterance(
    speaker: str | None,
    text: str | None = "Bom dia",
    start: int | None = 0,
    end: int | None = 1000,
    **fields,
) -> dict:
    return {
        "speaker": speaker,
        "text": text,
        "start_ms": start,
        "end_ms": end,
        **fields,
    }


def make_transcription(
    transcription_id: int, call_id: str, utterances: list | None
) -> dict:
    return {
        "transcription_id": transcription_id,
        "call_id": call_id,
        "received_at": EARLIER,
        "utterances": utterances,
    }
