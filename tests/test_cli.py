"""Test the CLI end to end, starting from synthetic files in a download directory."""

import json
import shutil

from meetmill.cli import main
from tests.samples import (
    deliveries,
    document,
    make_df,
    make_payload_html,
    make_cue_html,
)


def test_end_to_end_from_downloads_to_search_and_reports(spark, tmp_path, capsys):
    call_dir = tmp_path / "downloads" / "d - 7"
    call_dir.mkdir(parents=True)
    (call_dir / "t - d - 7.html").write_text(
        make_payload_html(7) + make_cue_html(1, "Ana Lima", "oi"), "utf-8"
    )
    transcription = {
        "utterances": [
            {
                "speaker": "A",
                "start": 0,
                "end": 9,
                "text": "Vamos negociar os contratos",
            }
        ]
    }
    (call_dir / "t - d - 7_transcript_details.json").write_text(
        json.dumps(transcription, indent=1)
    )
    (call_dir.parent / "t - d - 8_final.json").write_text(
        document(8, date_formatted="2025-06-01"), "utf-8"
    )
    (tmp_path / "calls.json").write_text(
        json.dumps([{"id": n, "url": "u", "title": "t"} for n in (7, 404)])
    )
    make_df(
        spark, "call_documents", deliveries(document(9, title="Contrato novo"))
    ).write.parquet(str(tmp_path / "inbox"))

    def run_cli(*args):
        main([str(arg) for arg in (tmp_path / "work", "--now", "2025-07-01", *args)])
        return capsys.readouterr().out.replace(" ", "")

    assert "|processed|NULL|true|1|" in run_cli(
        "process", tmp_path / "calls.json", call_dir.parent
    )
    run_cli("documents", tmp_path / "documents")
    assert [path.name for path in (tmp_path / "documents").iterdir()] == [
        "Revisão do piloto - 2024-03-04 - 7_final.json"
    ]
    assert "|2|2|1|1|1|1|" in run_cli("progress", tmp_path / "calls.json")
    assert "|0|0|0.0B|1|" in run_cli("audit", call_dir.parent)
    assert "|true|8|Revisãodopiloto|" in run_cli("preview", call_dir.parent)
    run_cli("import", call_dir.parent)
    run_cli("index")
    run_cli("follow", tmp_path / "inbox")
    assert "|1|9|Contratonovo|" in run_cli("search", "contratos")
    assert "|1|7|" in run_cli("search", "negociação", "--stem", "--without", "novo")
    assert "|3|" in run_cli(
        "sql", "SELECT call_count FROM participant_activity WHERE name = ?", "Ana Lima"
    )
    assert "1AnaLima390" in run_cli("report", tmp_path / "report")
    run_cli("export", tmp_path / "export", "--format", "csv")
    assert (
        spark.read.csv(
            str(tmp_path / "export"), header=True, multiLine=True, escape='"'
        ).count()
        == 3
    )
    assert run_cli("check").count("|0|") == 14
    assert "|9|1|1|1|1|1|" in run_cli("delete", 9)
    assert "|stored_calls|2|1|1|" in run_cli("expire")
    assert "|stored_calls|1|1|" in run_cli("compact")
    superseded = run_cli("superseded").split()
    assert superseded and all(path.startswith(str(tmp_path)) for path in superseded)
    for path in superseded:
        shutil.rmtree(path)
    assert "|total|6|" in run_cli("sizes")
    assert "|1|8|" in run_cli("search", "piloto")

    (call_dir.parent / "_t - d - 10_final.json").write_text(
        document(10, crm={"stage": "ganho"}), "utf-8"
    )
    assert "|current|NULL|2|" in run_cli("watch", call_dir.parent)
    assert "|10|Revisão" in run_cli("calls", 10, 11) and "|10|" not in run_cli(
        "calls", "--since", "2025-01-01"
    )
    assert "|ganho|1|15|" in run_cli("fields", "stage=$.crm.stage")
    assert "|calls|table|2|" in run_cli(
        "publish", "from_the_command_line", "--buckets", 2
    )
