"""Test transcription of pending calls, using fake media URLs, fake audio and a stub speech service."""

from datetime import date
from pathlib import Path

from meetmill.plans import audio
from meetmill.sources.inputs import read_transcription_files
from meetmill.sources.whole_files import list_files
from tests.samples import make_df, page
from tests.support import assert_rows_equal


def test_skips_completed_work_and_continues_after_failures(spark, tmp_path):
    def fake_fetch(media_url, target):
        if "gone" in media_url:
            raise OSError("404")
        target.write_text("fetched")

    def fake_transcribe(audio_path, language):
        return {
            "utterances": [
                {
                    "speaker": "A",
                    "start": 0,
                    "end": 1,
                    "text": f"{audio_path.read_text()} {language}",
                }
            ]
        }

    for name in ("d - 2/t - 2_1.75x.mp3", "d - 3/t - 3_transcript.txt"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("saved")
    ids = ["1", "2", "3", "4", "5", "x/../../6"]
    manifest = make_df(
        spark,
        "call_manifest",
        [
            {"entry_no": n, "call_id": i, "url": "u", "title": "_t"}
            for n, i in enumerate(ids)
        ],
    )
    pages = make_df(
        spark,
        "call_pages",
        [page(1, "1", ""), page(2, "4", "", ["gone.m3u8"]), page(3, ids[-1], "")],
    )

    def get_pending():
        return audio.pending_transcriptions(
            manifest,
            pages,
            list_files(spark, str(tmp_path), recursive=True),
            date(2025, 7, 1),
        )

    states = audio.transcribe_calls(
        get_pending(), audio.SpeechService(str(tmp_path), fake_transcribe, fake_fetch)
    )
    expected = {
        "1": "transcribed",
        "2": "transcribed",
        "4": "failed",
        "5": "no_media",
        ids[-1]: "failed",
    }
    assert_rows_equal(states.select("call_id", "state"), expected.items())
    results = read_transcription_files(spark, str(tmp_path)).selectExpr(
        "call_id", "utterances[0].text"
    )
    assert_rows_equal(results, [("1", "fetched pt"), ("2", "saved pt")])
    assert_rows_equal(
        get_pending().select("call_id", "state"),
        [("4", "needs_audio"), ("5", "no_media"), (ids[-1], "needs_audio")],
    )


def test_ffmpeg_command_speeds_up_audio_and_disallows_file_protocol():
    command = audio.ffmpeg_command("https://media.example/a.m3u8", Path("a.mp3"))
    assert (
        "atempo=1.75" in command
        and "file" not in command[command.index("-protocol_whitelist") + 1]
    )
