"""Download and transcribe audio for pending calls on the executors.

Spark identifies the pending calls and distributes them across tasks. Decoding is delegated to ``ffmpeg`` and speech
recognition to a caller-supplied service.
"""

import json
import subprocess
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meetmill.operators.artifacts import finished_ids, saved_artifacts
from meetmill.operators.manifest import media_urls, build_file_paths
from meetmill.session import materialize

# Speed up the audio before transcription, because services charge by the minute.
AUDIO_SPEED = 1.75
AUDIO_BITRATE = "192k"
LANGUAGE = "pt"

OUTCOME_COLUMNS = ("call_id", "media_url", "audio_path", "state", "error")


def ffmpeg_command(media_url: str, target: Path, headers: str = "") -> list[str]:
    """Build the ffmpeg command that extracts a playlist's audio as a sped-up MP3."""
    # The URL comes from an untrusted page, so restrict protocols to prevent local file access.
    protocol_args = ["-protocol_whitelist", "http,https,tcp,tls,crypto"]
    input_args = [
        *protocol_args,
        *(["-headers", headers] if headers else []),
        "-i",
        media_url,
    ]
    audio_args = [
        "-vn",
        "-af",
        f"atempo={AUDIO_SPEED}",
        "-b:a",
        AUDIO_BITRATE,
        "-f",
        "mp3",
    ]
    return [
        "ffmpeg",
        "-nostdin",
        "-loglevel",
        "error",
        *input_args,
        *audio_args,
        str(target),
    ]


def fetch_with_ffmpeg(media_url: str, target: Path, headers: str = "") -> None:
    result = subprocess.run(
        ffmpeg_command(media_url, target, headers), capture_output=True, text=True
    )
    if result.returncode:
        raise RuntimeError(f"ffmpeg failed: {result.stderr.strip()}")


@dataclass(frozen=True)
class SpeechService:
    """Transcription settings and callbacks used by the executors.

    ``download_dir`` must be mounted on every executor. ``transcribe(audio, language)`` returns a result with
    speaker-labelled ``utterances``, in the format expected by :func:`meetmill.sources.inputs.read_transcription_files`.
    """

    download_dir: str
    transcribe: Callable[[Path, str], dict]
    fetch: Callable[[str, Path], None] = fetch_with_ffmpeg
    parallel_calls: int = 8


def pending_transcriptions(
    manifest: DataFrame, pages: DataFrame, files: DataFrame, today: date
) -> DataFrame:
    """Return the manifest calls that have neither a transcript nor a final document.

    The ``state`` column is ``needs_audio``, ``needs_transcript`` or ``no_media``.
    """
    artifacts = (
        saved_artifacts(files, ("audio", "transcript"))
        .groupBy("call_id")
        .agg(
            expr("max(file_path) FILTER (WHERE kind = 'audio') AS saved_audio"),
            expr("bool_or(kind = 'transcript') AS finished"),
        )
    )
    calls = (
        build_file_paths(manifest, today)
        .join(media_urls(manifest, pages), "call_id")
        .join(artifacts, "call_id", "left")
    )
    pending = calls.where("finished IS NOT TRUE").join(
        finished_ids(files), "call_id", "left_anti"
    )
    return pending.selectExpr(
        "call_id",
        "media_url",
        "coalesce(saved_audio, audio_path) AS audio_path",
        "nvl2(saved_audio, 'needs_transcript', nvl2(media_url, 'needs_audio', 'no_media')) AS state",
        "string(NULL) AS error",
        "transcript_path",
        "transcript_details_path",
    )


def transcribe_calls(pending: DataFrame, service: SpeechService) -> DataFrame:
    """Transcribe pending calls and return their states: ``transcribed``, ``failed`` (with an error) or ``no_media``."""

    def transcribe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outcomes = [
                _try_transcribe(service, call) for call in batch.to_dict("records")
            ]
            yield pd.DataFrame(outcomes, columns=OUTCOME_COLUMNS)

    schema = pending.select(*OUTCOME_COLUMNS).schema
    return materialize(
        pending.repartition(service.parallel_calls, "call_id").mapInPandas(
            transcribe_batches, schema
        ),
        "transcribed",
    )


def _try_transcribe(service: SpeechService, call: dict) -> dict:
    if call["state"] == "no_media":
        return call
    root = Path(service.download_dir).resolve()

    def ensure_file(relative_path: str, write_fn: Callable[[Path], object]) -> Path:
        """Create the file if it is missing, so task retries do not repeat downloads or paid requests."""
        path = (root / relative_path).resolve()
        if not path.is_relative_to(root):
            raise ValueError(f"{relative_path!r} lies outside the download folder")
        if not path.exists():
            path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = path.with_name(f"{uuid.uuid4().hex}.draft")
            write_fn(temp_path)
            temp_path.rename(path)
        return path

    def transcribe_to_file(target: Path) -> None:
        audio_path = ensure_file(
            call["audio_path"],
            lambda temp_path: service.fetch(call["media_url"], temp_path),
        )
        result = {
            **service.transcribe(audio_path, LANGUAGE),
            "call_id": call["call_id"],
        }
        target.write_text(json.dumps(result, ensure_ascii=False), "utf-8")

    try:
        result = json.loads(
            ensure_file(
                call["transcript_details_path"], transcribe_to_file
            ).read_bytes()
        )
        text = " ".join(utterance["text"] for utterance in result["utterances"] or [])
        ensure_file(
            call["transcript_path"],
            lambda temp_path: temp_path.write_text(text, "utf-8"),
        )
    except Exception as error:
        # A failed call must not abort the batch; it stays pending for the next run.
        return {**call, "state": "failed", "error": f"{type(error).__name__}: {error}"}
    return {**call, "state": "transcribed"}
