"""Derive utterances, speakers, timelines, transcripts and questions from speech-to-text results.

Each result stores its utterances in a single array, so these transformations run per row and need no shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    format_string,
    greatest,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from meetmill.functions.durations import clock_label
from meetmill.functions.lists import bind, group_by_key, coalesce_array
from meetmill.functions.text import coalesce_string, truncate_text

# An utterance containing any of these markers is treated as a question.
QUESTION_MARKERS = ("?", "como", "qual", "quando", "onde", "por que", "o que")
QUESTION_LENGTH = 150

MILLISECONDS_PER_MINUTE = 60_000


def _speaker_label(utterance: Column) -> Column:
    return coalesce_string(utterance["speaker"])


def stand_in_name(label: Column) -> Column:
    return concat(lit("Speaker "), label)


def rescale_times(transcriptions: DataFrame, speed: float) -> DataFrame:
    """Convert offsets in audio sped up by a factor of ``speed`` to offsets in the original call."""

    def rescale_utterance(utterance: Column) -> Column:
        start, end = (
            F.round(utterance[name] * speed).cast("long")
            for name in ("start_ms", "end_ms")
        )
        return utterance.withField("start_ms", start).withField("end_ms", end)

    return transcriptions.withColumn(
        "utterances", transform("utterances", rescale_utterance)
    )


def flatten_utterances(transcriptions: DataFrame) -> DataFrame:
    """Explode utterances into rows, numbered from 0 in array order. ``audio_channels`` defaults to 1 (mono)."""
    return transcriptions.select(
        "*", posexplode("utterances").alias("seq", "utterance")
    ).selectExpr(
        "transcription_id",
        "seq",
        "call_id",
        "coalesce(audio_channels, 1) AS audio_channels",
        "utterance.*",
    )


def speaker_labels(utterances: Column | str) -> Column:
    """Return the distinct speaker labels in order of first appearance. Null labels become empty strings."""
    return array_distinct(transform(coalesce_array(utterances), _speaker_label))


def speaker_list(utterances: Column | str, with_segments: bool = False) -> Column:
    """Return each speaker's channel, utterance count and talk time in milliseconds, in order of first appearance."""

    def aggregate_speaker(group: Column) -> Column:
        speaker_utterances = group["items"]
        talk_time_ms = aggregate(
            speaker_utterances,
            lit(0).cast("long"),
            lambda acc, u: acc + zeroifnull(u["end_ms"] - u["start_ms"]),
        )
        fields = [
            group["key"].alias("speaker"),
            speaker_utterances[0]["channel"].alias("channel"),
            size(speaker_utterances).cast("long").alias("utterances_count"),
            talk_time_ms.alias("total_time"),
        ]
        if with_segments:
            fields.append(transform(speaker_utterances, _segment).alias("segments"))
        return struct(*fields)

    return transform(
        group_by_key(coalesce_array(utterances), _speaker_label), aggregate_speaker
    )


def _segment(utterance: Column) -> Column:
    aliases = {
        "start_ms": "start",
        "end_ms": "end",
        "text": "text",
        "confidence": "confidence",
    }
    return struct(*(utterance[field].alias(name) for field, name in aliases.items()))


def speaker_stats(transcriptions: DataFrame) -> DataFrame:
    """Return one row per transcription and speaker, with the speaker's segments in array order."""
    speakers = posexplode(speaker_list("utterances", with_segments=True)).alias(
        "position", "s"
    )
    return transcriptions.select("transcription_id", "call_id", speakers).selectExpr(
        "transcription_id",
        "call_id",
        "s.speaker",
        "position + 1 AS speaker_rank",
        "s.channel",
        "s.utterances_count",
        "s.total_time",
        f"s.total_time / {MILLISECONDS_PER_MINUTE} AS minutes",
        "s.segments",
    )


def _channel_suffix(channel: Column) -> Column:
    return when(channel != "", concat(lit(" (Canal "), channel, lit(")"))).otherwise("")


def _timeline() -> Column:
    """Return the utterances as ``(start, seq, line)`` structs, sorted by start time and then array position."""

    def build_entry(utterance: Column, seq: Column) -> Column:
        start = greatest(utterance["start_ms"], lit(0))
        speaker = concat(
            stand_in_name(_speaker_label(utterance)),
            _channel_suffix(utterance["channel"]),
        )
        line = concat(
            lit("["),
            clock_label(start),
            lit("] "),
            speaker,
            lit(": "),
            coalesce_string(utterance["text"]),
        )
        return struct(start.alias("start"), seq.alias("seq"), line.alias("line"))

    return sort_array(transform(coalesce_array("utterances"), build_entry))


def utterance_timeline(transcriptions: DataFrame) -> DataFrame:
    """Return one timestamped line per utterance, numbered from 1 in chronological order."""
    lines = transcriptions.select(
        "transcription_id", posexplode(_timeline()).alias("position", "entry")
    )
    return lines.selectExpr(
        "transcription_id", "position + 1 AS line_no", "entry.seq", "entry.line"
    )


def with_speaker_reports(transcriptions: DataFrame) -> DataFrame:
    """Add a human-readable ``report`` with one line of ``totals`` per speaker, followed by the ``timeline``."""

    def format_speaker_line(speaker: Column) -> Column:
        return format_string(
            "%s%s: %.1f min, %d segmentos",
            stand_in_name(speaker["speaker"]),
            _channel_suffix(speaker["channel"]),
            speaker["total_time"] / MILLISECONDS_PER_MINUTE,
            speaker["utterances_count"],
        )

    report_parts = transcriptions.withColumns(
        {
            "totals": speaker_list("utterances"),
            "timeline": array_join(_timeline()["line"], "\n"),
        }
    )
    report = format_string(
        "Chamada %s\n\nFalantes\n%s\n\nLinha do tempo\n%s",
        "call_id",
        array_join(transform("totals", format_speaker_line), "\n"),
        "timeline",
    )
    return report_parts.withColumn("report", report)


def speaker_reports(transcriptions: DataFrame) -> DataFrame:
    """Return each transcription's report along with its speakers, segment counts and timeline."""
    return with_speaker_reports(transcriptions).select(
        "transcription_id",
        "call_id",
        col("totals.speaker").alias("speakers"),
        col("totals.utterances_count").alias("segment_counts"),
        "timeline",
        "report",
    )


def transcript_text(
    utterances: Column | str, name: Callable[[Column], Column] = stand_in_name
) -> Column:
    """Format utterances as ``Speaker A: text`` paragraphs in array order. ``name`` maps a label to a display name."""
    paragraphs = transform(
        coalesce_array(utterances),
        lambda u: concat(
            name(_speaker_label(u)), lit(": "), coalesce_string(u["text"])
        ),
    )
    return array_join(paragraphs, "\n\n")


def transcript_texts(transcriptions: DataFrame) -> DataFrame:
    """Return the full speaker-labelled transcript for each transcription."""
    return transcriptions.select(
        "transcription_id",
        "call_id",
        size(coalesce_array("utterances")).alias("utterance_count"),
        transcript_text("utterances").alias("transcript_text"),
    )


def question_list(
    utterances: Column | str,
    markers: Sequence[str] = QUESTION_MARKERS,
    whole_words: bool = False,
) -> Column:
    """Return the utterances that contain a question marker, as ``(speaker_id, question)`` structs.

    Unless ``whole_words`` is set, markers match as substrings, so ``qualidade`` is detected as a question.
    """

    def contains_marker(text: Column, marker: str) -> Column:
        if whole_words and marker[0].isalnum():
            return text.rlike(rf"(?U)\b\Q{marker}\E\b")
        return text.contains(marker)

    def is_question(utterance: Column) -> Column:
        return bind(
            lower(utterance["text"]),
            lambda text: reduce(
                or_, (contains_marker(text, marker) for marker in markers)
            ),
        )

    return transform(
        F.filter(coalesce_array(utterances), is_question),
        lambda u: struct(
            u["speaker"].alias("speaker_id"),
            truncate_text(u["text"], QUESTION_LENGTH).alias("question"),
        ),
    )


def detect_questions(
    transcriptions: DataFrame,
    markers: Sequence[str] = QUESTION_MARKERS,
    whole_words: bool = False,
) -> DataFrame:
    """Return one row per question, numbered from 0 within its transcription."""
    questions = posexplode(question_list("utterances", markers, whole_words)).alias(
        "question_order", "asked"
    )
    return transcriptions.select("transcription_id", questions).select(
        "transcription_id", "question_order", "asked.*"
    )
