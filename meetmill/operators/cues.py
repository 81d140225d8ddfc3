"""Extract the transcript embedded in a saved page: cues with real speaker names, previews and speaker turns.

Each page row contains all of its cues, so none of these operations require a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    concat,
    concat_ws,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    zip_with,
)

from meetmill.functions.lists import coalesce_array, group_consecutive
from meetmill.functions.text import decode_entities, drop_entities, drop_tags, strip
from meetmill.operators.common import evaluate_once

# Patterns for a quote's markup: the opening tag with the cue id, the speaker name, and the text paragraph.
QUOTE_TAG = '<page-call-detail-transcript-quote[^>]*data-cue-id="([^"]*)"[^>]*>'
SPEAKER_TAG = "<cite[^>]*>([^<]*)</cite>"
PARAGRAPH_TAG = "<p[^>]*>"

PREVIEW_QUOTES = 10


def _quote_pattern(*tags: str) -> str:
    """Build a regex that matches the next occurrence of each tag, then captures the paragraph text.

    Each match is anchored to the end of the previous one, and tags are matched atomically. This finds the same quotes
    as a plain lazy pattern, but fails after one pass on a truncated page, avoiding catastrophic backtracking.
    """
    # Equivalent to a lazy ".*?", but advances one tag at a time, which is twice as fast.
    lazy_wildcard = "(?>[^<]*)(?><[^<]*)*?"
    return (
        r"\G"
        + "".join(f"(?>{lazy_wildcard}{tag})" for tag in tags)
        + f"({lazy_wildcard})</p>"
    )


_CUE = _quote_pattern(QUOTE_TAG, SPEAKER_TAG, PARAGRAPH_TAG)
_PREVIEW = _quote_pattern(QUOTE_TAG, PARAGRAPH_TAG)


def _extract_all(pattern: str, group: int) -> Column:
    return coalesce_array(regexp_extract_all("html", lit(pattern), group))


def cue_list(keep_entities: bool = False) -> Column:
    """Extract the cues from ``html``. A quote without a speaker consumes the next quote's speaker and text.

    HTML entities are removed from the text to match existing datasets; ``keep_entities`` decodes them instead.
    """
    clean_entities = decode_entities if keep_entities else drop_entities

    def build_cue(groups: Column) -> Column:
        name = strip(groups["1"])
        text = strip(clean_entities(drop_tags(groups["2"])))
        return struct(
            groups["0"].alias("cue_id"), name.alias("speaker_name"), text.alias("text")
        )

    return transform(
        arrays_zip(*(_extract_all(_CUE, group) for group in (1, 2, 3))), build_cue
    )


def cue_speakers() -> Column:
    """Extract the distinct speaker names from ``html``, in order of first appearance."""
    return array_distinct(transform(_extract_all(_CUE, 2), strip))


def preview_list() -> Column:
    """Extract the first quotes from ``html``, with or without a speaker, leaving HTML entities unchanged."""
    ids, texts = (
        F.slice(_extract_all(_PREVIEW, group), 1, PREVIEW_QUOTES) for group in (1, 2)
    )
    return zip_with(
        ids,
        texts,
        lambda cue_id, text: struct(
            cue_id.alias("cue_id"), strip(drop_tags(text)).alias("text")
        ),
    )


def page_cues(pages: DataFrame, keep_entities: bool = False) -> DataFrame:
    """Return one row per cue, with its 0-based position in the page."""
    cues = pages.select(
        "page_id",
        "call_id",
        posexplode(cue_list(keep_entities)).alias("cue_order", "cue"),
    )
    return cues.select("page_id", "call_id", "cue_order", "cue.*")


def cue_previews(pages: DataFrame) -> DataFrame:
    """Return one row per quote in each page's preview."""
    quotes = pages.select(
        "page_id", posexplode(preview_list()).alias("preview_order", "quote")
    )
    return quotes.select("page_id", "preview_order", "quote.*")


def speaker_turns(pages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive cues by the same speaker."""
    turns = pages.select(
        "page_id",
        posexplode(group_consecutive(cue_list(), "speaker_name")).alias(
            "turn_order", "cues"
        ),
    )
    return turns.selectExpr(
        "page_id",
        "turn_order",
        "cues[0].speaker_name AS speaker_name",
        "cues[0].cue_id AS first_cue_id",
        "size(cues) AS cue_count",
        "array_join(cues.text, ' ') AS text",
    )


def cue_line(cue_id: Column, text: Column) -> Column:
    return concat(lit("["), cue_id, lit("] "), text)


def format_turns(turns: Column | str) -> Column:
    """Format speaker turns as readable text, with a speaker heading for each turn."""

    def format_turn(turn: Column) -> Column:
        heading = concat(turn[0]["speaker_name"], lit(":"))
        return concat_ws(
            "\n", heading, zip_with(turn["cue_id"], turn["text"], cue_line)
        )

    return array_join(transform(turns, format_turn), "\n")


def cue_transcripts(pages: DataFrame) -> DataFrame:
    """Format each page's cues as a transcript with a heading per turn. Pages without cues are dropped."""
    turns = pages.select(
        "page_id",
        "call_id",
        evaluate_once(group_consecutive(cue_list(), "speaker_name")).alias("turns"),
    )
    return turns.filter("size(turns) > 0").select(
        "page_id",
        "call_id",
        size("turns").alias("turn_count"),
        size(flatten("turns")).alias("cue_count"),
        format_turns("turns").alias("body"),
    )
