"""Naming conventions for the download folder, and file size formatting.

Final documents are stored in the root as ``TITLE - DAY - ID_final.json``. A call's auxiliary files are in ``DAY - ID/``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    octet_length,
    rint,
    rtrim,
    sequence,
    size,
    substring,
    substring_index,
    translate,
    url_encode,
    when,
)

from meetmill.functions.lists import bind
from meetmill.functions.text import strip

SEPARATOR = " - "
UNSAFE_CHARACTERS = '<>:"/\\|?*'
MAX_TITLE_LENGTH = 80
MAX_FILE_NAME_BYTES = 255

# File suffixes for a call's final document (current and legacy) and its ten auxiliary files.
FINAL_SUFFIX = "_final.json"
LEGACY_FINAL_SUFFIX = "_unified.json"
AUXILIARY_SUFFIXES = {
    "page": ".html",
    "audio": "_1.75x.mp3",
    "transcript": "_transcript.txt",
    "transcript_details": "_transcript_details.json",
    "speakers": "_speakers.json",
    "speaker_report": "_speakers.txt",
    "metadata": "_metadata.json",
    "summary": "_summary.txt",
    "cues": "_page_transcript.json",
    "cue_transcript": "_page_transcript.txt",
}

SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def sanitize_title(title: Column) -> Column:
    """Sanitize a title for use in a portable file name."""
    sanitized = strip(translate(title, UNSAFE_CHARACTERS, "_" * len(UNSAFE_CHARACTERS)))
    return when(
        length(sanitized) > MAX_TITLE_LENGTH,
        rtrim(substring(sanitized, 1, MAX_TITLE_LENGTH), lit("_")),
    ).otherwise(sanitized)


def folder_name(call_date: Column, call_id: Column) -> Column:
    return concat_ws(SEPARATOR, call_date, call_id)


def file_stem(title: Column, call_date: Column, call_id: Column) -> Column:
    return concat_ws(SEPARATOR, sanitize_title(title), call_date, call_id)


def document_file_name(title: Column, call_date: Column, call_id: Column) -> Column:
    """Build the file name of a call's final document, truncating the title to fit ``MAX_FILE_NAME_BYTES``."""
    suffix = concat(folder_name(call_date, url_encode(call_id)), lit(FINAL_SUFFIX))
    max_title_bytes = MAX_FILE_NAME_BYTES - len(SEPARATOR) - octet_length(suffix)

    def truncate_title(sanitized: Column) -> Column:
        valid_lengths = F.filter(
            sequence(lit(1), lit(MAX_TITLE_LENGTH)),
            lambda n: octet_length(left(sanitized, n)) <= max_title_bytes,
        )
        return when(octet_length(sanitized) <= max_title_bytes, sanitized).otherwise(
            left(sanitized, size(valid_lengths))
        )

    return concat_ws(SEPARATOR, bind(sanitize_title(title), truncate_title), suffix)


def extract_call_id(name: Column, suffix: str = "") -> Column:
    """Extract the call id between the last separator and ``suffix``. Return null if either is missing."""
    stem = left(name, length(name) - len(suffix))
    return when(
        name.endswith(suffix) & stem.contains(SEPARATOR),
        substring_index(stem, SEPARATOR, -1),
    )


def size_label(size_bytes: Column) -> Column:
    """Format a byte count in base-1024 units with one decimal, such as ``7.4 MB``, rounding half to even."""
    unit_index = sum(
        (size_bytes >= 1024**power).cast("int") for power in range(1, len(SIZE_UNITS))
    )
    # Division by a power of two is exact, so floating-point error does not affect how rint rounds ties.
    tenths = rint(size_bytes * 10.0 / F.pow(lit(1024.0), unit_index))
    return format_string("%.1f %s", tenths / 10, lit(list(SIZE_UNITS))[unit_index])
