"""Strict date and timestamp parsers.

Spark's casts accept padding and trailing text, and its pattern parsers raise on some slightly malformed inputs. These
parsers first match the full string against a regex, return null for invalid input, and ignore the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    format_string,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trunc,
    when,
)

MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_YEAR = "(?!0000)[0-9]{4}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
# Capture groups: date, hour, minute, second, fraction, zone.
_ISO_8601 = (
    rf"\A({_YEAR}-[0-9]{{2}}-[0-9]{{2}})"
    rf"(?:[T ]({_HOUR})(?::?({_MINUTE_OR_SECOND})(?::?({_MINUTE_OR_SECOND})(?:[.,]([0-9]+))?)?)?"
    rf"(Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)?)?\z"
)


def parse_ymd_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like ``2024-03-05`` or ``2024-3-5``."""
    return regexp_extract(text, rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z", 0).try_cast(
        "date"
    )


def free_form_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like ``Jul 1, 2025``, ``2025-7-1`` or ``1/7/2025`` (day first)."""
    month = find_in_set(lower(substring(text, 1, 3)), lit(MONTH_NAMES))
    normalized = regexp_replace(
        text, r"\A[A-Za-z]{3} ([0-9]+), ([0-9]+)\z", format_string("$2-%d-$1", month)
    )
    return parse_ymd_date(
        regexp_replace(normalized, r"\A([0-9]+)/([0-9]+)/([0-9]+)\z", "$3-$2-$1")
    )


def iso_local_date(text: Column) -> Column:
    """Extract the date from an ISO 8601 timestamp without time zone conversion."""
    return regexp_extract(text, _ISO_8601, 1).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, defaulting to UTC if it has no offset."""
    date_part, *time_parts, fraction, zone = (
        regexp_extract(text, _ISO_8601, group) for group in range(1, 7)
    )
    hour, minute, second = (lpad(part, 2, "0") for part in time_parts)
    date_part = nullif(date_part, lit(""))
    zone = when(zone == "", "Z").otherwise(zone)
    return format_string(
        "%sT%s:%s:%s.%s0%s", date_part, hour, minute, second, fraction, zone
    ).try_cast("timestamp")


def truncate_to_month(date_col: Column | str) -> Column:
    return trunc(date_col, "month")
