"""Parse call durations from free text, and format seconds or milliseconds for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    regexp_replace,
    when,
    zeroifnull,
)

from meetmill.functions.text import WHITE_SPACE

_HOURS_PATTERN = rf"\A[{WHITE_SPACE}]*([0-9]+)[{WHITE_SPACE}]*h"


def duration_minutes(text: Column, short_minutes: bool = False) -> Column:
    """Parse text such as ``8 mins`` or ``1 hour 5 min`` into minutes. Return null if missing, zero or on overflow.

    Hours are parsed when only digits precede the first ``h``. Minutes are all digits between that ``h`` and ``min``.
    Minutes with a bare ``m`` suffix are therefore ignored, so ``1h 30m`` parses as 60, consistent with previously
    loaded tables. Set ``short_minutes`` to parse it as 90.
    """
    text = lower(text)
    if short_minutes:
        text = regexp_replace(text, r"(?<=[0-9])m\z", "min")
    before_min = regexp_extract(text, r"(?s)\A(.*?)min", 1)
    minute_digits = regexp_replace(
        regexp_extract(before_min, r"\A(?:[^h]*h)?([^h]*)", 1), "[^0-9]", ""
    )
    total_minutes = _parse_int(
        regexp_extract(text, _HOURS_PATTERN, 1)
    ) * 60 + _parse_int(minute_digits)
    return nullifzero(total_minutes.try_cast("int"))


def _parse_int(digits: Column) -> Column:
    """Parse a digit string, returning 0 if it is empty and null on 32-bit overflow."""
    return concat(lit("0"), digits).try_cast("int").cast("long")


def duration_label(seconds: Column) -> Column:
    """Format seconds in whole minutes: ``59 mins`` under an hour, otherwise ``1h 0m``. Null becomes ``0 mins``."""
    minutes = zeroifnull((seconds / 60).try_cast("long"))
    return when(minutes < 60, concat(minutes, lit(" mins"))).otherwise(
        concat(_int_divide(minutes, 60), lit("h "), minutes % 60, lit("m"))
    )


def clock_label(milliseconds: Column) -> Column:
    """Format an offset as ``MM:SS``. Minutes do not roll over into hours, e.g. ``125:03``."""
    return format_string(
        "%02d:%02d",
        _int_divide(milliseconds, 60_000),
        _int_divide(milliseconds, 1000) % 60,
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
