"""Text cleaning helpers for whitespace, markup, HTML entities, ids and email domains."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    split_part,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from meetmill.functions.lists import bind

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Named HTML entities. Spark map lookups are linear scans, so the lowest (and most common) code points come first.
_NAMED_ENTITIES = json.dumps(
    dict(sorted(html5.items(), key=lambda entity: entity[1])),
    ensure_ascii=False,
    separators=(",", ":"),
)
# HTML interprets numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(unescape(f"&#{code};") for code in range(128, 160))
# Entities that HTML escapers commonly emit for quotes and angle brackets.
_COMMON_ENTITIES = (
    "&quot;",
    "&#34;",
    "&#x22;",
    "&apos;",
    "&#39;",
    "&#x27;",
    "&lt;",
    "&gt;",
)
_ENTITY_BODY = "^(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?|)"


def coalesce_string(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points, appending an ellipsis if it was longer."""
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length), lit("..."))
    ).otherwise(text)


def drop_tags(markup: Column) -> Column:
    return _remove_delimited_spans(markup, "<", ">")


def drop_entities(markup: Column) -> Column:
    return _remove_delimited_spans(markup, "&", ";")


def _remove_delimited_spans(
    markup: Column, open_delim: str, close_delim: str
) -> Column:
    """Remove each span from an opening delimiter through the next closing one, unless there is nothing between them."""
    # Match and preserve an unterminated tail as a whole, to avoid rescanning it from each opening delimiter.
    return regexp_replace(
        markup,
        rf"{open_delim}[^{close_delim}]++{close_delim}|({open_delim}[^{close_delim}]*+\z)",
        "$1",
    )


def decode_entities(markup: Column) -> Column:
    """Decode one level of named and numeric HTML entities, leaving all other text unchanged."""
    # Fast path: entities in escaped JSON are nearly all quotes, so most inputs never reach the general decoder.
    for entity in _COMMON_ENTITIES:
        markup = replace(markup, lit(entity), lit(unescape(entity)))
    segments = transform(
        split(markup, "&"),
        lambda segment, index: when(index == 0, segment).otherwise(
            _decode_leading_entity(segment)
        ),
    )
    return array_join(segments, "")


def _decode_numeric_entity(entity: Column) -> Column:
    def decode_code_point(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return (
            when(
                code.between(128, 159),
                substr(
                    lit(_WINDOWS_1252_CHARACTERS), (code - 127).try_cast("int"), lit(1)
                ),
            )
            .when(is_valid, F.decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
            .otherwise(chr(0xFFFD))
        )

    # Eight significant digits already exceed the Unicode range, so any further digits can be ignored.
    digits = regexp_extract(entity, "^#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    is_hex = substring(entity, 2, 1).isin("x", "X")
    return bind(
        when(is_hex, conv(digits, 16, 10)).otherwise(digits).try_cast("long"),
        decode_code_point,
    )


def _decode_leading_entity(segment: Column) -> Column:
    """Decode the leading entity of a segment that followed an ampersand, or restore the ampersand if there is none."""

    def decode(entity: Column) -> Column:
        named_value = try_element_at(
            from_json(lit(_NAMED_ENTITIES), "map<string, string>"), entity
        )
        decoded = when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
            entity != "", named_value
        )
        return concat(decoded, substr(segment, length(entity) + 1))

    return coalesce(
        bind(regexp_extract(segment, _ENTITY_BODY, 0), decode),
        concat(lit("&"), segment),
    )


def integer_id(text: Column) -> Column:
    """Parse a call id as a long. Return null unless the text is all digits and fits in 64 bits."""
    return regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("long")


def email_domain(email: Column) -> Column:
    """Extract the text between the first ``@`` and the next one or the end. Return an empty string if there is none."""
    return split_part(coalesce_string(email), lit("@"), lit(2))


def full_name(first_name: Column, last_name: Column) -> Column:
    return strip(concat_ws(" ", first_name, last_name))
