"""Shared DuckDB SQL fragments and expression builders."""

from collections.abc import Iterable

EXTRACTED_CALLS = "(SELECT * FROM stored_calls WHERE status = 'extracted')"
RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

_SPACE = r"[\t-\r\x{85}\pZ]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def parse_json_object(text: str) -> str:
    """Build SQL that parses the text as a single JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def json_value(json: str, path: str, *allowed_types: str) -> str:
    """Build SQL that extracts the value at ``path`` as text, or null if its JSON type is not allowed."""
    type_list = ", ".join(f"'{name}'" for name in allowed_types)
    return f"CASE WHEN json_type({json}, '${path}') IN ({type_list}) THEN json_extract_string({json}, '${path}') END"


def json_text(json: str, path: str = "") -> str:
    return json_value(json, path, "VARCHAR", "BIGINT", "UBIGINT")


def json_is_true(json: str, path: str) -> str:
    return f"coalesce({json_value(json, path, 'BOOLEAN')} = 'true', false)"


def json_array_elements(json: str, path: str) -> str:
    """Build SQL that extracts the array elements at ``path``, or an empty list if there is no array."""
    return f"CASE WHEN json_type({json}, '${path}') = 'ARRAY' THEN json_extract({json}, '${path}[*]') ELSE [] END"


def parse_integer_id(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS BIGINT) END"


def parse_date(text: str, pattern: str, date_format: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{date_format}')::DATE END"


def parse_year_first_date(text: str) -> str:
    return parse_date(text, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")


def parse_duration_minutes(text: str) -> str:
    lowered = f"lower({text})"
    hours = trim_whitespace(f"split_part({lowered}, 'h', 1)")
    prefix = f"split_part({lowered}, 'min', 1)"
    minutes = f"regexp_replace(split_part({prefix}, 'h', if(contains({prefix}, 'h'), 2, 1)), '[^0-9]', '', 'g')"
    return f"""nullif(try_cast(
        CASE WHEN contains({lowered}, 'h') AND regexp_full_match({hours}, '[0-9]+') THEN 60 * {hours}::DOUBLE ELSE 0 END
        + CASE WHEN contains({lowered}, 'min') THEN ('0' || {minutes})::DOUBLE ELSE 0 END AS INT), 0)"""


def select_top_n(query: str, order_by: str, limit: int) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS place, * FROM ({query}) QUALIFY place <= {limit}"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)
