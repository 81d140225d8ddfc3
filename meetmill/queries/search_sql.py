"""DuckDB reference SQL for the queries in :mod:`meetmill.queries.search`."""

from meetmill.functions.lexemes import PLURAL_SUFFIXES, STOP_WORDS
from meetmill.queries.common_sql import select_top_n, json_text
from meetmill.queries.loading_sql import IMPORTED_CALLS, LATEST_DOCUMENTS

_TRANSCRIPT = json_text("try_cast(raw_data AS JSON)", ".transcript_text")
_STORED_FIELDS = f"SELECT id, [title, host_name, summary_data.purpose, {_TRANSCRIPT}] AS texts FROM stored_calls"

_IMPORTED_FIELDS = f"""
FROM ({_STORED_FIELDS}) ANTI JOIN ({LATEST_DOCUMENTS}) USING (id)
UNION ALL SELECT id, [title, host_name, purpose, transcript_text] FROM ({LATEST_DOCUMENTS})"""

_SINGULARIZE_CASES = " ".join(
    f"WHEN token LIKE '%{plural}' THEN regexp_replace(token, '{plural}$', '{singular}')"
    for plural, singular in PLURAL_SUFFIXES
)


def _tokenize(fields_sql: str) -> str:
    return rf"""
    SELECT id, token, weight, row_number() OVER (PARTITION BY id ORDER BY weight, n)::INT AS place,
           CASE WHEN token IN {STOP_WORDS} THEN NULL WHEN length(token) <= 3 THEN token
                {_SINGULARIZE_CASES} ELSE token END AS lexeme
    FROM (
        SELECT id, weight, unnest(words) AS token, generate_subscripts(words, 1) AS n
        FROM (
            SELECT id, weight, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
            FROM (SELECT id, unnest(['A', 'B', 'C', 'D']) AS weight, unnest(texts) AS text FROM ({fields_sql}))
        )
    )"""


def _build_postings(fields_sql: str) -> str:
    return f"""
    SELECT id AS call_id, lexeme, list(place ORDER BY place) AS positions,
           string_agg(weight, '' ORDER BY place) AS weights
    FROM ({_tokenize(fields_sql)}) WHERE lexeme IS NOT NULL GROUP BY ALL"""


NORMALIZE_SEARCH_VOCABULARY = f"""
SELECT token, lexeme, count(*) AS occurrences, count(DISTINCT id) AS call_count
FROM ({_tokenize(_STORED_FIELDS)}) GROUP BY ALL"""

BUILD_SEARCH_INDEX = _build_postings(_STORED_FIELDS)

REFRESH_SEARCH_INDEX = _build_postings(_IMPORTED_FIELDS)


def _build_hits_cte(fields_sql: str) -> str:
    return f"""
    WITH hits AS MATERIALIZED (
        SELECT *, (CASE weight WHEN 'A' THEN 1.0 WHEN 'B' THEN 0.4 WHEN 'C' THEN 0.2 ELSE 0.1 END)::DOUBLE AS worth
        FROM ({_tokenize(fields_sql)})
    )"""


def _has_lexeme(lexeme: str) -> str:
    return f"id IN (SELECT id FROM hits WHERE lexeme = '{lexeme}')"


MATCH_CALLS = f"""
{_build_hits_cte(_STORED_FIELDS)}
SELECT * FROM (
    SELECT id, title, call_date,
           CASE WHEN {_has_lexeme("contrato")} AND NOT {_has_lexeme("piloto")} AND id IN (
                    SELECT id FROM hits a JOIN hits b USING (id)
                    WHERE a.lexeme = 'fim' AND b.lexeme = 'mês' AND b.place = a.place + 2
                ) THEN 1
                WHEN {_has_lexeme("orçamento")} AND {_has_lexeme("margem")} THEN 2 END AS first_clause
    FROM stored_calls
) WHERE first_clause IS NOT NULL"""


def _select_top_matches(
    scores_sql: str,
    fields_sql: str = _STORED_FIELDS,
    calls_relation: str = "stored_calls",
) -> str:
    scored_calls_sql = f"SELECT id, title, call_date, round(score, 6) AS score FROM ({scores_sql}) JOIN {calls_relation} USING (id)"
    return f"{_build_hits_cte(fields_sql)} {select_top_n(scored_calls_sql, 'score DESC, call_date DESC, id', 20)}"


_TERM_SCORES = """
SELECT id, sum(worth / j / j) / 1.64493406685 AS score
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY place) AS j FROM hits WHERE lexeme = 'reunião')
GROUP BY id"""

SEARCH_CALLS = _select_top_matches(_TERM_SCORES)

SEARCH_AFTER_IMPORT = _select_top_matches(
    _TERM_SCORES, _IMPORTED_FIELDS, f"({IMPORTED_CALLS})"
)

SEARCH_CALLS_ALL_TERMS = _select_top_matches("""
    SELECT id, 1 - product(
        CASE WHEN abs(a.place - b.place) > 100 THEN 1
             ELSE 1 - sqrt(a.worth * b.worth / (1.005 + 0.05 * exp(abs(a.place - b.place) / 1.5 - 2))) END) AS score
    FROM hits a JOIN hits b USING (id)
    WHERE a.lexeme = 'integração' AND b.lexeme = 'crm'
    GROUP BY id""")
