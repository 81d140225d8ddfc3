"""Reference implementations of some corpus queries in plain DuckDB SQL, intended for small tables."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p FROM pages),
urls AS (
    SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path
    FROM parts
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[n : n + 4], ' ') FOR n IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM words UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, if(strlen(payload) < 100, page_id, min(page_id) OVER (PARTITION BY payload)) AS stored FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(stored = page_id, 'response', 'revisit') AS record_type, nullif(stored, page_id) AS refers_to
FROM firsts"""
