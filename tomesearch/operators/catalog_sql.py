"""Reference SQL (DuckDB dialect) for header extraction, catalog merges and payloads."""

from __future__ import annotations

from tomesearch.functions.text import INLINE_WS_CLASS, LINE_SPLIT
from tomesearch.operators.ingest_sql import INCREMENTAL_INGEST_SQL
from tomesearch.operators.lake_sql import LAKE_STEPS, WS_CHARS

# Fixed extraction time of the catalog queries.
AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def _lenient(key: str) -> str:
    line = f"list_filter(lines, lambda l: regexp_matches(l, '(?i)^{INLINE_WS_CLASS}*{key}:.+'))[1]"
    return f"trim(regexp_replace({line}, '(?i)^{INLINE_WS_CLASS}*{key}:', ''), {WS_CHARS})"


def _strict(key: str) -> str:
    line = (
        f"list_filter(lines[1:200], lambda l: regexp_matches(l, '(?i)^{key}:') "
        f"AND trim(regexp_replace(l, '(?i)^{key}:', ''), {WS_CHARS}) <> '')[1]"
    )
    return f"trim(regexp_replace({line}, '(?i)^{key}:', ''), {WS_CHARS})"


CATALOG_STEPS = f"""
header_lines AS (
  SELECT book_id, path, regexp_split_to_array(header, '{LINE_SPLIT}') AS lines FROM headers
),
lenient AS (
  SELECT book_id, path, {_lenient('title')} AS title, {_lenient('author')} AS author,
         {_lenient('language')} AS language
  FROM header_lines
),
catalog_rows AS (
  SELECT book_id, title, author, language,
         regexp_replace(path, '_header\\.txt$', '_body.txt') AS body_path,
         {AS_OF_SQL} AS extracted_at, path
  FROM lenient
),
fresh AS (
  SELECT book_id, title, author, language, body_path, extracted_at FROM catalog_rows
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY path DESC) = 1
),
merged AS (
  SELECT * FROM catalog_snapshot WHERE book_id NOT IN (SELECT book_id FROM fresh)
  UNION ALL
  SELECT * FROM fresh
)"""

HEADER_STEPS = LAKE_STEPS + "," + CATALOG_STEPS

# A download replaces the header of its book and hour; only downloaded books get new rows.
INCREMENTAL_CATALOG_SQL = f"""WITH {LAKE_STEPS},
downloads AS (
  SELECT book_id, header, ingest_date, ingest_hour FROM ({INCREMENTAL_INGEST_SQL}) WHERE status = 'downloaded'
),
current_headers AS (
  SELECT book_id, ingest_date || '/' || ingest_hour || '/' || book_id || '_header.txt' AS path, header FROM downloads
  UNION ALL
  SELECT h.book_id, h.path, h.header FROM headers h JOIN downloads d USING (book_id)
  WHERE (h.ingest_date, h.ingest_hour) <> (d.ingest_date, d.ingest_hour)
),
{CATALOG_STEPS.replace("FROM headers", "FROM current_headers")}
SELECT * FROM merged"""

HEADER_FIELDS_SQL = f"WITH {HEADER_STEPS} SELECT book_id, path, title, author, language FROM lenient"

HEADER_FIELDS_STRICT_SQL = f"""WITH {HEADER_STEPS}
SELECT book_id, path, {_strict('title')} AS title, {_strict('author')} AS author,
       {_strict('language')} AS language
FROM header_lines"""

CATALOG_ROWS_SQL = f"WITH {HEADER_STEPS} SELECT * FROM catalog_rows"
LATEST_PER_BOOK_SQL = f"WITH {HEADER_STEPS} SELECT * FROM fresh"
CATALOG_UPSERT_SQL = f"WITH {HEADER_STEPS} SELECT * FROM merged"

UPSERT_COUNTS_SQL = f"""WITH {HEADER_STEPS}
SELECT count(*)::BIGINT AS operations,
       count(*) FILTER (WHERE o.book_id IS NULL)::BIGINT AS inserted,
       count(*) FILTER (WHERE o.book_id IS NOT NULL)::BIGINT AS matched,
       count(*) FILTER (WHERE o.book_id IS NOT NULL AND (
         f.title IS DISTINCT FROM o.title OR f.author IS DISTINCT FROM o.author OR
         f.language IS DISTINCT FROM o.language OR f.body_path IS DISTINCT FROM o.body_path OR
         f.extracted_at IS DISTINCT FROM o.extracted_at))::BIGINT AS modified
FROM fresh f LEFT JOIN catalog_snapshot o ON f.book_id = o.book_id"""

CATALOG_DIFF_SQL = f"""WITH {HEADER_STEPS}
SELECT coalesce(o.book_id, f.book_id) AS book_id,
       CASE WHEN o.book_id IS NULL THEN 'added' WHEN f.book_id IS NULL THEN 'removed'
            WHEN o.title IS DISTINCT FROM f.title OR o.author IS DISTINCT FROM f.author OR
                 o.language IS DISTINCT FROM f.language OR o.body_path IS DISTINCT FROM f.body_path
            THEN 'changed' ELSE 'same' END AS change,
       o.title AS old_title, f.title AS new_title, o.author AS old_author, f.author AS new_author
FROM catalog_snapshot o FULL OUTER JOIN fresh f ON o.book_id = f.book_id"""

CATALOG_NULL_REPORT_SQL = f"""WITH {HEADER_STEPS}
SELECT 'title' AS field, count(*) FILTER (WHERE title IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE title = '')::BIGINT AS blank, count(*)::BIGINT AS total FROM fresh
UNION ALL
SELECT 'author', count(*) FILTER (WHERE author IS NULL), count(*) FILTER (WHERE author = ''), count(*) FROM fresh
UNION ALL
SELECT 'language', count(*) FILTER (WHERE language IS NULL), count(*) FILTER (WHERE language = ''), count(*) FROM fresh"""

CATALOG_DRY_RUN_SQL = f"""WITH {HEADER_STEPS}
SELECT path, book_id, title, author, language, (SELECT count(*) FROM catalog_rows)::BIGINT AS total
FROM catalog_rows ORDER BY path LIMIT 10"""

LANGUAGE_COUNTS_SQL = f"""
SELECT lower(trim(language, {WS_CHARS})) AS language, count(*)::BIGINT AS books,
       count(DISTINCT language)::BIGINT AS spellings
FROM catalog_snapshot GROUP BY 1"""

AUTHOR_BOOK_COUNTS_SQL = f"""
SELECT lower(upper(trim(author, {WS_CHARS}))) AS author_key, arg_min(author, book_id) AS display,
       count(*)::BIGINT AS books
FROM catalog_snapshot WHERE author IS NOT NULL GROUP BY 1"""

BOOKS_BY_AUTHOR_SQL = """
SELECT * FROM catalog_snapshot WHERE contains(lower(upper(author)), lower(upper('kist')))"""

PATHS_BY_TITLE_SQL = """
SELECT book_id, body_path FROM catalog_snapshot WHERE contains(lower(upper(title)), lower(upper('quost')))"""

BOOKS_BY_IDS_SQL = """
SELECT book_id, title, author, language FROM catalog_snapshot
WHERE book_id IN (SELECT book_id FROM indexed_list)"""

PAYLOAD_STEPS = """
payload_fields AS (
  SELECT book_id, http_status, fetched_at,
         CASE WHEN http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM catalog_payloads
),
flat AS (
  SELECT book_id, http_status, fetched_at,
         CASE WHEN json_type(p, '$.title') = 'VARCHAR' THEN json_extract_string(p, '$.title') END AS title,
         CASE WHEN json_type(p, '$.authors[0].name') = 'VARCHAR' THEN json_extract_string(p, '$.authors[0].name') END AS author,
         CASE WHEN json_type(p, '$.languages[0]') = 'VARCHAR' THEN json_extract_string(p, '$.languages[0]') END AS language
  FROM payload_fields
),
latest AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC) = 1
)"""

PAYLOAD_FIELDS_SQL = f"WITH {PAYLOAD_STEPS} SELECT book_id, http_status, title, author, language FROM flat"

CATALOG_FROM_PAYLOADS_SQL = f"""WITH {LAKE_STEPS}, {PAYLOAD_STEPS},
ids AS (SELECT DISTINCT book_id FROM lake_keyed WHERE suffix_kind = 'body' AND book_id IS NOT NULL)
SELECT i.book_id, l.title, l.author, l.language FROM ids i LEFT JOIN latest l ON i.book_id = l.book_id"""

CATALOG_REPLACE_SQL = f"""WITH {LAKE_STEPS}, {PAYLOAD_STEPS},
ids AS (SELECT DISTINCT book_id FROM lake_keyed WHERE suffix_kind = 'body' AND book_id IS NOT NULL)
SELECT i.book_id, l.title, l.author, l.language, NULL::VARCHAR AS body_path, NULL::TIMESTAMPTZ AS extracted_at
FROM ids i LEFT JOIN latest l ON i.book_id = l.book_id"""

PAYLOAD_HEADER_MISMATCH_SQL = f"""WITH {HEADER_STEPS}, {PAYLOAD_STEPS},
ids AS (SELECT DISTINCT book_id FROM lake_keyed WHERE suffix_kind = 'body' AND book_id IS NOT NULL),
api AS (SELECT i.book_id, l.title FROM ids i LEFT JOIN latest l ON i.book_id = l.book_id)
SELECT f.book_id, f.title AS header_title, a.title AS api_title
FROM fresh f JOIN api a ON f.book_id = a.book_id
WHERE f.title IS NOT NULL AND a.title IS NOT NULL
  AND lower(upper(trim(f.title, {WS_CHARS}))) <> lower(upper(trim(a.title, {WS_CHARS})))"""
