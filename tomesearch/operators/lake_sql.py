"""Reference SQL (DuckDB dialect) for the lake scans, tokens and postings.

Each constant is a complete query over tables registered as views under
their names. Tests compare the Spark jobs with these statements. The shared
pieces below are the WITH-clause steps that several queries start from.
"""

from __future__ import annotations

from tomesearch.functions.text import STOP_WORDS, WHITESPACE

# The 29 whitespace characters as a DuckDB string expression.
WS_CHARS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

# Invalid UTF-8: the bytes that never occur in valid UTF-8 are deleted,
# walking the hex text two digits at a time so that matches stay aligned.
DECODE = (
    "decode(unhex(regexp_replace(hex(content), "
    "'((?:[0-9A-F]{2})*?)(?:C0|C1|F[5-9A-F]|$)', '\\1', 'g')))"
)

LAKE_STEPS = f"""
lake_rel AS (
  SELECT path AS full_path, length, content,
         url_decode(replace(regexp_extract(path, '([^/]*/[^/]*/[^/]*)$', 1), '+', '%2B')) AS rel
  FROM lake_files
),
lake_named AS (
  SELECT *, regexp_extract(rel, '[^/]*$', 0) AS name,
         split_part(rel, '/', 1) AS ingest_date, split_part(rel, '/', 2) AS ingest_hour
  FROM lake_rel
),
lake_keyed AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(name, '_', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(name, '_', 1) AS BIGINT) END AS book_id,
         CASE WHEN suffix(name, '_body.txt') THEN 'body'
              WHEN suffix(name, '_header.txt') THEN 'header' END AS suffix_kind
  FROM lake_named
),
bodies AS (
  SELECT book_id, rel AS path, {DECODE} AS body, ingest_date, ingest_hour
  FROM lake_keyed WHERE suffix_kind = 'body' AND book_id IS NOT NULL
),
headers AS (
  SELECT book_id, rel AS path, {DECODE} AS header, ingest_date, ingest_hour
  FROM lake_keyed WHERE suffix_kind = 'header' AND book_id IS NOT NULL
)"""

TOKEN_STEPS = f"""
tokens AS (
  SELECT path, book_id, lower(unnest(regexp_extract_all(body, '[A-Za-z0-9'']+'))) AS token
  FROM bodies
),
terms AS (
  SELECT path, book_id, token AS term FROM tokens
  WHERE length(token) > 1 AND token NOT IN ({STOP_LIST})
),
postings AS (
  SELECT term, book_id, count(*)::BIGINT AS tf FROM terms GROUP BY term, book_id
)"""

INDEX_STEPS = LAKE_STEPS + "," + TOKEN_STEPS

SCAN_BODIES_SQL = f"WITH {LAKE_STEPS} SELECT book_id, path, body, ingest_date, ingest_hour FROM bodies"
SCAN_HEADERS_SQL = f"WITH {LAKE_STEPS} SELECT book_id, path, header, ingest_date, ingest_hour FROM headers"

PATH_IDS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$', 0) AS name,
       CASE WHEN regexp_full_match(split_part(regexp_extract(path, '[^/]*$', 0), '_', 1), '[0-9]+')
            THEN TRY_CAST(split_part(regexp_extract(path, '[^/]*$', 0), '_', 1) AS BIGINT) END AS book_id
FROM lake_files"""

DISCOVER_IDS_SQL = f"""WITH {LAKE_STEPS}
SELECT DISTINCT book_id FROM lake_keyed WHERE suffix_kind = 'body' AND book_id IS NOT NULL"""

CORPUS_TOKENS_SQL = f"WITH {INDEX_STEPS} SELECT path, book_id, token FROM tokens"
CORPUS_TERMS_SQL = f"WITH {INDEX_STEPS} SELECT path, book_id, term FROM terms"
TERM_FREQUENCIES_SQL = f"WITH {INDEX_STEPS} SELECT term, book_id, tf FROM postings"

POSTING_LISTS_SQL = f"""WITH {INDEX_STEPS}
SELECT term, list({{'book_id': book_id, 'tf': tf}} ORDER BY book_id) AS postings,
       count(*)::BIGINT AS n_books, sum(tf)::BIGINT AS total_tf
FROM postings GROUP BY term"""

INDEXED_IDS_SQL = f"WITH {LAKE_STEPS} SELECT DISTINCT book_id FROM bodies"

INDEX_STATS_SQL = f"""WITH {INDEX_STEPS}
SELECT (SELECT count(*) FROM bodies)::BIGINT AS processed_docs,
       (SELECT count(DISTINCT term) FROM postings)::BIGINT AS terms,
       (SELECT count(*) FROM postings)::BIGINT AS postings"""

INDEX_PREFIX_WRITE_SQL = f"""WITH {INDEX_STEPS}
SELECT substr(term, 1, 1) AS prefix, term, book_id, tf FROM postings"""

TOP_TERMS_SQL = f"""WITH {INDEX_STEPS},
per_term AS (SELECT term, count(*)::BIGINT AS n_books, sum(tf)::BIGINT AS total_tf FROM postings GROUP BY term)
SELECT (row_number() OVER (ORDER BY n_books DESC, term))::INTEGER AS rank, term, n_books, total_tf
FROM per_term ORDER BY n_books DESC, term LIMIT 100"""

STALE_INDEX_TERMS_SQL = f"""WITH {INDEX_STEPS}
SELECT s.term, s.book_id, s.tf, p.tf AS fresh_tf
FROM index_snapshot s LEFT JOIN postings p ON s.term = p.term AND s.book_id = p.book_id
WHERE p.tf IS NULL OR p.tf <> s.tf"""

INDEX_TERM_UPSERT_SQL = f"""WITH {INDEX_STEPS}
SELECT term, book_id, tf FROM index_snapshot WHERE term NOT IN (SELECT term FROM postings)
UNION ALL
SELECT term, book_id, tf FROM postings"""

INDEX_JSON_READ_SQL = "SELECT term, book_id, tf FROM index_snapshot"

INDEXABLE_BOOKS_SQL = f"""WITH {LAKE_STEPS},
downloaded AS (
  SELECT DISTINCT trim(raw_id, {WS_CHARS}) AS raw_id FROM ledger_lines WHERE status = 'downloaded'
)
SELECT book_id, path FROM bodies
WHERE CAST(book_id AS VARCHAR) IN (SELECT raw_id FROM downloaded)
  AND book_id NOT IN (SELECT book_id FROM indexed_list)"""

LAKE_INVENTORY_HOURLY_SQL = f"""WITH {LAKE_STEPS},
kinds AS (SELECT *, CASE WHEN book_id IS NOT NULL THEN suffix_kind END AS kind FROM lake_keyed)
SELECT ingest_date, ingest_hour, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE kind = 'header')::BIGINT AS header_files,
       count(*) FILTER (WHERE kind = 'body')::BIGINT AS body_files,
       count(*) FILTER (WHERE kind IS NULL)::BIGINT AS bad_names,
       count(DISTINCT book_id) FILTER (WHERE kind IS NOT NULL)::BIGINT AS books,
       sum(length)::BIGINT AS bytes
FROM kinds GROUP BY ingest_date, ingest_hour"""

ORPHAN_FILES_SQL = f"""WITH {LAKE_STEPS},
per AS (
  SELECT book_id, ingest_date, ingest_hour,
         bool_or(suffix_kind = 'header') AS has_header, bool_or(suffix_kind = 'body') AS has_body
  FROM lake_keyed WHERE book_id IS NOT NULL AND suffix_kind IS NOT NULL
  GROUP BY ALL
)
SELECT book_id, ingest_date, ingest_hour, CASE WHEN NOT has_body THEN 'body' ELSE 'header' END AS missing
FROM per WHERE NOT (has_body AND has_header)"""

DUPLICATE_BODIES_SQL = f"""WITH {LAKE_STEPS}
SELECT list(DISTINCT book_id ORDER BY book_id) AS book_ids, count(*)::BIGINT AS n_files,
       length(body)::BIGINT AS chars
FROM bodies GROUP BY body HAVING count(DISTINCT book_id) >= 2"""

DISTINCT_TERMS_EXACT_SQL = f"""WITH {INDEX_STEPS}
SELECT substr(term, 1, 1) AS prefix, count(DISTINCT term)::BIGINT AS approx_terms FROM postings GROUP BY 1
UNION ALL
SELECT NULL, count(DISTINCT term)::BIGINT FROM postings"""

BOOK_LENGTHS_SQL = f"""WITH {INDEX_STEPS},
per_file AS (
  SELECT b.path, substr(b.ingest_date, 1, 6) AS month, count(t.term)::BIGINT AS n_terms
  FROM bodies b LEFT JOIN terms t ON b.path = t.path GROUP BY b.path, month
)
SELECT month, path, n_terms FROM per_file"""



def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def term_lookup_sql(term: str) -> str:
    """Postings of one exact term, as (book_id, tf)."""
    return f"WITH {INDEX_STEPS} SELECT book_id, tf FROM postings WHERE term = {_quoted(term)}"


def posting_sample_sql(term: str, k: int = 5) -> str:
    """The first k book ids of one term, ranked by ascending id."""
    return f"""WITH {INDEX_STEPS}
SELECT (row_number() OVER (ORDER BY book_id))::INTEGER AS rank, book_id, tf
FROM postings WHERE term = {_quoted(term)} ORDER BY book_id LIMIT {k}"""

BOOK_COPIES_SQL = f"""WITH {LAKE_STEPS},
per AS (
  SELECT book_id, count(*)::BIGINT AS copies,
         count(DISTINCT (ingest_date, ingest_hour))::BIGINT AS hours,
         count(DISTINCT body)::BIGINT AS texts,
         min(path) AS first_path, max(path) AS latest_path
  FROM bodies GROUP BY book_id
  HAVING count(DISTINCT (ingest_date, ingest_hour)) >= 2
)
SELECT p.book_id, p.copies, p.hours, p.texts, p.texts > 1 AS texts_differ, p.first_path, p.latest_path,
       c.body_path AS catalog_path, coalesce(c.body_path = p.latest_path, false) AS catalog_is_latest
FROM per p LEFT JOIN catalog_snapshot c USING (book_id)"""

UNICODE_INDEX_SQL = f"""WITH {LAKE_STEPS},
words AS (SELECT book_id, lower(replace(unnest(regexp_extract_all(body, '[\\p{{L}}\\p{{M}}\\p{{Nd}}'']+')), chr(304), 'i' || chr(775))) AS term FROM bodies)
SELECT term, book_id, count(*)::BIGINT AS tf FROM words WHERE length(term) > 1 GROUP BY term, book_id"""

PURGE_REMOVED_BOOKS_SQL = f"""WITH {LAKE_STEPS},
present AS (SELECT DISTINCT book_id FROM lake_keyed WHERE suffix_kind IS NOT NULL AND book_id IS NOT NULL),
held AS (SELECT book_id FROM catalog_snapshot UNION SELECT book_id FROM index_snapshot UNION SELECT book_id FROM indexed_list)
SELECT book_id, book_id IN (SELECT book_id FROM catalog_snapshot) AS in_catalog,
       (SELECT count(DISTINCT term) FROM index_snapshot i WHERE i.book_id = held.book_id)::BIGINT AS postings,
       book_id IN (SELECT book_id FROM indexed_list) AS in_indexed_list
FROM held WHERE book_id NOT IN (SELECT book_id FROM present)"""
