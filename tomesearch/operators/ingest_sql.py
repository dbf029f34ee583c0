"""Reference SQL (DuckDB dialect) for the work list, the ledger and fetch attempts."""

from __future__ import annotations

from tomesearch.functions.markers import END_MARKER, START_MARKER
from tomesearch.operators.lake_sql import LAKE_STEPS, WS_CHARS

_S = f"'{START_MARKER}'"
_E = f"'{END_MARKER}'"
_START = f"strpos(raw_text, {_S})"
_BODY_AT = f"({_START} + {len(START_MARKER)})"
_END_AFTER = f"(CASE WHEN strpos(substr(raw_text, {_BODY_AT}), {_E}) > 0 THEN strpos(substr(raw_text, {_BODY_AT}), {_E}) + {_BODY_AT} - 1 ELSE 0 END)"
CHECK = (
    f"CASE WHEN coalesce({_START} > 0 AND strpos(raw_text, {_E}) > 0, false) AND {_END_AFTER} > 0 THEN 'ok' "
    f"WHEN coalesce({_START} > 0 AND strpos(raw_text, {_E}) > 0, false) THEN 'marker_order' "
    f"ELSE 'missing_marker' END"
)
HEADER = f"trim(substr(raw_text, 1, {_START} - 1), {WS_CHARS})"
BODY = f"trim(substr(raw_text, {_BODY_AT}, {_END_AFTER} - {_BODY_AT}), {WS_CHARS})"
PASSES = f"(coalesce(http_status = 200, false) AND ({CHECK}) = 'ok')"

VALID_STEPS = f"""
lines AS (
  SELECT raw_id, trim(raw_id, {WS_CHARS}) AS stripped FROM work_list
),
classified AS (
  SELECT raw_id, stripped,
         CASE WHEN stripped = '' THEN 'blank'
              WHEN regexp_full_match(stripped, '[0-9]+') AND TRY_CAST(stripped AS BIGINT) IS NOT NULL THEN 'valid'
              ELSE 'invalid' END AS kind,
         CASE WHEN regexp_full_match(stripped, '[0-9]+') THEN TRY_CAST(stripped AS BIGINT) END AS book_id
  FROM lines
),
done AS (
  SELECT DISTINCT trim(raw_id, {WS_CHARS}) AS raw_id FROM ledger_lines WHERE trim(raw_id, {WS_CHARS}) <> ''
),
pending AS (
  SELECT DISTINCT book_id FROM classified
  WHERE kind = 'valid' AND CAST(book_id AS VARCHAR) NOT IN (SELECT raw_id FROM done)
)"""

VALIDATE_IDS_SQL = f"WITH {VALID_STEPS} SELECT raw_id, stripped, kind, book_id FROM classified"
PENDING_IDS_SQL = f"WITH {VALID_STEPS} SELECT book_id FROM pending"

LEDGER_READ_SQL = f"""
SELECT DISTINCT trim(raw_id, {WS_CHARS}) AS raw_id, status FROM ledger_lines
WHERE trim(raw_id, {WS_CHARS}) <> ''"""

LEDGER_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM work_list)::BIGINT AS total,
       count(DISTINCT raw_id) FILTER (WHERE status = 'downloaded')::BIGINT AS downloaded,
       count(DISTINCT raw_id) FILTER (WHERE status = 'failed')::BIGINT AS failed
FROM ({LEDGER_READ_SQL})"""

MARKER_CHECK_SQL = f"SELECT run_id, book_id, attempt, {CHECK} AS \"check\" FROM fetch_attempts"

SPLIT_BOOKS_SQL = f"""
SELECT run_id, book_id, attempt, {HEADER} AS header, {BODY} AS body
FROM fetch_attempts WHERE ({CHECK}) = 'ok'"""

INGEST_PARTITIONS_SQL = """
SELECT run_id, book_id, attempt, strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS ingest_date,
       strftime(fetched_at AT TIME ZONE 'UTC', '%H') AS ingest_hour
FROM fetch_attempts"""

WINNER_STEPS = f"""
passing AS (
  SELECT * FROM fetch_attempts WHERE attempt <= 2 AND {PASSES}
),
winners AS (
  SELECT * FROM passing
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at, run_id, attempt) = 1
)"""

INGEST_OUTCOMES_SQL = f"""WITH {WINNER_STEPS},
per_book AS (SELECT book_id, count(DISTINCT (run_id, attempt))::BIGINT AS attempts FROM fetch_attempts GROUP BY book_id)
SELECT p.book_id, w.book_id IS NOT NULL AS downloaded, w.run_id, w.attempt, w.fetched_at, p.attempts
FROM per_book p LEFT JOIN winners w ON p.book_id = w.book_id"""

INGEST_RUN_SQL = f"""WITH {VALID_STEPS}, {WINNER_STEPS}
SELECT p.book_id,
       CASE WHEN w.book_id IS NOT NULL THEN 'downloaded' ELSE 'failed' END AS status,
       CASE WHEN w.book_id IS NOT NULL THEN {HEADER.replace('raw_text', 'w.raw_text')} END AS header,
       CASE WHEN w.book_id IS NOT NULL THEN {BODY.replace('raw_text', 'w.raw_text')} END AS body,
       strftime(w.fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS ingest_date,
       strftime(w.fetched_at AT TIME ZONE 'UTC', '%H') AS ingest_hour
FROM pending p LEFT JOIN winners w ON p.book_id = w.book_id"""

# Streaming ingestion decides in order of arrival, and only books with attempts.
INCREMENTAL_INGEST_SQL = f"""
SELECT * FROM ({INGEST_RUN_SQL.replace("ORDER BY fetched_at,", "ORDER BY logged_at, fetched_at,")})
WHERE book_id IN (SELECT book_id FROM fetch_attempts)"""

CRAWLER_RUN_REPORT_SQL = f"""
WITH per_book AS (
  SELECT run_id, book_id, bool_or(attempt <= 2 AND {PASSES}) AS ok,
         count(DISTINCT attempt) AS attempts, min(fetched_at) AS first_at, max(fetched_at) AS last_at
  FROM fetch_attempts GROUP BY run_id, book_id
)
SELECT run_id, count(*)::BIGINT AS books, count(*) FILTER (WHERE ok)::BIGINT AS downloaded,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS failed, sum(attempts)::BIGINT AS attempts,
       min(first_at) AS first_at, max(last_at) AS last_at
FROM per_book GROUP BY run_id"""

STUCK_BOOKS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (run_id, book_id, attempt) * FROM fetch_attempts
),
flagged AS (SELECT *, {PASSES} AS ok FROM rows)
SELECT book_id, count(*) FILTER (WHERE NOT ok)::BIGINT AS failures, count(DISTINCT run_id)::BIGINT AS runs,
       bool_or(ok) AS ever_ok, max(fetched_at) FILTER (WHERE NOT ok) AS last_failed_at
FROM flagged GROUP BY book_id HAVING count(*) FILTER (WHERE NOT ok) >= 10"""

FETCH_STATUS_HOURLY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE {PASSES})::BIGINT AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200)::BIGINT AS http_error,
       count(*) FILTER (WHERE http_status IS NULL)::BIGINT AS no_response
FROM rows GROUP BY 1"""

# The lake after an ingest run: the stored (book, hour) rows, with the run's
# downloads replacing rows of the same book and hour.
LAKE_WRITE_SQL = f"""WITH {LAKE_STEPS},
existing AS (
  SELECT coalesce(b.book_id, h.book_id) AS book_id, h.header, b.body,
         coalesce(b.ingest_date, h.ingest_date) AS ingest_date, coalesce(b.ingest_hour, h.ingest_hour) AS ingest_hour
  FROM bodies b FULL JOIN headers h
    ON b.book_id = h.book_id AND b.ingest_date = h.ingest_date AND b.ingest_hour = h.ingest_hour
),
new AS (
  SELECT book_id, header, body, ingest_date, ingest_hour FROM ({INGEST_RUN_SQL}) WHERE status = 'downloaded'
),
merged AS (
  SELECT * FROM new
  UNION ALL
  SELECT * FROM existing e
  WHERE NOT EXISTS (SELECT 1 FROM new n
                    WHERE n.book_id = e.book_id AND n.ingest_date = e.ingest_date AND n.ingest_hour = e.ingest_hour)
)
SELECT book_id, header, body, ingest_date || '/' || ingest_hour || '/' || book_id || '_body.txt' AS path,
       ingest_date, ingest_hour
FROM merged"""

# The ledger after an ingest run: old lines as they are, a line per decided
# pending id (failures carry the outcome of their last attempt within the
# budget), and each invalid work-list line the ledger does not hold yet.
LEDGER_APPEND_SQL = f"""WITH {VALID_STEPS},
run AS (SELECT book_id, status FROM ({INGEST_RUN_SQL})),
last_try AS (
  SELECT book_id,
         CASE WHEN http_status IS NULL THEN 'no response'
              WHEN http_status <> 200 THEN 'http ' || CAST(http_status AS VARCHAR)
              ELSE {CHECK} END AS reason
  FROM fetch_attempts WHERE attempt <= 2
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC, run_id DESC, attempt DESC) = 1
)
SELECT raw_id, status, reason FROM ledger_lines
UNION ALL
SELECT CAST(r.book_id AS VARCHAR), r.status,
       CASE WHEN r.status = 'failed' THEN coalesce(t.reason, 'no attempt') END
FROM run r LEFT JOIN last_try t USING (book_id)
UNION ALL
SELECT DISTINCT stripped, 'failed', 'invalid id' FROM classified
WHERE kind = 'invalid' AND stripped NOT IN (SELECT raw_id FROM done)"""
