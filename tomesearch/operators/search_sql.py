"""Reference SQL (DuckDB dialect) for search over the lake index and the search log."""

from __future__ import annotations

from tomesearch.functions.text import WS_CLASS
from tomesearch.operators.lake_sql import INDEX_STEPS, WS_CHARS

# Python and Java lower-case U+0130 to 'i' and a combining dot above; DuckDB drops the dot.
LOWER_Q = "lower(replace(q, chr(304), 'i' || chr(775)))"

PARSED_STEPS = f"""
parsed AS (
  SELECT query_id, q, op, author, lang, asked_at,
         (q IS NULL OR trim(q, {WS_CHARS}) = '') AS blank,
         CASE WHEN lower(op) = 'or' THEN 'or' ELSE 'and' END AS mode,
         string_split_regex(trim({LOWER_Q}, {WS_CHARS}), '{WS_CLASS}+') AS words
  FROM search_log
),
normal AS (
  SELECT query_id, mode, array_to_string(words, ' ') AS query, asked_at FROM parsed WHERE NOT blank
)"""


def _match_steps(mode: str | None) -> str:
    mode_expr = f"'{mode}'" if mode else "mode"
    return f"""
qterms AS (
  SELECT query_id, {mode_expr} AS mode, term, count(*)::BIGINT AS weight
  FROM (SELECT query_id, mode, unnest(words) AS term FROM parsed WHERE NOT blank)
  GROUP BY ALL
),
qn AS (SELECT query_id, mode, count(*)::BIGINT AS n_terms FROM qterms GROUP BY ALL),
per_book AS (
  SELECT t.query_id, p.book_id, sum(t.weight * p.tf)::BIGINT AS score, count(*) AS matched
  FROM qterms t JOIN postings p ON t.term = p.term GROUP BY ALL
),
matches AS (
  SELECT b.query_id, b.book_id, b.score FROM per_book b JOIN qn USING (query_id)
  WHERE qn.mode = 'or' OR b.matched = qn.n_terms
),
top AS (
  SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, book_id))::INTEGER AS rank,
         book_id, score
  FROM matches QUALIFY rank <= 50
)"""


def _steps(mode: str | None = None) -> str:
    return INDEX_STEPS + "," + PARSED_STEPS + "," + _match_steps(mode)


QUERY_TERMS_SQL = f"""WITH {PARSED_STEPS},
counted AS (
  SELECT query_id, term, count(*)::BIGINT AS weight, any_value(mode) AS mode
  FROM (SELECT query_id, mode, unnest(words) AS term FROM parsed WHERE NOT blank) GROUP BY query_id, term
)
SELECT query_id, term, weight, mode, (count(*) OVER (PARTITION BY query_id))::BIGINT AS n_terms FROM counted
UNION ALL
SELECT query_id, NULL, NULL, 'error', NULL FROM parsed WHERE blank"""

SEARCH_AND_SQL = f"WITH {_steps('and')} SELECT query_id, book_id, score FROM matches"
SEARCH_OR_SQL = f"WITH {_steps('or')} SELECT query_id, book_id, score FROM matches"
SEARCH_SCORES_SQL = f"WITH {_steps()} SELECT query_id, book_id, score FROM matches"
SEARCH_TOP_K_SQL = f"WITH {_steps()} SELECT query_id, rank, book_id, score FROM top"

# Each token's place in its file, and the text between the tokens.
SEARCH_SNIPPETS_SQL = f"""WITH {_steps()},
texts AS (
  SELECT path, book_id, regexp_extract_all(body, '[A-Za-z0-9'']+') AS toks,
         string_split_regex(body, '[A-Za-z0-9'']+') AS gaps
  FROM (SELECT DISTINCT path, book_id, body FROM bodies)
),
places AS (SELECT path, book_id, unnest(range(1, len(toks) + 1)) AS pos, lower(unnest(toks)) AS term FROM texts),
firsts AS (
  SELECT path, book_id, term, min(pos) AS pos FROM places
  WHERE term IN (SELECT term FROM postings) GROUP BY ALL
),
best AS (
  SELECT t.query_id, t.rank, t.book_id, f.path, f.term, f.pos
  FROM top t JOIN qterms q USING (query_id) JOIN firsts f ON f.book_id = t.book_id AND f.term = q.term
  QUALIFY row_number() OVER (PARTITION BY t.query_id, t.rank ORDER BY f.path DESC, f.pos) = 1
),
edges AS (
  SELECT b.*, toks, gaps, greatest(pos - 10, 1) AS a, least(pos + 10, len(toks)) AS z FROM best b JOIN texts USING (path)
)
SELECT query_id, rank, book_id, path, term,
       array_to_string(list_transform(range(a, z), lambda i: toks[i] || gaps[i + 1]), '') || toks[z] AS snippet
FROM edges"""

SEARCH_BATCH_SQL = f"""WITH {_steps()}
SELECT t.query_id, t.rank, t.book_id, t.score, c.title, c.author, c.language
FROM top t LEFT JOIN catalog_snapshot c ON t.book_id = c.book_id"""

SEARCH_FILTERED_SQL = f"""WITH {_steps()},
filtered AS (
  SELECT m.query_id, m.book_id, m.score, c.title, c.author, c.language
  FROM matches m JOIN parsed p ON m.query_id = p.query_id
  LEFT JOIN catalog_snapshot c ON m.book_id = c.book_id
  WHERE (p.author IS NULL OR coalesce(contains(lower(upper(c.author)), lower(upper(p.author))), false))
    AND (p.lang IS NULL OR coalesce(lower(upper(c.language)) = lower(upper(p.lang)), false))
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, book_id))::INTEGER AS rank,
       book_id, score, title, author, language
FROM filtered QUALIFY rank <= 50"""

ZERO_HIT_QUERIES_SQL = f"""WITH {_steps()}
SELECT n.query, n.mode, count(*)::BIGINT AS searches
FROM normal n WHERE n.query_id NOT IN (SELECT query_id FROM matches)
GROUP BY n.query, n.mode"""

SEARCH_TERM_COVERAGE_SQL = f"""WITH {_steps()},
uses AS (SELECT term, count(DISTINCT query_id)::BIGINT AS uses FROM qterms GROUP BY term),
books AS (SELECT term, count(*)::BIGINT AS n_books FROM postings WHERE term IN (SELECT term FROM uses) GROUP BY term)
SELECT u.term, u.uses, b.n_books IS NOT NULL AS in_index, coalesce(b.n_books, 0)::BIGINT AS n_books
FROM uses u LEFT JOIN books b USING (term)"""

TOP_QUERIES_SQL = f"""WITH {PARSED_STEPS},
counts AS (SELECT query, count(*)::BIGINT AS searches FROM normal GROUP BY query)
SELECT (row_number() OVER (ORDER BY searches DESC, query))::INTEGER AS rank, query, searches
FROM counts ORDER BY searches DESC, query LIMIT 100"""

QUERY_COUNTS_SQL = f"""WITH {PARSED_STEPS}
SELECT query, count(*)::BIGINT AS searches, (SELECT count(*) FROM normal)::BIGINT AS total
FROM normal GROUP BY query"""

QUERY_VOLUME_HOURLY_SQL = f"""WITH {PARSED_STEPS}
SELECT date_trunc('hour', asked_at) AS hour_start, count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE blank)::BIGINT AS blank,
       count(DISTINCT CASE WHEN NOT blank THEN array_to_string(words, ' ') END)::BIGINT AS distinct_queries
FROM parsed GROUP BY 1"""

SEARCH_RESPONSE_SQL = f"""WITH {_steps()},
hits AS (
  SELECT t.query_id, t.rank,
         struct_pack(id := t.book_id, title := c.title, author := c.author, lang := c.language) AS doc
  FROM top t LEFT JOIN catalog_snapshot c ON t.book_id = c.book_id
),
docs AS (SELECT query_id, list(doc ORDER BY rank) AS docs, count(*) AS n FROM hits GROUP BY query_id)
SELECT p.query_id, p.q AS query, p.op, p.author, p.lang, coalesce(d.n, 0)::INTEGER AS count,
       coalesce(d.docs, []) AS docs, CASE WHEN p.blank THEN 'blank query' END AS error
FROM parsed p LEFT JOIN docs d USING (query_id)"""

SIGNATURE_REUSE_HOURLY_SQL = f"""WITH {PARSED_STEPS},
signed AS (
  SELECT asked_at, blank,
         CASE WHEN NOT blank THEN mode || '|' || array_to_string(list_sort(words), ' ') END AS signature
  FROM parsed
),
per AS (
  SELECT date_trunc('hour', asked_at) AS hour_start, count(*)::BIGINT AS searches,
         count(*) FILTER (WHERE blank)::BIGINT AS blank,
         count(DISTINCT signature)::BIGINT AS signatures
  FROM signed GROUP BY 1
)
SELECT hour_start, searches, blank, signatures, searches - blank - signatures AS reused,
       CASE WHEN searches - blank > 0 THEN (searches - blank - signatures) / (searches - blank) END AS reuse_share
FROM per"""

SEARCH_STORED_INDEX_SQL = f"""WITH postings AS (SELECT DISTINCT term, book_id, tf FROM index_snapshot),
{PARSED_STEPS}, {_match_steps(None)}
SELECT query_id, rank, book_id, score FROM top"""

QUERY_COMPLETIONS_SQL = f"""WITH {PARSED_STEPS},
counts AS (SELECT query, count(*)::BIGINT AS searches FROM normal GROUP BY query),
typed AS (
  SELECT query, searches, unnest(range(1, length(query) + 1)) AS n FROM counts
)
SELECT substring(query, 1, n) AS prefix,
       row_number() OVER (PARTITION BY substring(query, 1, n) ORDER BY searches DESC, query)::INT AS rank, query, searches
FROM typed QUALIFY rank <= 10"""

# Tries every position of every file that holds the phrase's first token.
PHRASE_SEARCH_SQL = f"""WITH {INDEX_STEPS},
phrases AS (
  SELECT query_id, list_transform(regexp_extract_all(q, '[A-Za-z0-9'']+'), lambda w: lower(w)) AS words FROM search_log
),
texts AS (
  SELECT path, book_id, list_transform(regexp_extract_all(body, '[A-Za-z0-9'']+'), lambda w: lower(w)) AS toks FROM bodies
),
places AS (SELECT book_id, path, unnest(range(1, len(toks) + 1)) AS pos FROM texts),
firsts AS (SELECT p.book_id, p.path, p.pos, t.toks[p.pos] AS word, t.toks FROM places p JOIN texts t USING (path)),
distinct_phrases AS (SELECT DISTINCT words FROM phrases WHERE len(words) > 0),
found AS (
  SELECT d.words, f.book_id, count(*)::BIGINT AS occurrences
  FROM distinct_phrases d JOIN firsts f ON d.words[1] = f.word
  WHERE f.toks[f.pos:f.pos + len(d.words) - 1] = d.words GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY words ORDER BY occurrences DESC, book_id)::INT AS rank FROM found
)
SELECT query_id, rank, book_id, occurrences FROM phrases JOIN ranked USING (words) WHERE rank <= 50"""
