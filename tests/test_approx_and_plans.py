"""Approximate reports against exact counts, and the physical plans the jobs rely on."""

import math

from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from tomesearch.operators import index as ix
from tomesearch.operators.lake_sql import BOOK_LENGTHS_SQL, DISTINCT_TERMS_EXACT_SQL
from tomesearch.operators.search_sql import QUERY_COUNTS_SQL
from tomesearch.plans import queries
from tomesearch.sources import index_store
from tomesearch.sources.tables import read_table


def test_distinct_terms_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in duck(d).execute(DISTINCT_TERMS_EXACT_SQL).fetchall()}
    got = {r.prefix: r.approx_terms for r in queries.distinct_terms_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_length_quantiles_within_one_percent_rank(spark):
    d = data_dir("sf0.01")
    per_month = {}
    for month, _, n in duck(d).execute(BOOK_LENGTHS_SQL).fetchall():
        per_month.setdefault(month, []).append(n)
    got = {r.month: r for r in queries.book_length_quantiles(spark, d).collect()}
    assert set(got) == set(per_month)
    for month, values in per_month.items():
        values.sort()
        n = len(values)
        assert got[month].n_files == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = max(1, math.ceil(q * n))
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol, (month, q, v)


def test_heavy_hitters_cover_all_frequent_queries(spark):
    d = data_dir("sf0.01")
    rows = duck(d).execute(QUERY_COUNTS_SQL).fetchall()
    total = rows[0][2]
    exact = {q: c for q, c, _ in rows}
    got = {r.query: r.approx_searches for r in queries.query_heavy_hitters_approx(spark, d).collect()}
    assert {q for q, c in exact.items() if c >= 0.01 * total} <= set(got)
    for q, c in got.items():
        assert exact[q] >= 0.005 * total
        assert abs(c - exact[q]) <= 0.005 * total


def test_posting_sample_is_first_five_ids(spark):
    d = data_dir("sf0.001")
    postings = queries.term_frequencies(spark, d)
    term = queries.top_terms(spark, d).filter("rank = 1").first().term
    sample = ix.posting_sample(postings, term).orderBy("rank").collect()
    ids = sorted(r.book_id for r in ix.term_lookup(postings, term).collect())
    assert [r.book_id for r in sample] == ids[:5] and [r.rank for r in sample] == [1, 2, 3, 4, 5]
    assert ix.term_lookup(postings, "no-such-term").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_lookup_prunes_columns_and_pushes_filters(spark):
    d = data_dir("sf0.001")
    books = read_table(spark, d, "catalog_snapshot")
    plan = _plan(books.filter(F.col("book_id") > 5).select("book_id", "title"))
    assert "PushedFilters: [IsNotNull(book_id), GreaterThan(book_id,5)]" in plan
    assert "ReadSchema: struct<book_id:bigint,title:string>" in plan


def test_top_k_uses_partial_group_limit(spark):
    d = data_dir("sf0.001")
    assert "WindowGroupLimit" in _plan(queries.search_top_k(spark, d))


def test_prefix_lookup_prunes_partitions(spark, scratch):
    d = data_dir("sf0.001")
    index_store.write_prefix_index(queries.term_frequencies(spark, d), f"{scratch}/prefix")
    stored = index_store.read_prefix_index(spark, f"{scratch}/prefix")
    plan = _plan(ix.term_lookup(stored, "pir"))
    assert "PartitionFilters: [isnotnull(prefix" in plan and "(prefix#" in plan and "= p)" in plan


def test_no_python_evaluation_in_query_plans(spark):
    d = data_dir("sf0.001")
    for name in ("search_batch", "term_frequencies", "catalog_rows", "ingest_outcomes", "search_response"):
        plan = _plan(getattr(queries, name)(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_index_id_list_reads_no_content(spark):
    d = data_dir("sf0.001")
    plan = _plan(ix.indexed_ids(queries.scan_bodies(spark, d)))
    assert "ReadSchema: struct<path:string>" in plan
