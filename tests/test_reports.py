"""Golden cases for reports over the lake, the index, the catalog and the search log, and for markers of one's own."""

import pytest
from helpers import T0, listing

from tomesearch.functions.markers import Markers
from tomesearch.operators import catalog as cat
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.operators import lake_reports, query_log
from tomesearch.operators import search as se
from tomesearch.plans import jobs, queries
from tomesearch.sources.lake import scan_bodies

LOG = "query_id long, q string, op string"
POSTINGS = "term string, book_id long, tf long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def lake(spark):
    return listing(spark, {
        "20260301/07/1_header.txt": "Title: A", "20260301/07/1_body.txt": "river", "20260301/07/2_body.txt": "river",
        "20260301/08/1_header.txt": "", "20260301/08/2_body.txt": "river ", "20260301/08/notes.txt": "abc",
    })


def test_inventory_counts_files_books_and_bytes_of_each_hour(lake):
    got = lake_reports.lake_inventory_hourly(lake).select(
        "ingest_hour", "files", "header_files", "body_files", "bad_names", "books", "bytes"
    )
    assert rows(got) == [("07", 3, 1, 2, 0, 2, 18), ("08", 3, 1, 1, 1, 2, 9)]


def test_orphans_lack_the_other_file_of_their_own_hour(lake):
    got = lake_reports.orphan_files(lake).select("book_id", "ingest_hour", "missing")
    assert rows(got) == [(1, "08", "body"), (2, "07", "header"), (2, "08", "header")]


def test_duplicate_bodies_are_equal_to_the_last_character(lake):
    got = lake_reports.duplicate_bodies(scan_bodies(lake)).collect()
    assert [tuple(r) for r in got] == [([1, 2], 2, 5)]


def test_posting_lists_are_sorted_by_id(spark):
    postings = spark.createDataFrame([("sea", 9, 1), ("sea", 2, 5), ("reef", 2, 3)], POSTINGS)
    got = {r.term: ([tuple(p) for p in r.postings], r.n_books, r.total_tf) for r in ix.posting_lists(postings).collect()}
    assert got == {"sea": ([(2, 5), (9, 1)], 2, 6), "reef": ([(2, 3)], 1, 3)}


def test_stale_terms_are_gone_or_counted_anew(spark):
    stored = spark.createDataFrame([("sea", 1, 1), ("sea", 2, 5), ("reef", 2, 3)], POSTINGS)
    fresh = spark.createDataFrame([("sea", 1, 1), ("sea", 2, 4), ("new", 2, 1)], POSTINGS)
    got = ix.stale_index_terms(stored, fresh).select("term", "book_id", "tf", "fresh_tf")
    assert rows(got) == [("reef", 2, 3, None), ("sea", 2, 5, 4)]


def test_books_to_index_are_downloaded_and_not_yet_listed(spark, lake, scratch):
    lake.write.parquet(f"{scratch}/lake_files.parquet")
    lines = [("1", "downloaded", None), ("2", "downloaded", None), ("3", "downloaded", None)]
    spark.createDataFrame(lines, "raw_id string, status string, reason string").write.parquet(f"{scratch}/ledger_lines.parquet")
    spark.createDataFrame([(1,)], "book_id long").write.parquet(f"{scratch}/indexed_list.parquet")
    got = queries.indexable_books(spark, scratch).collect()
    assert sorted((r.book_id, r.path[-22:]) for r in got) == [(2, "20260301/07/2_body.txt"), (2, "20260301/08/2_body.txt")]


def test_titles_differ_beyond_case_and_outer_space(spark):
    titles = lambda given: spark.createDataFrame(given, "book_id long, title string")
    header = titles([(1, " Die STRASSE "), (2, "Sea"), (3, None), (4, "Only here")])
    api = titles([(1, "die Straße"), (2, "The Sea"), (3, "T")])
    assert rows(cat.payload_header_mismatch(header, api)) == [(2, "Sea", "The Sea")]


@pytest.fixture()
def log(spark):
    asked = [("Sea reef", "and"), ("sea  REEF", "and"), ("sea", "or"), ("shore", "or"), ("  ", "or"), (None, "and")]
    return spark.createDataFrame([(n, *a) for n, a in enumerate(asked)], LOG)


def test_top_queries_and_completions_count_equal_searches_together(log):
    assert rows(query_log.top_queries(log, 2)) == [(1, "sea reef", 2), (2, "sea", 1)]
    got = {tuple(r) for r in query_log.query_completions(log, 2).collect()}
    assert {r for r in got if r[0] in ("s", "sea", "sea r", "sh")} == {
        ("s", 1, "sea reef", 2), ("s", 2, "sea", 1), ("sea", 1, "sea reef", 2), ("sea", 2, "sea", 1),
        ("sea r", 1, "sea reef", 2), ("sh", 1, "shore", 1),
    }


def test_searches_without_hits_and_terms_without_books(spark, log):
    postings = spark.createDataFrame([("sea", 1, 1), ("sea", 2, 5), ("reef", 3, 3)], POSTINGS)
    assert rows(se.zero_hit_queries(log, postings)) == [("sea reef", "and", 2), ("shore", "or", 1)]
    assert rows(se.search_term_coverage(log, postings)) == [("reef", 2, True, 1), ("sea", 3, True, 2), ("shore", 1, False, 0)]


def test_books_can_be_framed_by_other_markers(spark, scratch):
    own = Markers("<<body>>", "<<end>>")
    attempts = spark.createDataFrame(
        [(1, 1, 0, 200, T0, T0, "Title: T\n<<body>> river <<end>> footer"), (1, 2, 0, 200, T0, T0, "<<end>> x <<body>>")],
        "run_id long, book_id long, attempt int, http_status int, fetched_at timestamp, logged_at timestamp, raw_text string",
    )
    assert [r.check for r in ig.marker_check(attempts, own).orderBy("book_id").collect()] == ["ok", "marker_order"]
    assert [r.check for r in ig.marker_check(attempts).collect()] == ["missing_marker"] * 2
    assert [(r.book_id, r.header, r.body) for r in ig.split_books(attempts, own).collect()] == [(1, "Title: T", "river")]
    work = spark.createDataFrame([("1",), ("2",)], "raw_id string")
    run = jobs.ingest_run(spark, work, f"{scratch}/ledger", attempts, f"{scratch}/lake", markers=own)
    assert rows(run.ledger.select("raw_id", "status", "reason")) == [("1", "downloaded", None), ("2", "failed", "marker_order")]
