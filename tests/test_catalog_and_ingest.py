"""Golden cases for catalog merges, payloads and the ledger."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tomesearch.operators import catalog as cat
from tomesearch.operators import ingest as ig
from tomesearch.functions.markers import END_MARKER, START_MARKER
from conftest import data_dir
from helpers import one_column, plan_steps
from tomesearch.sources.tables import read_table

CAT = "book_id long, title string, author string, language string, body_path string, extracted_at timestamp"
T = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _books(spark, rows):
    return spark.createDataFrame([(b, t, a, None, None, None) for b, t, a in rows], CAT)


def test_upsert_and_counts(spark):
    stored = _books(spark, [(1, "Tides", "Ames"), (2, "Reefs", "Bell")])
    incoming = spark.createDataFrame(
        [(2, "Reefs II", "Bell", None, None, None, "20250101/07/2_header.txt"),
         (3, "Storms", "Cole", None, None, None, "20250101/07/3_header.txt"),
         (2, "Reefs III", None, None, None, None, "20250101/14/2_header.txt")],
        CAT + ", path string",
    )
    batch = cat.latest_per_book(incoming)
    merged = cat.upsert(stored, batch)
    assert sorted((r.book_id, r.title, r.author) for r in merged.collect()) == [
        (1, "Tides", "Ames"), (2, "Reefs III", None), (3, "Storms", "Cole")]
    c = cat.upsert_counts(stored, batch).first()
    assert (c.operations, c.inserted, c.matched, c.modified) == (2, 1, 1, 1)
    again = cat.upsert(merged, batch)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert [r.book_id for r in cat.books_by_author(merged, "AME").collect()] == [1]
    assert cat.books_by_author(merged, "%").count() == 0
    assert cat.paths_by_title(merged, "_").count() == 0


def test_payload_fields(spark):
    rows = [
        (1, 200, '{"title":"T","authors":[{"name":"A"},{"name":"B"}],"languages":["en","fr"]}'),
        (2, 200, '{"title":"T","authors":[],"languages":null}'),
        (3, 200, '{"title":"T","authors":[{}]}'),
        (4, 200, "[]"),
        (5, 200, "{oops"),
        (6, 200, '{"title":"T","authors":['),
        (7, 404, '{"title":"T"}'),
        (8, None, None),
        (9, 200, '{"title":"caf\\u00e9 \\"x\\"","authors":[{"name":"\\u00c5"}]}'),
    ]
    df = spark.createDataFrame(rows, "book_id long, http_status int, payload string")
    got = {r.book_id: (r.title, r.author, r.language) for r in cat.payload_fields(df).collect()}
    assert got == {
        1: ("T", "A", "en"), 2: ("T", None, None), 3: ("T", None, None), 4: (None, None, None),
        5: (None, None, None), 6: (None, None, None), 7: (None, None, None), 8: (None, None, None),
        9: ('café "x"', "Å", None),
    }


def test_catalog_from_payloads_keeps_every_id(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "book_id long")
    pay = spark.createDataFrame(
        [(1, 200, '{"title":"Old"}', T - dt.timedelta(days=1)), (1, 200, '{"title":"New"}', T),
         (2, 502, "Bad gateway", T)],
        "book_id long, http_status int, payload string, fetched_at timestamp",
    )
    got = {r.book_id: r.title for r in cat.catalog_from_payloads(ids, pay).collect()}
    assert got == {1: "New", 2: None, 3: None}


def test_ledger_pending_and_summary(spark):
    work = spark.createDataFrame([(x,) for x in ["1", " 2 ", "", "3", "4", "4", "abc", "001", "5"]], "raw_id string")
    ledger = spark.createDataFrame([("1", "downloaded", None), ("2", "failed", "http 404")], "raw_id string, status string, reason string")
    s = ig.ledger_summary(work, ledger).first()
    assert (s.total, s.downloaded, s.failed) == (9, 1, 1)
    assert sorted(r.book_id for r in ig.pending_ids(work, ledger).collect()) == [3, 4, 5]
    assert [r.raw_id for r in ig.invalid_lines(work).collect()] == ["abc"]


def test_ingest_outcomes_with_retries(spark):
    ok = f"Title: X\n{START_MARKER} X ***\nbody\n{END_MARKER}\nfooter"
    t0 = dt.datetime(2026, 3, 1, 5, tzinfo=dt.timezone.utc)
    rows = [
        (1, 3, 0, 200, t0, ok),
        (1, 4, 0, 500, t0, None), (1, 4, 1, 200, t0, "no markers"), (1, 4, 2, 200, t0 + dt.timedelta(hours=2), ok),
        (1, 5, 0, 404, t0, "nf"), (1, 5, 1, 404, t0, "nf"), (1, 5, 2, 404, t0, "nf"), (1, 5, 3, 200, t0, ok),
        (1, 5, 3, 200, t0, ok),
    ]
    att = spark.createDataFrame(rows, "run_id long, book_id long, attempt int, http_status int, fetched_at timestamp, raw_text string")
    out = {r.book_id: r for r in ig.ingest_outcomes(att, 2).collect()}
    assert (out[3].downloaded, out[3].attempt) == (True, 0)
    assert (out[4].downloaded, out[4].attempt) == (True, 2)
    assert (out[5].downloaded, out[5].attempts) == (False, 4)
    pending = spark.createDataFrame([(3,), (4,), (5,), (6,)], "book_id long")
    dec = {r.book_id: r for r in ig.ingest_decisions(pending, att, 2).collect()}
    assert (dec[4].status, dec[4].header, dec[4].body, dec[4].ingest_date, dec[4].ingest_hour) == (
        "downloaded", "Title: X", "X ***\nbody", "20260301", "07")
    assert dec[5].status == "failed" and dec[5].body is None
    assert dec[6].status == "failed"


def test_null_report_counts_missing_and_blank(spark):
    rows = spark.createDataFrame([(1, "", None, "en"), (2, None, None, "")], "book_id long, title string, author string, language string")
    got = {r.field: (r.missing, r.blank, r.total) for r in cat.catalog_null_report(rows).collect()}
    assert got == {"title": (1, 1, 2), "author": (2, 0, 2), "language": (0, 1, 2)}


def test_language_and_author_keys(spark):
    books = spark.createDataFrame(
        [(1, " English", "AMES, BO"), (2, "english", "Ames, Bo"), (3, "en", None), (4, None, "Bo Ames")],
        "book_id long, language string, author string",
    )
    langs = {r.language: (r.books, r.spellings) for r in cat.language_counts(books).collect()}
    assert langs == {"english": (2, 2), "en": (1, 1), None: (1, 0)}
    authors = {r.author_key: (r.display, r.books) for r in cat.author_book_counts(books).collect()}
    assert authors == {"ames, bo": ("AMES, BO", 2), "bo ames": ("Bo Ames", 1)}


def test_marker_reason_for_failures(spark):
    att = spark.createDataFrame(
        [(1, 7, 0, None, dt.datetime(2026, 3, 1), None), (1, 7, 1, 503, dt.datetime(2026, 3, 2), "busy")],
        "run_id long, book_id long, attempt int, http_status int, fetched_at timestamp, raw_text string",
    )
    assert ig.failure_reason(att).filter(F.col("book_id") == 7).first().reason == "http 503"


def test_id_range_is_inclusive_and_checks_bounds(spark):
    got = [r.raw_id for r in ig.id_range(spark, 5, 9, num_partitions=3).collect()]
    assert sorted(got, key=int) == [str(i) for i in range(5, 10)]
    assert [r.raw_id for r in ig.id_range(spark, 7, 7).collect()] == ["7"]
    with pytest.raises(ValueError):
        ig.id_range(spark, 9, 5)


def test_unfinished_range_leaves_out_ledger_ids(spark):
    # Odd lines on purpose: blanks, padding, a non-integer, a far id and a repeat.
    ledger = one_column(spark, "raw_id", [" 12 ", "", "x7", "14", "12", "\t9\n", "9990001"])
    got = {r.raw_id for r in ig.unfinished_range(spark, ledger, 8, 14).collect()}
    assert got == {"8", "10", "11", "13"}


def test_texts_of_failed_attempts_cross_no_shuffle(spark):
    attempts = read_table(spark, data_dir("sf0.001"), "fetch_attempts")
    decisions = spark.createDataFrame([(1, "failed")], "book_id long, status string")
    work = one_column(spark, "raw_id", ["1"])
    for df in (
        ig.ingest_outcomes(attempts), ig.failure_reason(attempts), ig.stuck_books(attempts),
        ig.ledger_lines_for(decisions, work, attempts),
    ):
        shuffles = plan_steps(df, "Exchange")
        assert shuffles and not [step for step in shuffles if "raw_text" in step]


def test_id_range_spreads_a_long_span_over_tasks(spark):
    df = ig.id_range(spark, 1, 3 * ig.IDS_PER_TASK)
    assert df.rdd.getNumPartitions() >= 3


def test_reconciled_rows_prefer_headers_and_name_their_source(spark):
    headers = spark.createDataFrame([(1, "Tides", " ", None, "p", T), (2, None, "Bell", "English", "q", T)], CAT)
    api = spark.createDataFrame(
        [(1, "Other", "Ames", None), (3, "Reefs", None, "en")], "book_id long, title string, author string, language string"
    )
    got = {r.book_id: r for r in cat.metadata_reconcile(headers, api).collect()}
    assert (got[1].title, got[1].source_title, got[1].author, got[1].source_author) == ("Tides", "header", "Ames", "api")
    assert (got[1].language, got[1].source_language, got[1].body_path) == (None, None, "p")
    assert (got[2].title, got[2].author, got[3].title, got[3].source_language) == (None, "Bell", "Reefs", "api")


def test_run_report_and_stuck_books_count_copies_once(spark):
    text = f"h{START_MARKER}b{END_MARKER}"
    tries = [(1, 7, 0, 503, T, None), (1, 7, 0, 503, T, None), (1, 7, 1, None, T, None), (2, 7, 0, 200, T, text), (1, 8, 3, 200, T, text)]
    attempts = spark.createDataFrame(
        tries, "run_id long, book_id long, attempt int, http_status int, fetched_at timestamp, raw_text string"
    )
    report = {r.run_id: (r.books, r.downloaded, r.failed, r.attempts) for r in ig.crawler_run_report(attempts).collect()}
    assert report == {1: (2, 0, 2, 3), 2: (1, 1, 0, 1)}
    (stuck,) = ig.stuck_books(attempts, min_failures=2).collect()
    assert (stuck.book_id, stuck.failures, stuck.runs, stuck.ever_ok) == (7, 2, 2, True)
