"""Golden cases for the book-copy report and the hourly signature-reuse report."""

import datetime as dt

from helpers import listing
from tomesearch.operators import lake_reports as lr
from tomesearch.operators import query_log as ql
from tomesearch.sources.lake import scan_bodies

CAT = "book_id long, title string, author string, language string, body_path string, extracted_at timestamp"
LOG = "query_id long, q string, op string, author string, lang string, asked_at timestamp"


def test_book_copies_reports_books_in_several_hours(spark):
    files = listing(spark, {
        "20250101/07/1_body.txt": "same text",
        "20250102/09/1_body.txt": "same text",
        "20250101/07/2_body.txt": "first",
        "20250103/10/2_body.txt": "second",
        "20250104/00/2_body.txt": "second",
        "20250101/07/3_body.txt": "only once",
        # Two names for one book in one hour are copies but one hour.
        "20250105/05/4_body.txt": "x",
        "20250105/05/04_body.txt": "y",
        "20250101/07/1_header.txt": "Title: One",
    })
    catalog = spark.createDataFrame([
        (1, "One", None, None, "20250102/09/1_body.txt", None),
        (2, "Two", None, None, "20250101/07/2_body.txt", None),
    ], CAT)
    got = {r.book_id: r for r in lr.book_copies(scan_bodies(files), catalog).collect()}
    assert sorted(got) == [1, 2]
    one, two = got[1], got[2]
    assert (one.copies, one.hours, one.texts, one.texts_differ) == (2, 2, 1, False)
    assert (one.first_path, one.latest_path, one.catalog_is_latest) == (
        "20250101/07/1_body.txt", "20250102/09/1_body.txt", True)
    assert (two.copies, two.hours, two.texts, two.texts_differ) == (3, 3, 2, True)
    assert (two.catalog_path, two.catalog_is_latest) == ("20250101/07/2_body.txt", False)


def test_book_copies_without_catalog_row(spark):
    files = listing(spark, {"20250101/07/5_body.txt": "a", "20250101/08/5_body.txt": "a"})
    empty = spark.createDataFrame([], CAT)
    (row,) = lr.book_copies(scan_bodies(files), empty).collect()
    assert (row.book_id, row.catalog_path, row.catalog_is_latest) == (5, None, False)


def test_signature_reuse_counts_repeats_per_hour(spark):
    h1 = dt.datetime(2026, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    h2 = dt.datetime(2026, 3, 1, 11, 59, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([
        (1, "sea ocean", "or", None, None, h1),
        (2, "  OCEAN sea ", "OR", None, None, h1),  # same words and mode: one signature
        (3, "sea ocean", "and", None, None, h1),    # other mode: another signature
        (4, "   ", "or", None, None, h1),            # blank
        (5, None, None, None, None, h1),             # blank
        (6, "sea ocean", "or", None, None, h2),     # a new hour starts afresh
        (7, "", "and", None, None, h2),
    ], LOG)
    got = {r.hour_start.replace(tzinfo=None): r for r in ql.signature_reuse_hourly(log).collect()}
    a = got[dt.datetime(2026, 3, 1, 10)]
    b = got[dt.datetime(2026, 3, 1, 11)]
    assert (a.searches, a.blank, a.signatures, a.reused) == (5, 2, 2, 1)
    assert abs(a.reuse_share - 1 / 3) < 1e-12
    assert (b.searches, b.blank, b.signatures, b.reused, b.reuse_share) == (2, 1, 1, 0, 0.0)


def test_signature_reuse_share_is_null_for_an_hour_of_blanks(spark):
    t = dt.datetime(2026, 3, 2, 3, 0, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(1, " ", "or", None, None, t)], LOG)
    (row,) = ql.signature_reuse_hourly(log).collect()
    assert (row.searches, row.blank, row.signatures, row.reused, row.reuse_share) == (1, 1, 0, 0, None)
