"""Golden index and search cases, and properties of search on the real tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import listing
from tomesearch.operators import index as ix
from tomesearch.operators import search as se
from tomesearch.plans import queries
from tomesearch.sources.lake import scan_bodies

BODIES = {
    "20250101/07/1_body.txt": "The sea, the SEA! An adventure.",
    "20250101/07/2_body.txt": "Adventure at sea: ocean, ocean, ocean.",
    "20250101/07/3_body.txt": "Ocean adventure",
    "20250102/14/3_body.txt": "Ocean storm",
    "20250102/14/4_body.txt": "I a of the",
    "20250102/14/10_body.txt": "Sea adventure; don't panic 42",
    "20250102/14/notes_body.txt": "sea",
}

EXPECTED_INDEX = {
    "42": {10: 1}, "adventure": {1: 1, 2: 1, 3: 1, 10: 1}, "don't": {10: 1},
    "ocean": {2: 3, 3: 2}, "panic": {10: 1}, "sea": {1: 2, 2: 1, 10: 1}, "storm": {3: 1},
}

QUERIES = [
    (1, "sea adventure", "and", [(1, 3), (2, 2), (10, 2)]),
    (2, "sea ocean", "or", [(2, 4), (1, 2), (3, 2), (10, 1)]),
    (3, "sea ocean", "xor", [(2, 4)]),
    (4, "sea sea ocean", "or", [(2, 5), (1, 4), (3, 2), (10, 2)]),
    (5, "the sea", "and", []),
    (6, "the sea", "or", [(1, 2), (2, 1), (10, 1)]),
    (7, "sea,", "and", []),
    (8, "ADVENTURE", "and", [(1, 1), (2, 1), (3, 1), (10, 1)]),
    (9, "  Sea  ADVENTURE ", " or", [(1, 3), (2, 2), (10, 2)]),
    (10, "sea ocean", "OR", [(2, 4), (1, 2), (3, 2), (10, 1)]),
    (11, "sea ocean", None, [(2, 4)]),
]


@pytest.fixture(scope="module")
def lake(spark):
    bodies = scan_bodies(listing(spark, BODIES))
    return bodies, ix.term_frequencies(bodies)


@pytest.fixture(scope="module")
def log(spark):
    rows = [(qid, q, op, None, None) for qid, q, op, _ in QUERIES]
    rows += [(100, "   ", "and", None, None), (101, None, "or", None, None)]
    return spark.createDataFrame(rows, "query_id long, q string, op string, author string, lang string")


def test_index_of_golden_lake(spark, lake):
    bodies, postings = lake
    got = {}
    for r in postings.collect():
        got.setdefault(r.term, {})[r.book_id] = r.tf
    assert got == EXPECTED_INDEX
    stats = ix.index_stats(bodies, postings).first()
    assert (stats.processed_docs, stats.terms, stats.postings) == (6, 7, 13)
    assert sorted(r.book_id for r in ix.indexed_ids(bodies).collect()) == [1, 2, 3, 4, 10]


def test_ranked_hits(spark, lake, log):
    _, postings = lake
    top = se.search_top_k(log, postings).collect()
    got = {}
    for r in sorted(top, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.book_id, r.score))
    for qid, _, _, want in QUERIES:
        assert got.get(qid, []) == want, qid
    assert 100 not in got and 101 not in got


def test_response_has_error_rows_and_zero_hit_rows(spark, lake, log):
    _, postings = lake
    books = spark.createDataFrame([(1, "Tides", "Ames", "en")], "book_id long, title string, author string, language string")
    resp = {r.query_id: r for r in se.search_response(log, postings, books).collect()}
    assert resp[100].error == "blank query" and resp[100]["count"] == 0 and resp[100].docs == []
    assert resp[101].error == "blank query"
    assert resp[5]["count"] == 0 and resp[5].error is None
    first = resp[1].docs
    assert [d.id for d in first] == [1, 2, 10]
    assert (first[0].title, first[0].author, first[0].lang) == ("Tides", "Ames", "en")
    assert first[1].title is None  # a hit without a catalog row stays


def test_blank_single_query_is_an_error(spark, lake):
    with pytest.raises(ValueError):
        se.search_one(lake[1], None, "  ")


def test_single_search_equals_batch(spark, lake, log):
    _, postings = lake
    one = [(r.book_id, r.score) for r in se.search_one(postings, None, "sea sea ocean", "or").orderBy("rank").collect()]
    assert one == QUERIES[3][3]


def test_cut_at_fifty_with_ascending_id_ties(spark):
    files = {f"20250101/07/{i}_body.txt": "lantern harbor" for i in range(1, 61)}
    postings = ix.term_frequencies(scan_bodies(listing(spark, files)))
    log = spark.createDataFrame([(1, "lantern", "and")], "query_id long, q string, op string")
    hits = se.search_top_k(log, postings).orderBy("rank").collect()
    assert [r.book_id for r in hits] == list(range(1, 51))
    assert [r.rank for r in hits] == list(range(1, 51))


def test_filters_only_apply_when_asked(spark, lake):
    _, postings = lake
    books = spark.createDataFrame(
        [(1, "A", "Ames", "en"), (2, "B", "Bell", "EN"), (10, "C", None, "fr")],
        "book_id long, title string, author string, language string",
    )
    log = spark.createDataFrame(
        [(1, "sea", "and", "AME", None), (2, "sea", "and", None, "en"), (3, "sea", "and", None, None)],
        "query_id long, q string, op string, author string, lang string",
    )
    plain = se.search_batch(log, postings, books)
    assert plain.filter("query_id = 1").count() == 3  # plain search ignores author
    filtered = {}
    for r in se.search_filtered(log, postings, books).collect():
        filtered.setdefault(r.query_id, set()).add(r.book_id)
    assert filtered == {1: {1}, 2: {1, 2}, 3: {1, 2, 10}}


def test_and_is_subset_of_or_with_equal_scores(spark):
    d = data_dir("sf0.001")
    ands = {(r.query_id, r.book_id): r.score for r in queries.search_and(spark, d).collect()}
    ors = {(r.query_id, r.book_id): r.score for r in queries.search_or(spark, d).collect()}
    assert ands and all(ors.get(k) == v for k, v in ands.items())


def test_sum_of_tf_equals_kept_tokens(spark):
    d = data_dir("sf0.001")
    total = queries.term_frequencies(spark, d).agg(F.sum("tf")).first()[0]
    assert total == queries.corpus_terms(spark, d).count()


def test_partition_count_does_not_change_results(spark):
    d = data_dir("sf0.001")
    base = sorted(queries.search_batch(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(queries.search_batch(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_search_over_a_stored_snapshot_counts_copies_once(spark):
    snapshot = spark.createDataFrame(
        [("sea", 1, 2), ("sea", 1, 2), ("sea", 2, 1), ("ocean", 2, 3), ("ocean", 2, 3), ("storm", 3, 1)],
        "term string, book_id long, tf long",
    )
    log = spark.createDataFrame(
        [(1, "sea ocean", "or"), (2, "sea ocean", "and"), (3, " ", "or")], "query_id long, q string, op string"
    )
    got = sorted(tuple(r) for r in se.search_top_k(log, ix.stored_postings(snapshot)).collect())
    assert got == [(1, 1, 2, 4), (1, 2, 1, 2), (2, 1, 2, 4)]
