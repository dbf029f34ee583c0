"""Rules that ordinary tables seldom exercise. All texts and payloads are made up for the tests."""

import datetime as dt

from helpers import listing, one_column
from pyspark.sql import functions as F

from tomesearch.functions.paths import ingest_date, ingest_hour, utc_hour
from tomesearch.functions.payloads import payload_fields
from tomesearch.functions.text import casefold
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.sources import index_store
from tomesearch.sources.lake import decode_utf8, read_lake_files, scan_bodies
from tomesearch.sources.storage import write_batch
from tomesearch.streaming import jobs


def test_keys_are_utc_in_any_session(spark):
    at = dt.datetime(2026, 3, 1, 2, 54, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(at,)], "t timestamp")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = df.select(ingest_date(F.col("t")), ingest_hour(F.col("t")), F.unix_seconds(utc_hour(F.col("t")))).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert tuple(got) == ("20260301", "02", int(at.timestamp()) - 54 * 60)


def test_payloads_are_one_json_object(spark):
    cases = {
        '\n {"title":"T","authors":[{"name":"A"}],"languages":["en"]} \t': ("T", "A", "en"), '{"title":"T"} trailing': (None,) * 3,
        "{'title':'T'}": (None,) * 3, '{"title":5,"authors":[{}],"languages":[]}': (None,) * 3, '{"title":{"a":1}}': (None,) * 3,
        '{"title":"T"},{"title":"U"}': (None,) * 3, "[]": (None,) * 3, '{"title":"T"': (None,) * 3, '{"title":""}': ("", None, None),
        '{"title":"T","id":1,"id":2}': ("T", None, None), '{"title":"T"}]': (None,) * 3, '{"title":"T"}] [{}': (None,) * 3, "": (None,) * 3,
        '{"title":"T","title":"U","authors":[{"name":"A","x":1,"x":2}],"languages":[5,"en"]}': ("U", "A", None),
        '{"title":"T","authors":"A","languages":{"a":"en"}}': ("T", None, None), "null": (None,) * 3,
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    got = {r.p: (r.title, r.author, r.language) for r in df.select("p", *payload_fields(F.lit(200), F.col("p"))).collect()}
    assert got == cases


def test_case_folding_of_every_character(spark):
    texts = [chr(c) for c in range(0x1F000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(map(chr, range(c, c + 512))) for c in range(0x1F000, 0x110000, 512)] + ["Iıİ ΟΔΟΣ Strauß ẞ", ""]
    got = one_column(spark, "t", texts).select("t", casefold(F.col("t")).alias("f")).collect()
    assert [r for r in got if r.f != r.t.casefold()] == []
    assert one_column(spark, "t", [None]).select(casefold(F.col("t"))).first()[0] is None


def test_greek_sigma_and_replacement_characters(spark):
    df = one_column(spark, "t", ["ΟΔΟΣΑ"])
    assert df.where(casefold(F.col("t")).contains(casefold(F.lit("ΟΔΟΣ")))).count() == 1
    data = spark.createDataFrame([(bytearray(b"\x61\xff\xef\xbf\xbd\x62"),)], "c binary")
    assert data.select(decode_utf8(F.col("c"))).first()[0] == "a�b"


def test_largest_ids(spark, scratch):
    top = 2**63 - 1
    assert {r.raw_id for r in ig.id_range(spark, top - 2, top).collect()} == {str(top - i) for i in range(3)}
    postings = spark.createDataFrame([("sea", top, 2), ("sea", 5, 1)], index_store.POSTINGS_SCHEMA)
    index_store.write_term_index(postings, scratch)
    assert sorted(map(tuple, index_store.read_term_index(spark, scratch).collect())) == [("sea", 5, 1), ("sea", top, 2)]


def test_compaction_between_the_two_writes_of_a_batch_loses_nothing(spark, scratch):
    first = listing(spark, {"20260301/01/1_body.txt": "river stone"})
    second = listing(spark, {"20260301/02/2_body.txt": "river cloud"})
    handle = jobs.index_batch_handler(scratch)
    handle(first, 0)
    written = []

    def only_once(df, root, batch_id, partition_by=None):
        if written:
            raise RuntimeError("the job was lost here")
        written.append(root)
        return write_batch(df, root, batch_id, partition_by)

    whole, jobs.write_batch = jobs.write_batch, only_once
    try:
        handle(second, 1)
    except RuntimeError:
        pass
    finally:
        jobs.write_batch = whole
    jobs.compact_index(spark, scratch).collect()
    handle(second, 1)
    jobs.compact_index(spark, scratch).collect()
    want = ix.term_frequencies(scan_bodies(first.union(second)))
    row = lambda df: sorted((r.term, r.book_id, r.tf) for r in df.collect())
    assert row(jobs.current_index(spark, scratch)) == row(want) and len(row(want)) == 4


def test_a_lake_folder_is_read_from_storage(spark, tmp_path):
    folder = tmp_path / "book lake" / "20260301" / "05"
    folder.mkdir(parents=True)
    (folder / "7_body.txt").write_text("river river stone")
    (folder / "notes.md").write_text("no book")
    got = ix.term_frequencies(scan_bodies(read_lake_files(spark, str(tmp_path / "book lake"))))
    assert {(r.term, r.book_id, r.tf) for r in got.collect()} == {("river", 7, 2), ("stone", 7, 1)}
    assert read_lake_files(spark, str(tmp_path / "missing")).count() == 0
