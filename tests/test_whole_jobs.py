"""Golden cases for whole jobs: folder import, full refresh, clean-up, phrases and the catalog's relational copy."""

import datetime as dt
import os

import pytest
from helpers import listing, plan_steps
from pyspark.sql import functions as F
from tomesearch.functions.text import UNICODE_TOKEN_PATTERN
from tomesearch.operators import index as ix
from tomesearch.operators import search as se
from tomesearch.plans import jobs
from tomesearch.sources.lake import read_lake_files, scan_bodies

LOG = "query_id long, q string, op string"


def test_folder_import_keeps_empty_files_and_the_greatest_path(spark, scratch):
    files = {"20260301/07/7_body.txt": "River stone river", "20260301/07/07_body.txt": "older", "20260301/07/8_header.txt": "Title: T",
             "20260302/00/9_body.txt": "", "20260302/00/notes.txt": "no book"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/my lake/{name}"), exist_ok=True)
        with open(f"{scratch}/my lake/{name}", "w") as out:
            out.write(text)
    got = jobs.lake_import(spark, f"{scratch}/my lake", f"{scratch}/out")
    assert sorted((r.book_id, r.header, r.body, r.path) for r in got.collect()) == [
        (7, None, "River stone river", "20260301/07/7_body.txt"),
        (8, "Title: T", None, "20260301/07/8_body.txt"),
        (9, None, "", "20260302/00/9_body.txt"),
    ]
    postings = ix.term_frequencies(scan_bodies(read_lake_files(spark, f"{scratch}/my lake")))
    assert sorted(map(tuple, postings.collect())) == [("older", 7, 1), ("river", 7, 2), ("stone", 7, 1)]
    assert jobs.lake_import(spark, f"{scratch}/none", f"{scratch}/out2").count() == 0


def test_custom_tokens_keep_other_scripts_and_stop_words(spark):
    bodies = scan_bodies(listing(spark, {"20260301/07/1_body.txt": "The Café, ΟΔΟΣ x"}))
    got = {r.term for r in ix.term_frequencies(bodies, UNICODE_TOKEN_PATTERN, ()).collect()}
    assert got == {"the", "café", "οδος"}


def test_search_reads_the_postings_once(spark):
    postings = spark.range(6).selectExpr("'sea' as term", f"id * 100000 as book_id", "id + 1 as tf")
    log = spark.createDataFrame([(1, "sea", "and"), (2, "sea reef", "and"), (3, "sea reef", "or"), (4, None, "or")], LOG)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = se.search_matches(log, postings)
        assert not plan_steps(got, "Range")  # only the stored postings are read
        assert sorted({(r.query_id, r.book_id // 100000, r.score) for r in got.collect()}) == [
            (q, i, i + 1) for q in (1, 3) for i in range(6)
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in se.blank_query_errors(log).collect()] == [(4, "blank query")]


def test_small_files_share_tasks(spark, scratch):
    os.makedirs(f"{scratch}/lake/20260301/00")
    for i in range(600):
        with open(f"{scratch}/lake/20260301/00/{i}_body.txt", "w") as out:
            out.write("sea" if i else "")
    files = read_lake_files(spark, f"{scratch}/lake")
    assert files.count() == 600 and files.filter("length = 0").count() == 1
    tasks = files.filter("length > 0").select("content", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() <= spark.sparkContext.defaultParallelism
