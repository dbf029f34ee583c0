"""Round trips through the stores, and streams with stops and restarts against batch results."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import listing, plan_steps
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.plans import jobs
from tomesearch.sources import index_store, lake_store, ledger_store
from tomesearch.sources.lake import scan_bodies
from tomesearch.sources.storage import latest_compaction, read_batches, write_batch
from tomesearch.sources.tables import read_table, table_path
from tomesearch.streaming import jobs as sj


def _postings(spark, rows):
    return spark.createDataFrame(rows, "term string, book_id long, tf long")


def test_index_layouts_read_back_equal(spark, scratch):
    postings = ix.term_frequencies(scan_bodies(read_table(spark, data_dir("sf0.001"), "lake_files")))
    want = sorted(postings.collect())
    index_store.write_json_index(postings, f"{scratch}/json", chunk_size=7)
    index_store.write_prefix_index(postings, f"{scratch}/prefix")
    index_store.write_term_index(postings, f"{scratch}/terms", chunk_size=7)
    assert sorted(index_store.read_json_index(spark, f"{scratch}/json").collect()) == want
    prefixed = index_store.read_prefix_index(spark, f"{scratch}/prefix")
    assert sorted(prefixed.drop("prefix").select("term", "book_id", "tf").collect()) == want
    assert prefixed.filter(F.substring("term", 1, 1) != F.col("prefix")).count() == 0
    assert sorted(index_store.read_term_index(spark, f"{scratch}/terms").collect()) == want
    lines = spark.read.text(f"{scratch}/json/v=*").select(
        F.explode(F.from_json("value", index_store.JSON_INDEX_TYPE)).alias("term", "ids")
    )
    assert lines.filter(F.size("ids") > 7).count() == 0
    # Rows hold one id range seven wide, so never more than seven ids.
    rows = spark.read.parquet(f"{scratch}/terms/v=*")
    assert rows.filter(F.size("postings") > 7).count() == 0
    ranges = rows.select("chunk", F.explode(F.map_keys("postings")).alias("id"))
    assert ranges.filter(F.floor(F.col("id").cast("long") / 7) != F.col("chunk")).count() == 0


def test_prefix_partitions_for_apostrophe_and_digits(spark, scratch):
    p = _postings(spark, [("'tis", 1, 1), ("42", 1, 2), ("07", 2, 1), ("sea", 3, 1)])
    index_store.write_prefix_index(p, f"{scratch}/prefix", partitions=2)
    back = index_store.read_prefix_index(spark, f"{scratch}/prefix")
    assert sorted((r.prefix, r.term) for r in back.collect()) == [("'", "'tis"), ("0", "07"), ("4", "42"), ("s", "sea")]
    hit = ix.term_lookup(back, "07")
    assert [r.book_id for r in hit.collect()] == [2]


def test_json_index_replace_and_per_term_upsert(spark, scratch):
    old = _postings(spark, [("sea", 1, 2), ("sea", 2, 1), ("reef", 2, 1)])
    new = _postings(spark, [("sea", 3, 1)])
    index_store.write_json_index(old, f"{scratch}/json")
    index_store.write_json_index(new, f"{scratch}/json")
    assert sorted(tuple(r) for r in index_store.read_json_index(spark, f"{scratch}/json").collect()) == [("sea", 3, 1)]
    merged = ix.merge_terms(old, new)
    assert sorted(tuple(r) for r in merged.collect()) == [("reef", 2, 1), ("sea", 3, 1)]
    assert sorted(ix.merge_terms(merged, new).collect()) == sorted(merged.collect())


def test_missing_json_index_is_empty(spark, scratch):
    assert index_store.read_json_index(spark, f"{scratch}/none").count() == 0


def test_lake_append_replaces_only_the_same_hour(spark, scratch):
    rows = "book_id long, header string, body string, ingest_date string, ingest_hour string"
    first = spark.createDataFrame([(1, "h", "old", "20260301", "07"), (1, "h", "keep", "20260302", "07")], rows)
    second = spark.createDataFrame([(1, "h2", "new", "20260301", "07")], rows)
    lake_store.append_lake(first, f"{scratch}/lake")
    lake_store.append_lake(second, f"{scratch}/lake")
    got = sorted((r.ingest_date, r.body, r.path) for r in lake_store.read_lake(spark, f"{scratch}/lake").collect())
    assert got == [("20260301", "new", "20260301/07/1_body.txt"), ("20260302", "keep", "20260302/07/1_body.txt")]


def test_ingest_run_then_rerun_finds_nothing_pending(spark, scratch):
    d = data_dir("odd")
    ledger_root = f"{scratch}/ledger"
    ledger_store.append_ledger(read_table(spark, d, "ledger_lines"), ledger_root)
    work, att = read_table(spark, d, "work_list"), read_table(spark, d, "fetch_attempts")
    run = jobs.ingest_run(spark, work, ledger_root, att, f"{scratch}/lake")
    assert run.decisions.count() > 0
    assert ig.pending_ids(work, ledger_store.read_ledger(spark, ledger_root)).count() == 0
    again = jobs.ingest_run(spark, work, ledger_root, att, f"{scratch}/lake")
    assert again.decisions.count() == 0
    old = read_table(spark, d, "ledger_lines").count()
    assert again.ledger.count() == old + run.decisions.count() + ig.invalid_lines(work).count()


def test_write_batch_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert write_batch(df, f"{scratch}/log", 0)
    assert not write_batch(df, f"{scratch}/log", 0)
    assert read_batches(spark, f"{scratch}/log", "k long, v string").count() == 1


def _split_by(spark, d, table, order_col, parts, out):
    """Write a table as several files in order of one column, like arriving batches."""
    rows = pq.read_table(table_path(d, table)).sort_by(order_col)
    n = rows.num_rows
    os.makedirs(out, exist_ok=True)
    cuts = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(rows.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{out}/part-{i:03d}.parquet")
    return [f"{out}/part-{i:03d}.parquet" for i in range(parts)]


def test_incremental_index_with_restart_equals_rebuild(spark, scratch):
    d = data_dir("odd")
    files = _split_by(spark, d, "lake_files", "path", 4, f"{scratch}/src_all")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for f in files[:2]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    sj.incremental_index(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    got = sj.incremental_index(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    want = ix.term_frequencies(scan_bodies(read_table(spark, d, "lake_files")))
    assert sorted(got.collect()) == sorted(want.collect())
    ids = sorted(r.book_id for r in sj.current_indexed_ids(spark, f"{scratch}/out").collect())
    assert ids == sorted(r.book_id for r in ix.indexed_ids(scan_bodies(read_table(spark, d, "lake_files"))).collect())


def test_index_batch_counts_few_whole_files_in_each_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(sj, "COUNT_BYTES", 100, raising=False)
    texts = {f"20260301/07/{i}_body.txt": f"sea sea reef word{i} word{i + 1}" for i in range(40)}
    files = listing(spark, texts | {"20260302/07/3_body.txt": "sea", "20260301/07/99_body.txt": ""})
    sj.index_batch_handler(scratch)(files.unionByName(files.limit(1)), 0)  # one file comes twice
    stored = read_batches(spark, f"{scratch}/postings", sj.FILE_POSTINGS_SCHEMA).select("path", F.input_file_name().alias("part"))
    parts = [r.part for r in stored.distinct().collect()]
    assert len(parts) == 41 and 5 < len(set(parts)) <= 15
    got = sj.current_index(spark, scratch)
    assert sorted(got.collect()) == sorted(ix.term_frequencies(scan_bodies(files.unionByName(files.limit(1)))).collect())
    assert plan_steps(got, "Union")  # only books of several files are added up


def test_incremental_ingest_with_restart_equals_batch(spark, scratch):
    d = data_dir("odd")
    files = _split_by(spark, d, "fetch_attempts", "logged_at", 3, f"{scratch}/src_all")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    work, ledger = read_table(spark, d, "work_list"), read_table(spark, d, "ledger_lines")
    os.link(files[0], f"{landing}/{os.path.basename(files[0])}")
    sj.incremental_ingest(spark, landing, work, ledger, f"{scratch}/out", max_files_per_trigger=1)
    # The ledger log is folded between two batches; a second call finds nothing new.
    assert sj.compact_ledger(spark, f"{scratch}/out") == sj.compact_ledger(spark, f"{scratch}/out") == 0
    for f in files[1:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    got = sj.incremental_ingest(spark, landing, work, ledger, f"{scratch}/out", max_files_per_trigger=1)
    att = read_table(spark, d, "fetch_attempts")
    want = ig.ingest_decisions(ig.pending_ids(work, ledger), att, order=ig.BY_ARRIVAL).join(att.select("book_id").distinct(), "book_id", "left_semi")
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.groupBy("book_id").count().filter("count > 1").count() == 0
    # A replayed batch and a last compaction change nothing.
    replay = spark.read.parquet(files[1])
    sj.ingest_batch_handler(work, ledger, f"{scratch}/out")(replay, 1)
    assert sj.compact_ledger(spark, f"{scratch}/out") == 2
    assert sorted(sj.ingest_stream_result(spark, f"{scratch}/out").collect()) == sorted(want.collect())


def test_a_batch_reads_the_shelves_of_its_ids_and_the_log_gets_compacted(spark, scratch):
    work = spark.createDataFrame([(str(i),) for i in (5, 6, 700_005, 700_006)], "raw_id string")
    ledger = spark.createDataFrame([], "raw_id string, status string, reason string")
    handle = sj.ingest_batch_handler(work, ledger, scratch, compact_every=2)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for batch_id, book in enumerate((5, 700_005, 6, 700_006, 5)):
        handle(spark.createDataFrame([(1, book, 0, 404, at, at, "gone")], sj.ATTEMPTS_SCHEMA), batch_id)
    _, through = latest_compaction(spark, f"{scratch}/ledger_compacted")
    assert through == 3
    assert sorted(map(tuple, sj.decided_ids(spark, scratch).collect())) == [(i, "failed") for i in (5, 6, 700_005, 700_006)]
    some = sj.decided_ids(spark, scratch, [7])
    assert sorted(r.book_id for r in some.collect()) == [700_005, 700_006]
    scans = plan_steps(some, "Scan parquet ")
    assert scans and all("PartitionFilters" in s and "shelf" in s.split("PartitionFilters")[1] for s in scans)


def test_status_and_volume_streams_match_batch(spark, scratch):
    d = data_dir("odd")
    att_files = _split_by(spark, d, "fetch_attempts", "logged_at", 3, f"{scratch}/att")
    got = sj.fetch_status_hourly(spark, f"{scratch}/att", f"{scratch}/status", max_files_per_trigger=1)
    want = ig.fetch_status_hourly(ig.fetch_status_rows(read_table(spark, d, "fetch_attempts")))
    assert len(att_files) == 3 and sorted(got.collect()) == sorted(want.collect())
    _split_by(spark, d, "search_log", "asked_at", 3, f"{scratch}/log")
    vol = sj.query_volume_hourly(spark, f"{scratch}/log", f"{scratch}/vol", max_files_per_trigger=1)
    log = read_table(spark, d, "search_log")
    assert vol.agg(F.sum("searches")).first()[0] == log.count()


def test_compaction_keeps_the_index_equal_to_a_rebuild(spark, scratch):
    d = data_dir("odd")
    files = _split_by(spark, d, "lake_files", "path", 4, f"{scratch}/src_all")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    lake = read_table(spark, d, "lake_files")

    def rebuild(listing):
        return sorted(ix.term_frequencies(scan_bodies(listing)).collect())

    for f in files[:2]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    sj.incremental_index(spark, landing, out, max_files_per_trigger=1)
    first = sj.compact_index(spark, out).first()
    assert first.through_batch == 1 and first.snapshot is not None
    # Nothing new since the last compaction: nothing is written.
    again = sj.compact_index(spark, out).first()
    assert (again.through_batch, again.snapshot) == (1, None)

    for f in files[2:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    got = sj.incremental_index(spark, landing, out, max_files_per_trigger=1)
    assert sorted(got.collect()) == rebuild(lake)

    # A body file delivered again with other text replaces its compacted rows.
    body = lake.filter(F.col("path").endswith("_body.txt")).orderBy("path").limit(1)
    changed = body.withColumn("content", F.encode(F.lit("Brand new harbor words harbor"), "UTF-8"))
    changed.coalesce(1).write.parquet(f"{scratch}/redelivered")
    (part,) = [p for p in os.listdir(f"{scratch}/redelivered") if p.endswith(".parquet")]
    os.link(f"{scratch}/redelivered/{part}", f"{landing}/part-999.parquet")
    assert sj.compact_index(spark, out).first().through_batch == 3
    got = sj.incremental_index(spark, landing, out, max_files_per_trigger=1)
    want_lake = lake.join(changed.select("path"), "path", "left_anti").unionByName(changed)
    assert sorted(got.collect()) == rebuild(want_lake)
    assert sj.compact_index(spark, out).first().through_batch == 4
    assert sorted(sj.current_index(spark, out).collect()) == rebuild(want_lake)


def _books_of_hours(spark):
    """Twenty books in each of four hours, in eight tasks."""
    rows = [(i, "header", "body", "20260301", f"{i % 4:02d}") for i in range(80)]
    return spark.createDataFrame(rows, "book_id long, header string, body string, ingest_date string, ingest_hour string").repartition(8)


def test_each_hour_gets_one_file(spark, scratch):
    lake_store.append_lake(_books_of_hours(spark), f"{scratch}/lake")
    assert len(lake_store.read_lake(spark, f"{scratch}/lake").inputFiles()) == 4


def test_each_hour_of_a_stream_batch_gets_one_file(spark, scratch):
    write_batch(_books_of_hours(spark), f"{scratch}/lake", 0, ["ingest_date", "ingest_hour"])
    assert len(read_batches(spark, f"{scratch}/lake", sj.INGEST_LAKE_SCHEMA).inputFiles()) == 4


def test_widest_folders_hold_only_wanted_hours():
    hours = ["r/v=1/d=1/h=1", "r/v=1/d=1/h=2", "r/v=1/d=2/h=1", "r/v=1/d=2/h=2", "r/v=2/d=1/h=2"]
    assert lake_store.widest_folders(hours, hours) == ["r/v=1", "r/v=2"]
    current = [h for h in hours if h != "r/v=1/d=1/h=2"]
    assert lake_store.widest_folders(current, hours) == ["r/v=1/d=1/h=1", "r/v=1/d=2", "r/v=2"]


def test_postings_are_not_joined_after_compaction(spark, scratch):
    sj.incremental_index(spark, table_path(data_dir("sf0.001"), "lake_files") + "*", scratch)
    before = sj.current_file_postings(spark, scratch)
    want = sorted(before.collect())
    assert not plan_steps(before, "Exchange")
    sj.compact_index(spark, scratch)
    after = sj.current_file_postings(spark, scratch)
    assert not plan_steps(after, "Exchange")
    assert sorted(after.collect()) == want
