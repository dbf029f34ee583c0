"""Named queries over a folder of input tables, one function of (spark, tables_dir) each.

Every function reads the tables it needs from `tables_dir` and returns a
DataFrame; jobs with sinks write under a fresh folder of the session's shared
folder (spark.checkpoint.dir) and return what they wrote, read back.
Parameters that a user would pass (a search string, a term, the extraction
time) take the module defaults below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.functions.text import UNICODE_TOKEN_PATTERN
from tomesearch.operators import catalog as cat
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.operators import lake_reports as lr
from tomesearch.operators import query_log as ql
from tomesearch.operators import search as se
from tomesearch.plans import jobs
from tomesearch.session import new_work_path
from tomesearch.sources import index_store, lake_store, ledger_store
from tomesearch.sources import lake as lk
from tomesearch.sources.storage import read_latest, write_snapshot
from tomesearch.sources.tables import read_table, table_path
from tomesearch.streaming import jobs as stream_jobs

# Extraction time stamped on catalog rows (a parameter, fixed for repeatable runs).
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Sample search strings and term for the catalog lookups and posting samples.
AUTHOR_PART = "kist"
TITLE_PART = "quost"
SAMPLE_TERM = "pir"
RETRIES = ig.DEFAULT_RETRIES
MIN_FAILURES = 10
# The id range that a crawl covers, both ends included.
FIRST_ID, LAST_ID = 1, 100_000


def _stream_path(d: str, name: str) -> str:
    """A table file as a stream source (a glob, since file streams read folders or globs)."""
    return table_path(d, name) + "*"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _bodies(spark, d):
    return lk.scan_bodies(_t(spark, d, "lake_files"))


def _headers(spark, d):
    return lk.scan_headers(_t(spark, d, "lake_files"))


def _postings(spark, d):
    return ix.term_frequencies(_bodies(spark, d))


def _catalog_rows(spark, d):
    return cat.catalog_rows(_headers(spark, d), AS_OF)


def _fresh(spark, d):
    return cat.latest_per_book(_catalog_rows(spark, d))


# ---- lake scans -----------------------------------------------------------

def scan_bodies(spark, d):
    return _bodies(spark, d)


def scan_headers(spark, d):
    return _headers(spark, d)


def path_ids(spark, d):
    return lk.path_ids(_t(spark, d, "lake_files"))


def discover_ids(spark, d):
    return lk.discover_ids(_t(spark, d, "lake_files"))


def lake_inventory_hourly(spark, d):
    return lr.lake_inventory_hourly(_t(spark, d, "lake_files"))


def orphan_files(spark, d):
    return lr.orphan_files(_t(spark, d, "lake_files"))


def duplicate_bodies(spark, d):
    return lr.duplicate_bodies(_bodies(spark, d))


def book_copies(spark, d):
    return lr.book_copies(_bodies(spark, d), _t(spark, d, "catalog_snapshot"))


def book_length_quantiles(spark, d):
    return lr.book_length_quantiles(_bodies(spark, d))


# ---- index ------------------------------------------------------------------

def corpus_tokens(spark, d):
    return ix.corpus_tokens(_bodies(spark, d))


def corpus_terms(spark, d):
    return ix.corpus_terms(_bodies(spark, d))


def term_frequencies(spark, d):
    return _postings(spark, d)


def custom_index(spark, d):
    """Postings for a lake in many languages: letters and digits of any script, and no stop words."""
    return ix.term_frequencies(_bodies(spark, d), UNICODE_TOKEN_PATTERN, stop_words=())


def posting_lists(spark, d):
    return ix.posting_lists(_postings(spark, d))


def indexed_ids(spark, d):
    root = new_work_path(spark, "indexed_ids")
    write_snapshot(ix.indexed_ids(_bodies(spark, d)), root)
    return read_latest(spark, root, "book_id long")


def index_stats(spark, d):
    bodies = _bodies(spark, d)
    return ix.index_stats(bodies, ix.term_frequencies(bodies))


def index_json_write(spark, d):
    root = new_work_path(spark, "index_json")
    index_store.write_json_index(_postings(spark, d), root)
    return index_store.read_json_index(spark, root)


def index_json_read(spark, d):
    root = new_work_path(spark, "index_json_read")
    index_store.write_json_index(_t(spark, d, "index_snapshot"), root)
    return index_store.read_json_index(spark, root)


def index_prefix_write(spark, d):
    root = new_work_path(spark, "index_prefix")
    index_store.write_prefix_index(_postings(spark, d), root)
    return index_store.read_prefix_index(spark, root).select("prefix", "term", "book_id", "tf")


def index_term_upsert(spark, d):
    root = new_work_path(spark, "index_terms")
    return jobs.index_term_upsert(spark, _t(spark, d, "index_snapshot"), _postings(spark, d), root)


def index_rebuild(spark, d):
    root = new_work_path(spark, "index_rebuild")
    return jobs.index_rebuild(spark, _t(spark, d, "lake_files"), root).postings


def term_lookup(spark, d):
    return ix.term_lookup(_postings(spark, d), SAMPLE_TERM)


def posting_sample(spark, d):
    return ix.posting_sample(_postings(spark, d), SAMPLE_TERM)


def top_terms(spark, d):
    return ix.top_terms(_postings(spark, d))


def stale_index_terms(spark, d):
    return ix.stale_index_terms(_t(spark, d, "index_snapshot"), _postings(spark, d))


def distinct_terms_approx(spark, d):
    return ix.distinct_terms_approx(ix.corpus_terms(_bodies(spark, d)))


def indexable_books(spark, d):
    bodies = _bodies(spark, d)
    ledger = ig.ledger_read(_t(spark, d, "ledger_lines")).filter(F.col("status") == "downloaded")
    keyed = bodies.select("book_id", "path", F.col("book_id").cast("string").alias("raw_id"))
    down = keyed.join(ledger.select("raw_id"), "raw_id", "left_semi")
    return down.join(_t(spark, d, "indexed_list"), "book_id", "left_anti").select("book_id", "path")


def incremental_index(spark, d):
    root = new_work_path(spark, "incremental_index")
    return stream_jobs.incremental_index(spark, _stream_path(d, "lake_files"), root)


def index_compaction(spark, d):
    """The streaming index after folding its batch logs into a snapshot, read back through it."""
    root = new_work_path(spark, "index_compaction")
    stream_jobs.incremental_index(spark, _stream_path(d, "lake_files"), root)
    stream_jobs.compact_index(spark, root)
    return stream_jobs.current_index(spark, root)


# ---- search -----------------------------------------------------------------

def query_terms(spark, d):
    return se.query_terms(_t(spark, d, "search_log"))


def search_and(spark, d):
    return se.search_matches(_t(spark, d, "search_log"), _postings(spark, d), mode="and")


def search_or(spark, d):
    return se.search_matches(_t(spark, d, "search_log"), _postings(spark, d), mode="or")


def search_scores(spark, d):
    return se.search_matches(_t(spark, d, "search_log"), _postings(spark, d))


def search_top_k(spark, d):
    return se.search_top_k(_t(spark, d, "search_log"), _postings(spark, d))


def search_stored_index(spark, d):
    """Top 50 per logged query over the stored index snapshot (its copies count once), no lake scan."""
    stored = ix.stored_postings(_t(spark, d, "index_snapshot"))
    return se.search_top_k(_t(spark, d, "search_log"), stored)


def search_batch(spark, d):
    return se.search_batch(_t(spark, d, "search_log"), _postings(spark, d), _t(spark, d, "catalog_snapshot"))


def search_enrich(spark, d):
    return search_batch(spark, d)


def search_filtered(spark, d):
    return se.search_filtered(_t(spark, d, "search_log"), _postings(spark, d), _t(spark, d, "catalog_snapshot"))


def search_response(spark, d):
    return se.search_response(_t(spark, d, "search_log"), _postings(spark, d), _t(spark, d, "catalog_snapshot"))


def query_completions(spark, d):
    return ql.query_completions(_t(spark, d, "search_log"))


def zero_hit_queries(spark, d):
    return se.zero_hit_queries(_t(spark, d, "search_log"), _postings(spark, d))


def search_term_coverage(spark, d):
    return se.search_term_coverage(_t(spark, d, "search_log"), _postings(spark, d))


def top_queries(spark, d):
    return ql.top_queries(_t(spark, d, "search_log"))


def query_heavy_hitters_approx(spark, d):
    return ql.query_heavy_hitters_approx(_t(spark, d, "search_log"))


def signature_reuse_hourly(spark, d):
    return ql.signature_reuse_hourly(_t(spark, d, "search_log"))


def query_volume_hourly(spark, d):
    root = new_work_path(spark, "query_volume")
    return stream_jobs.query_volume_hourly(spark, _stream_path(d, "search_log"), root)


# ---- catalog ----------------------------------------------------------------

def header_fields(spark, d):
    return cat.header_fields(_headers(spark, d), "lenient")


def header_fields_strict(spark, d):
    return cat.header_fields(_headers(spark, d), "strict")


def catalog_rows(spark, d):
    return _catalog_rows(spark, d)


def latest_per_book(spark, d):
    return _fresh(spark, d)


def catalog_upsert(spark, d):
    root = new_work_path(spark, "catalog_upsert")
    return jobs.catalog_refresh(spark, _t(spark, d, "lake_files"), _t(spark, d, "catalog_snapshot"), root, AS_OF).catalog


def catalog_refresh(spark, d):
    return catalog_upsert(spark, d)


def upsert_counts(spark, d):
    return cat.upsert_counts(_t(spark, d, "catalog_snapshot"), _fresh(spark, d))


def catalog_diff(spark, d):
    return cat.catalog_diff(_t(spark, d, "catalog_snapshot"), _fresh(spark, d))


def catalog_null_report(spark, d):
    return cat.catalog_null_report(_fresh(spark, d))


def language_counts(spark, d):
    return cat.language_counts(_t(spark, d, "catalog_snapshot"))


def author_book_counts(spark, d):
    return cat.author_book_counts(_t(spark, d, "catalog_snapshot"))


def books_by_author(spark, d):
    return cat.books_by_author(_t(spark, d, "catalog_snapshot"), AUTHOR_PART)


def paths_by_title(spark, d):
    return cat.paths_by_title(_t(spark, d, "catalog_snapshot"), TITLE_PART)


def books_by_ids(spark, d):
    return cat.books_by_ids(_t(spark, d, "catalog_snapshot"), _t(spark, d, "indexed_list"))


def catalog_dry_run(spark, d):
    rows = _catalog_rows(spark, d)
    total = rows.select(F.count(F.lit(1))).scalar()
    first = rows.orderBy("path").limit(10)
    return first.select("path", "book_id", "title", "author", "language", total.alias("total"))


def payload_fields(spark, d):
    return cat.payload_fields(_t(spark, d, "catalog_payloads"))


def catalog_from_payloads(spark, d):
    return cat.catalog_from_payloads(lk.discover_ids(_t(spark, d, "lake_files")), _t(spark, d, "catalog_payloads"))


def catalog_replace(spark, d):
    root = new_work_path(spark, "catalog_replace")
    ids = lk.discover_ids(_t(spark, d, "lake_files"))
    return jobs.catalog_replace(spark, ids, _t(spark, d, "catalog_payloads"), root)


def payload_header_mismatch(spark, d):
    return cat.payload_header_mismatch(_fresh(spark, d), catalog_from_payloads(spark, d))


def metadata_reconcile(spark, d):
    return cat.metadata_reconcile(_fresh(spark, d), catalog_from_payloads(spark, d))


# ---- ingestion --------------------------------------------------------------

def validate_ids(spark, d):
    return ig.validate_ids(_t(spark, d, "work_list"))


def id_range(spark, d):
    """A crawl's next work list: the ids FIRST_ID..LAST_ID that the ledger does not hold yet."""
    return ig.unfinished_range(spark, _t(spark, d, "ledger_lines"), FIRST_ID, LAST_ID)


def pending_ids(spark, d):
    return ig.pending_ids(_t(spark, d, "work_list"), _t(spark, d, "ledger_lines"))


def ledger_read(spark, d):
    return ig.ledger_read(_t(spark, d, "ledger_lines"))


def ledger_summary(spark, d):
    return ig.ledger_summary(_t(spark, d, "work_list"), _t(spark, d, "ledger_lines"))


def marker_check(spark, d):
    return ig.marker_check(_t(spark, d, "fetch_attempts"))


def split_books(spark, d):
    return ig.split_books(_t(spark, d, "fetch_attempts"))


def ingest_partitions(spark, d):
    return ig.ingest_partitions(_t(spark, d, "fetch_attempts"))


def ingest_outcomes(spark, d):
    return ig.ingest_outcomes(_t(spark, d, "fetch_attempts"), RETRIES)


def crawler_run_report(spark, d):
    return ig.crawler_run_report(_t(spark, d, "fetch_attempts"), RETRIES)


def stuck_books(spark, d):
    return ig.stuck_books(_t(spark, d, "fetch_attempts"), MIN_FAILURES)


def _seeded_ledger(spark, d, root):
    ledger_store.append_ledger(_t(spark, d, "ledger_lines"), root)


def ingest_run(spark, d):
    root = new_work_path(spark, "ingest_run")
    _seeded_ledger(spark, d, f"{root}/ledger")
    run = jobs.ingest_run(spark, _t(spark, d, "work_list"), f"{root}/ledger", _t(spark, d, "fetch_attempts"), f"{root}/lake", RETRIES)
    return run.decisions


def ledger_append(spark, d):
    root = new_work_path(spark, "ledger_append")
    _seeded_ledger(spark, d, f"{root}/ledger")
    run = jobs.ingest_run(spark, _t(spark, d, "work_list"), f"{root}/ledger", _t(spark, d, "fetch_attempts"), f"{root}/lake", RETRIES)
    return run.ledger


def lake_write(spark, d):
    root = new_work_path(spark, "lake_write")
    lake_root = f"{root}/lake"
    lake_store.append_lake(jobs.lake_from_listing(_t(spark, d, "lake_files")), lake_root)
    ledger_root = f"{root}/ledger"
    _seeded_ledger(spark, d, ledger_root)
    jobs.ingest_run(spark, _t(spark, d, "work_list"), ledger_root, _t(spark, d, "fetch_attempts"), lake_root, RETRIES)
    return lake_store.read_lake(spark, lake_root)


def incremental_ingest(spark, d):
    root = new_work_path(spark, "incremental_ingest")
    return stream_jobs.incremental_ingest(
        spark, _stream_path(d, "fetch_attempts"), _t(spark, d, "work_list"), _t(spark, d, "ledger_lines"), root, RETRIES
    )


def incremental_catalog(spark, d):
    """The catalog kept current by streaming ingestion over the given lake, ledger and catalog."""
    root = new_work_path(spark, "incremental_catalog")
    return stream_jobs.incremental_catalog(
        spark, _stream_path(d, "fetch_attempts"), _t(spark, d, "work_list"), _t(spark, d, "ledger_lines"),
        _t(spark, d, "lake_files"), _t(spark, d, "catalog_snapshot"), root, AS_OF, RETRIES,
    )


def fetch_status_hourly(spark, d):
    root = new_work_path(spark, "fetch_status")
    return stream_jobs.fetch_status_hourly(spark, _stream_path(d, "fetch_attempts"), root)


def full_refresh(spark, d):
    """Ingest, catalog and index in one run, over the given lake, ledger and catalog."""
    root = new_work_path(spark, "full_refresh")
    _seeded_ledger(spark, d, f"{root}/ledger")
    return jobs.full_refresh(
        spark, _t(spark, d, "lake_files"), _t(spark, d, "work_list"), f"{root}/ledger", _t(spark, d, "fetch_attempts"),
        f"{root}/lake", _t(spark, d, "catalog_snapshot"), root, AS_OF, RETRIES,
    ).books


def purge_removed_books(spark, d):
    """Books that left the lake, after their removal from the catalog, the index and the indexed list."""
    return jobs.purge_removed_books(
        spark, _t(spark, d, "lake_files"), _t(spark, d, "catalog_snapshot"), _t(spark, d, "index_snapshot"),
        _t(spark, d, "indexed_list"), new_work_path(spark, "purge_removed_books"),
    ).removed
