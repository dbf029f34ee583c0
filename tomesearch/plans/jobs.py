"""Whole jobs: index rebuild, catalog refresh and replace, ingestion run, lake write.

Each job takes DataFrames and output roots, writes through the append-only
stores and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.functions.markers import BOOK_MARKERS, Markers
from tomesearch.operators import catalog as cat
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.sources import catalog_store, index_store, lake_store, ledger_store
from tomesearch.sources.lake import (
    decode_utf8, file_kind, lake_book_ids, read_lake_files, scan_bodies, scan_headers, with_locator,
)
from tomesearch.sources.storage import read_latest, write_once, write_snapshot


@dataclass
class IndexBuild:
    index_path: str
    indexed_path: str
    postings: DataFrame
    indexed: DataFrame
    stats: DataFrame


def index_rebuild(spark: SparkSession, lake_files: DataFrame, out_root: str, layout: str = "json") -> IndexBuild:
    """Read all lake bodies, count terms per book and replace the stored index and indexed-id list.

    The id list and the file count read only the lake paths (the content
    column is pruned), and the vocabulary stats read the written index back.
    """
    bodies = scan_bodies(lake_files)
    postings = ix.term_frequencies(bodies)
    if layout == "json":
        index_path = index_store.write_json_index(postings, f"{out_root}/index_json")
        stored = index_store.read_json_index(spark, f"{out_root}/index_json")
    elif layout == "prefix":
        index_path = index_store.write_prefix_index(postings, f"{out_root}/index_prefix")
        stored = index_store.read_prefix_index(spark, f"{out_root}/index_prefix").drop("prefix")
    else:
        raise ValueError(f"unknown index layout {layout!r}")
    indexed_path = write_snapshot(ix.indexed_ids(bodies), f"{out_root}/indexed")
    indexed = read_latest(spark, f"{out_root}/indexed", "book_id long")
    stats = ix.index_stats(bodies, stored)
    return IndexBuild(index_path, indexed_path, stored, indexed, stats)


def index_term_upsert(spark: SparkSession, stored: DataFrame, fresh: DataFrame, out_root: str) -> DataFrame:
    """Per-term upsert of a fresh build into a stored index, written as a new snapshot."""
    merged = ix.merge_terms(stored, fresh)
    index_store.write_term_index(merged, f"{out_root}/index_terms")
    return index_store.read_term_index(spark, f"{out_root}/index_terms")


def fresh_catalog(lake_files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The latest catalog row per book from the lake headers (lenient dialect)."""
    return cat.latest_per_book(cat.catalog_rows(scan_headers(lake_files), as_of))


@dataclass
class CatalogRefresh:
    path: str
    catalog: DataFrame
    counts: DataFrame


def catalog_refresh(spark: SparkSession, lake_files: DataFrame, stored: DataFrame, out_root: str,
                    as_of: dt.datetime) -> CatalogRefresh:
    """Extract metadata from all lake headers and upsert it into the stored catalog.

    The merged catalog is written as a new snapshot, never over its input,
    and the merge counts are reported.
    """
    batch = fresh_catalog(lake_files, as_of)
    merged = cat.upsert(stored, batch)
    path = catalog_store.write_catalog(merged, f"{out_root}/catalog")
    return CatalogRefresh(path, catalog_store.read_catalog(spark, f"{out_root}/catalog"), cat.upsert_counts(stored, batch))


def catalog_replace(spark: SparkSession, ids: DataFrame, payloads: DataFrame, out_root: str) -> DataFrame:
    """Clear the catalog and reload it from API responses: a new snapshot with nothing old in it."""
    rows = cat.catalog_replace_rows(ids, payloads)
    catalog_store.write_catalog(rows, f"{out_root}/catalog")
    return catalog_store.read_catalog(spark, f"{out_root}/catalog")


@dataclass
class IngestRun:
    decisions: DataFrame
    lake: DataFrame
    ledger: DataFrame


def ingest_run(spark: SparkSession, work: DataFrame, ledger_root: str, attempts: DataFrame, lake_root: str,
               retries: int = ig.DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> IngestRun:
    """Turn the work list into lake books and ledger lines, skipping ids already finished.

    Decisions are written to a staging snapshot first, so the lake and the
    ledger are both fed from one computation; the lake is written before the
    ledger, so a crash in between leaves the ids pending and a rerun redoes
    them. A rerun with the same inputs finds nothing pending.
    """
    ledger = ledger_store.read_ledger(spark, ledger_root)
    pending = ig.pending_ids(work, ledger)
    decisions = ig.ingest_decisions(pending, attempts, retries, markers=markers)
    staged_root = f"{lake_root.rstrip('/')}_staging"
    staged = write_snapshot(decisions, staged_root)
    decided = spark.read.parquet(staged)
    downloads = decided.filter(F.col("status") == "downloaded")
    lake_store.append_lake(downloads, lake_root)
    lines = ig.ledger_lines_for(decided, work, attempts, retries, ledger, markers)
    ledger_store.append_ledger(lines, ledger_root)
    return IngestRun(decided, lake_store.read_lake(spark, lake_root), ledger_store.read_ledger(spark, ledger_root))


def lake_from_listing(lake_files: DataFrame) -> DataFrame:
    """The text-tree lake as Parquet lake rows: one per (book_id, folder) with header and body.

    Of several files of one kind ('7_body.txt', '07_body.txt') the one with the greatest path counts.
    """
    keys = ["book_id", "ingest_date", "ingest_hour"]
    files = with_locator(lake_files.select("path", "content")).select(
        *keys, "rel_path", file_kind(F.col("name")).alias("kind"), decode_utf8(F.col("content")).alias("text")
    ).filter("kind is not null")

    def latest(kind: str):
        return F.max_by("text", F.when(F.col("kind") == kind, F.col("rel_path"))).alias(kind)

    return files.groupBy(*keys).agg(latest("header"), latest("body")).select(
        "book_id", "header", "body", "ingest_date", "ingest_hour"
    )


def lake_import(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Load a folder of '<yyyyMMdd>/<HH>/<id>_header.txt' and '_body.txt' files into the Parquet lake.

    Unreadable files are skipped, and a missing folder gives an empty lake.
    """
    lake_store.append_lake(lake_from_listing(read_lake_files(spark, folder)), lake_root)
    return lake_store.read_lake(spark, lake_root)


@dataclass
class FullRefresh:
    ingest: IngestRun
    catalog: CatalogRefresh
    index: IndexBuild
    books: DataFrame


def full_refresh(spark: SparkSession, lake_files: DataFrame, work: DataFrame, ledger_root: str, attempts: DataFrame,
                 lake_root: str, stored: DataFrame, out_root: str, as_of: dt.datetime,
                 retries: int = ig.DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> FullRefresh:
    """Ingest pending books, then refresh the catalog and rebuild the index over old and new files alike.

    A book in the lake at `lake_root` replaces its files of the same hour in
    the listing `lake_files`. `books` has one row per book with a file:
    whether this run downloaded it, its catalog fields, and its number of
    distinct terms and of their occurrences.
    """
    run = ingest_run(spark, work, ledger_root, attempts, lake_root, retries, markers)
    hour = ["book_id", "ingest_date", "ingest_hour"]
    old = with_locator(lake_files.select("path", "content")).join(run.lake.select(*hour), hour, "left_anti")
    files = old.select("path", "content").unionByName(lake_store.as_listing(run.lake))
    catalog = catalog_refresh(spark, files, stored, out_root, as_of)
    build = index_rebuild(spark, files, out_root)
    new = run.decisions.filter("status = 'downloaded'").select("book_id", F.lit(True).alias("is_new"))
    counts = build.postings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("tf").alias("occurrences")
    )
    books = (
        lake_book_ids(files)
        .join(new, "book_id", "left")
        .join(catalog.catalog.select("book_id", "title", "author", "language", "body_path"), "book_id", "left")
        .join(counts, "book_id", "left")
        .fillna({"is_new": False, "terms": 0, "occurrences": 0})
    )
    return FullRefresh(run, catalog, build, books.select(
        "book_id", "is_new", "title", "author", "language", "body_path", "terms", "occurrences"
    ))


@dataclass
class Purge:
    catalog: DataFrame
    postings: DataFrame
    indexed: DataFrame
    removed: DataFrame


def purge_removed_books(spark: SparkSession, lake_files: DataFrame, catalog: DataFrame, postings: DataFrame,
                        indexed: DataFrame, out_root: str) -> Purge:
    """Drop books without any file in the lake from the catalog, the index and the list of indexed ids.

    The cleaned tables are written as new snapshots. `removed` reports each
    book that at least one of the three held.
    """
    no = F.lit(False)
    held = (
        catalog.select("book_id", F.lit(True).alias("in_catalog"), F.lit(None).cast("string").alias("term"), no.alias("in_indexed_list"))
        .union(postings.select("book_id", no, "term", no).distinct())
        .union(indexed.select("book_id", no, F.lit(None).cast("string"), F.lit(True)))
    )
    gone = held.filter("book_id is not null").join(lake_book_ids(lake_files), "book_id", "left_anti")
    removed = write_once(gone.groupBy("book_id").agg(
        F.bool_or("in_catalog").alias("in_catalog"),
        F.count("term").alias("postings"),
        F.bool_or("in_indexed_list").alias("in_indexed_list"),
    ), "removed_books")

    def cleaned(table: DataFrame, name: str) -> DataFrame:
        kept = table.join(removed, "book_id", "left_anti").select(*table.columns)
        return spark.read.parquet(write_snapshot(kept, f"{out_root}/{name}"))

    return Purge(cleaned(catalog, "catalog"), cleaned(postings, "index"), cleaned(indexed, "indexed"), removed)
