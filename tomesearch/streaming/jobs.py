"""Incremental jobs on Structured Streaming.

Each job reads its input as a stream, handles every micro-batch in
`foreachBatch` and writes that batch's output once under its batch id
(see `tomesearch.sources.storage.write_batch`). Progress lives in the
checkpoint folder, so a stopped job resumes where it left off, and a batch
replayed after a failure finds its committed output and writes nothing.
Results are read back from the committed batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.functions.markers import BOOK_MARKERS, Markers
from tomesearch.functions.paths import utc_hour
from tomesearch.operators import catalog as cat
from tomesearch.operators import index as ix
from tomesearch.operators import ingest as ig
from tomesearch.operators.search import normalized_query, parse_queries
from tomesearch.sources.catalog_store import CATALOG_SCHEMA
from tomesearch.sources.lake import scan_bodies, scan_headers
from tomesearch.sources.storage import (
    committed_batches,
    latest_compaction,
    read_batches,
    write_batch,
    write_compaction,
    write_once,
)

ATTEMPTS_SCHEMA = (
    "run_id long, book_id long, attempt int, http_status int, fetched_at timestamp, "
    "logged_at timestamp, raw_text string"
)
LAKE_FILES_SCHEMA = "path string, modified_at timestamp, length long, content binary"
SEARCH_LOG_SCHEMA = (
    "query_id long, q string, op string, author string, lang string, asked_at timestamp"
)


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) as a stream of files in arrival order."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---- ingestion -------------------------------------------------------------

INGEST_LAKE_SCHEMA = "book_id long, header string, body string, ingest_date string, ingest_hour string"
INGEST_LEDGER_SCHEMA = "raw_id string, reason string, status string, shelf int"
DECIDED_SCHEMA = "book_id long, status string, shelf int"
SHELF_IDS, SHELVES = 100_000, 1024
COMPACT_EVERY = 50  # batches


def shelf(book_id: Column) -> Column:
    """The partition of an id in the ledger log; neighbouring ids, which crawls fetch together, share one."""
    return F.pmod(F.floor(book_id / SHELF_IDS), F.lit(SHELVES)).cast("int")


def decided_ids(spark: SparkSession, out_root: str, shelves: list[int] | None = None) -> DataFrame:
    """(book_id, status) of every book that the stream has decided, once each; a download beats a failure.

    Reads the newest compaction of the ledger log and the batches after it, of
    both only the given `shelves`.
    """
    snapshot, through = latest_compaction(spark, f"{out_root}/ledger_compacted")
    lines = read_batches(spark, f"{out_root}/ledger", INGEST_LEDGER_SCHEMA, after=through)
    decided = lines.select(F.col("raw_id").cast("long").alias("book_id"), "status", "shelf")
    if snapshot is not None:
        decided = decided.unionByName(spark.read.schema(DECIDED_SCHEMA).parquet(snapshot))
    if shelves is not None:
        decided = decided.filter(F.col("shelf").isin(shelves))
    return decided.groupBy("book_id").agg(F.min("status").alias("status"))  # 'downloaded' sorts first


def compact_ledger(spark: SparkSession, out_root: str) -> int | None:
    """Fold the ledger log into one snapshot of decided ids; returns the last batch it covers.

    A batch writes its ledger lines last, so a batch in the log is complete.
    Nothing is deleted, an unfinished compaction is never read, and compacting
    again without new batches writes nothing.
    """
    root = f"{out_root}/ledger_compacted"
    _, through = latest_compaction(spark, root)
    new = committed_batches(spark, f"{out_root}/ledger", after=through)
    if not new:
        return through
    decided = decided_ids(spark, out_root).withColumn("shelf", shelf(F.col("book_id")))
    write_compaction(decided.repartition("shelf"), root, max(new), partition_by=["shelf"])
    return max(new)


def ingest_batch_handler(work: DataFrame, ledger: DataFrame, out_root: str, retries: int = ig.DEFAULT_RETRIES,
                         publish: Callable[[DataFrame, int], None] | None = None, compact_every: int = COMPACT_EVERY,
                         markers: Markers = BOOK_MARKERS):
    """foreachBatch handler of streaming ingestion.

    Per batch: pending ids (valid work ids not in the starting ledger and not
    downloaded by an earlier batch) with a passing attempt in this batch are
    downloaded with the passing attempt that was logged first; the lake rows
    are written first, then the ledger lines. Books with attempts but no
    passing one are listed as failed once, and can still be downloaded by a
    later batch. `publish` gets the batch's lake rows and id between the two
    writes: the ledger lists no book before it is published, and a replayed
    batch publishes the same rows again.

    A batch's work does not grow with the ids wanted or decided so far: both
    are stored by shelf, and it reads the shelves of its own ids. After every
    `compact_every` batches the ledger log is compacted.
    """
    lake_root, ledger_root = f"{out_root}/lake", f"{out_root}/ledger"
    wanted = write_once(
        ig.pending_ids(work, ledger).withColumn("shelf", shelf(F.col("book_id"))).repartition("shelf"), "wanted_ids", ["shelf"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shelves = [r.shelf for r in batch.select(shelf(F.col("book_id")).alias("shelf")).distinct().filter("shelf is not null").collect()]
        decided = decided_ids(spark, out_root, shelves)
        downloaded = decided.filter(F.col("status") == "downloaded")
        tried = batch.select("book_id").distinct().join(wanted.filter(F.col("shelf").isin(shelves)), "book_id", "left_semi")
        pending = tried.join(downloaded, "book_id", "left_anti")
        decisions = ig.ingest_decisions(pending, batch, retries, ig.BY_ARRIVAL, markers)
        write_batch(
            decisions.filter(F.col("status") == "downloaded").drop("status"), lake_root, batch_id,
            partition_by=["ingest_date", "ingest_hour"],
        )
        books = read_batches(spark, lake_root, INGEST_LAKE_SCHEMA, after=batch_id - 1)
        if publish:
            publish(books, batch_id)
        wins = books.select("book_id")
        failed = pending.join(wins, "book_id", "left_anti").join(decided, "book_id", "left_anti")
        reasons = failed.join(ig.failure_reason(batch, retries, markers), "book_id", "left")
        lines = wins.select(
            F.col("book_id").cast("string").alias("raw_id"),
            F.lit(None).cast("string").alias("reason"),
            F.lit("downloaded").alias("status"),
        ).unionByName(
            reasons.select(
                F.col("book_id").cast("string").alias("raw_id"),
                F.coalesce("reason", F.lit("no passing attempt")).alias("reason"),
                F.lit("failed").alias("status"),
            )
        )
        write_batch(lines.withColumn("shelf", shelf(F.col("raw_id").cast("long"))), ledger_root, batch_id, partition_by=["shelf"])
        _, through = latest_compaction(spark, f"{out_root}/ledger_compacted")
        if batch_id - (-1 if through is None else through) >= compact_every:
            compact_ledger(spark, out_root)

    return handle


def incremental_ingest(spark: SparkSession, attempts_path: str, work: DataFrame, ledger: DataFrame, out_root: str,
                       retries: int = ig.DEFAULT_RETRIES, max_files_per_trigger: int | None = None,
                       markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Run streaming ingestion over the available attempt files and return its result.

    One row per pending id that has attempts: downloaded books with header,
    body and ingest keys, and books whose attempts so far all failed.
    """
    stream = read_stream(spark, attempts_path, ATTEMPTS_SCHEMA, max_files_per_trigger)
    run_batches(stream, ingest_batch_handler(work, ledger, out_root, retries, markers=markers), f"{out_root}/_checkpoint")
    return ingest_stream_result(spark, out_root)


def ingest_stream_result(spark: SparkSession, out_root: str) -> DataFrame:
    lake = read_batches(spark, f"{out_root}/lake", INGEST_LAKE_SCHEMA).drop("batch_id")
    return decided_ids(spark, out_root).join(lake, "book_id", "left").select(
        "book_id", "status", "header", "body", "ingest_date", "ingest_hour"
    )


def catalog_publisher(known: DataFrame, out_root: str, as_of: dt.datetime) -> Callable[[DataFrame, int], None]:
    """Writes a batch's catalog rows, for `ingest_batch_handler`.

    `known` has the latest catalog row of each book in the older lake. Its row
    stands where it comes from a later hour than the download, which replaces
    any header of its own hour.
    """
    hour = F.substring_index("body_path", "/", 2)

    def publish(books: DataFrame, batch_id: int) -> None:
        path = F.concat_ws("/", "ingest_date", "ingest_hour", F.concat(F.col("book_id").cast("string"), F.lit("_header.txt")))
        new = cat.catalog_rows(books.select("book_id", "header", path.alias("path")), as_of)
        later = known.join(new.select("book_id", hour.alias("hour")), "book_id").filter(hour > F.col("hour"))
        write_batch(cat.upsert(new, later), f"{out_root}/catalog", batch_id)

    return publish


def current_catalog(spark: SparkSession, stored: DataFrame, out_root: str) -> DataFrame:
    """The stored catalog with the rows of all books that the stream has downloaded so far."""
    return cat.upsert(stored, read_batches(spark, f"{out_root}/catalog", CATALOG_SCHEMA))


def incremental_catalog(spark: SparkSession, attempts_path: str, work: DataFrame, ledger: DataFrame, lake_files: DataFrame,
                        stored: DataFrame, out_root: str, as_of: dt.datetime, retries: int = ig.DEFAULT_RETRIES,
                        max_files_per_trigger: int | None = None, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Run streaming ingestion that also catalogs every book it downloads, and return the catalog.

    The older lake is scanned once at the start of a run, not for each batch.
    """
    headers = scan_headers(lake_files).join(ig.pending_ids(work, ledger), "book_id", "left_semi")
    known = write_once(cat.latest_per_book(cat.catalog_rows(headers, as_of)), "known_catalog")
    stream = read_stream(spark, attempts_path, ATTEMPTS_SCHEMA, max_files_per_trigger)
    publish = catalog_publisher(known, out_root, as_of)
    handler = ingest_batch_handler(work, ledger, out_root, retries, publish, markers=markers)
    run_batches(stream, handler, f"{out_root}/_checkpoint")
    return current_catalog(spark, stored, out_root)


# ---- index -----------------------------------------------------------------

FILE_POSTINGS_SCHEMA = "path string, book_id long, term string, tf long"
FILES_SCHEMA = "path string, book_id long"
COUNT_BYTES = 8 * 1024**2  # the text whose terms one task counts, about


def index_batch_handler(out_root: str):
    """foreachBatch handler of the incremental index: per-file postings and the file list.

    A file's terms are all counted in one task. The number of tasks goes by
    the bytes of the batch, so a larger batch doesn't make a task hold more.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        bodies = scan_bodies(batch)
        size = batch.agg(F.sum("length")).first()[0] or 0
        whole_files = bodies.repartition(size // COUNT_BYTES + 1, "path")
        per_file = ix.corpus_terms(whole_files).groupBy("path", "book_id", "term").agg(
            F.count(F.lit(1)).alias("tf")
        )
        # The file list comes last and marks the batch as complete: readers and compaction go by it.
        write_batch(per_file, f"{out_root}/postings", batch_id)
        write_batch(bodies.select("path", "book_id"), f"{out_root}/files", batch_id)

    return handle


def current_file_postings(spark: SparkSession, out_root: str) -> DataFrame:
    """(path, book_id, term, tf) of the latest delivery of every body file seen so far.

    Starts from the newest compaction, if any, and merges only the batches
    after it: a file delivered again replaces its compacted rows.
    """
    snapshot, through = latest_compaction(spark, f"{out_root}/compacted")
    base = None if snapshot is None else spark.read.schema(FILE_POSTINGS_SCHEMA).parquet(snapshot)
    complete = committed_batches(spark, f"{out_root}/files", after=through)
    if base is not None and not complete:
        return base
    files = read_batches(spark, f"{out_root}/files", FILES_SCHEMA, after=through)
    latest = files.groupBy("path").agg(F.max("batch_id").alias("batch_id"), F.min("batch_id").alias("first"))
    fresh = read_batches(spark, f"{out_root}/postings", FILE_POSTINGS_SCHEMA, after=through)
    fresh = fresh.filter(F.col("batch_id").isin(list(complete)))
    # Postings are by far the largest table here, so they are joined only if a file came more than once.
    if not latest.filter("first < batch_id").isEmpty():
        fresh = fresh.join(latest, ["path", "batch_id"], "left_semi")
    fresh = fresh.select("path", "book_id", "term", "tf")
    return fresh if base is None else base.join(latest.select("path"), "path", "left_anti").unionByName(fresh)


def current_index(spark: SparkSession, out_root: str) -> DataFrame:
    """Postings of every book seen so far, over all its body files.

    A body file delivered again counts once: each path keeps the rows of the
    latest batch that carried it, so a book touched by a batch is recomputed
    over all its files. Only books with several body files need adding up; the
    postings of all others are neither shuffled nor held.
    """
    postings = current_file_postings(spark, out_root)
    paths = read_batches(spark, f"{out_root}/files", FILES_SCHEMA).groupBy("book_id").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    several = write_once(paths.filter("first < last").select("book_id"), "books_of_several_files")
    added = postings.join(several, "book_id", "left_semi").groupBy("term", "book_id").agg(F.sum("tf").alias("tf"))
    return postings.join(several, "book_id", "left_anti").select("term", "book_id", "tf").unionByName(added)


def compact_index(spark: SparkSession, out_root: str) -> DataFrame:
    """Fold the incremental index's batch logs into one per-file postings snapshot.

    The snapshot covers every batch written so far; later reads merge only
    the batches after it, so their cost no longer grows with the stream's
    history. Nothing is deleted: the logs stay and a newer compaction simply
    supersedes an older one. Compacting twice without new batches writes
    nothing. Returns one row: through_batch, the snapshot folder (null when
    there was nothing to fold) and its postings rows.
    """
    root = f"{out_root}/compacted"
    _, through = latest_compaction(spark, root)
    new = committed_batches(spark, f"{out_root}/files", after=through)
    if not new:
        return spark.createDataFrame([(through, None, None)], "through_batch long, snapshot string, postings long")
    folder = write_compaction(current_file_postings(spark, out_root), root, max(new))
    written = spark.read.schema(FILE_POSTINGS_SCHEMA).parquet(folder)
    return written.agg(F.count(F.lit(1)).alias("postings")).select(
        F.lit(max(new)).cast("long").alias("through_batch"), F.lit(folder).alias("snapshot"), "postings"
    )


def current_indexed_ids(spark: SparkSession, out_root: str) -> DataFrame:
    """Distinct ids of every body file seen so far, books without terms included."""
    return read_batches(spark, f"{out_root}/files", FILES_SCHEMA).select("book_id").distinct()


def incremental_index(spark: SparkSession, lake_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, lake_path, LAKE_FILES_SCHEMA, max_files_per_trigger)
    run_batches(stream, index_batch_handler(out_root), f"{out_root}/_checkpoint")
    return current_index(spark, out_root)


# ---- monitors --------------------------------------------------------------

VOLUME_SCHEMA = "hour_start timestamp, query string, n long"
STATUS_SCHEMA = (
    "run_id long, book_id long, attempt int, fetched_at timestamp, hour_start timestamp, "
    "ok boolean, http_error boolean, no_response boolean"
)


def volume_batch_handler(out_root: str):
    """Per batch: searches per (hour, normalized query), blank queries under a null query."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_queries(batch)
        rows = parsed.select(
            utc_hour(F.col("asked_at")).alias("hour_start"),
            F.when(~F.col("blank"), normalized_query(F.col("words"))).alias("query"),
        )
        counts = rows.groupBy("hour_start", "query").agg(F.count(F.lit(1)).alias("n"))
        write_batch(counts, out_root, batch_id)

    return handle


def query_volume_result(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, out_root, VOLUME_SCHEMA)
    per_query = parts.groupBy("hour_start", "query").agg(F.sum("n").alias("n"))
    return per_query.groupBy("hour_start").agg(
        F.sum("n").cast("long").alias("searches"),
        F.coalesce(F.sum(F.when(F.col("query").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("blank"),
        F.count("query").alias("distinct_queries"),
    )


def query_volume_hourly(spark: SparkSession, log_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, log_path, SEARCH_LOG_SCHEMA, max_files_per_trigger)
    run_batches(stream, volume_batch_handler(out_root), f"{out_root}/_checkpoint")
    return query_volume_result(spark, out_root)


def status_batch_handler(out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ig.fetch_status_rows(batch), out_root, batch_id)

    return handle


def fetch_status_result(spark: SparkSession, out_root: str) -> DataFrame:
    return ig.fetch_status_hourly(read_batches(spark, out_root, STATUS_SCHEMA))


def fetch_status_hourly(spark: SparkSession, attempts_path: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch outcomes per hour of fetched_at; late rows land in their own hour, copies count once."""
    stream = read_stream(spark, attempts_path, ATTEMPTS_SCHEMA, max_files_per_trigger)
    run_batches(stream, status_batch_handler(out_root), f"{out_root}/_checkpoint")
    return fetch_status_result(spark, out_root)
