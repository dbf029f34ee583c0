"""Ingestion: work-list ids, the ledger of finished ids, fetch attempts and their outcomes.

A fetch attempt passes when it is within the retry budget, has status 200 and
its text carries a start marker followed by an end marker. A book is
downloaded if any attempt passes; the winner is the earliest passing attempt
by fetched_at, then run_id, then attempt. The markers are those of fetched
books unless others are given. Repeated rows (same run_id, book_id
and attempt) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.functions.ids import canonical_id
from tomesearch.functions.markers import BOOK_MARKERS, Markers, body_part, header_part, marker_check as marker_status
from tomesearch.functions.paths import ingest_date, ingest_hour, utc_hour
from tomesearch.functions.text import strip

DEFAULT_RETRIES = 2
ATTEMPT_KEY = ("run_id", "book_id", "attempt")
INVALID_REASON = "invalid id"
IDS_PER_TASK = 10_000_000


def validate_ids(work: DataFrame) -> DataFrame:
    """raw_id, stripped, kind ('valid', 'blank', 'invalid') and book_id per work-list line."""
    stripped = strip(F.col("raw_id"))
    parsed = canonical_id(stripped)
    kind = (
        F.when(F.length(stripped) == 0, F.lit("blank"))
        .when(parsed.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return work.select("raw_id", stripped.alias("stripped"), kind.alias("kind"), parsed.alias("book_id"))


def id_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """A work list of the ids start..end inclusive, one raw_id line per id.

    Spark generates the ids in parallel ranges, so a range of billions never
    passes through the driver. start > end is an error.
    """
    if end < start:
        raise ValueError(f"no ids lie between {start} and {end}")
    if num_partitions is None:
        # At most IDS_PER_TASK ids per task, so a lost task redoes little work.
        span = end - start + 1
        num_partitions = max(spark.sparkContext.defaultParallelism, -(-span // IDS_PER_TASK))
    # The last id is added apart: the end behind it may be no 64-bit integer.
    ids = spark.range(start, end, numPartitions=num_partitions).union(spark.range(1).select(F.lit(end).alias("id")))
    return ids.select(F.col("id").cast("string").alias("raw_id"))


def unfinished_range(spark: SparkSession, ledger: DataFrame, start: int, end: int) -> DataFrame:
    """The work list start..end without the ids that the ledger already holds."""
    return id_range(spark, start, end).join(done_ids(ledger), "raw_id", "left_anti")


def ledger_read(ledger: DataFrame) -> DataFrame:
    """Distinct (stripped raw_id, status) entries with a non-empty id."""
    s = strip(F.col("raw_id"))
    return ledger.select(s.alias("raw_id"), "status").filter(F.length("raw_id") > 0).distinct()


def done_ids(ledger: DataFrame) -> DataFrame:
    """Stripped ledger ids of any status, once each."""
    return ledger.select(strip(F.col("raw_id")).alias("raw_id")).filter(F.length("raw_id") > 0).distinct()


def pending_ids(work: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct valid work ids whose canonical decimal string is not a ledger id."""
    valid = validate_ids(work).filter(F.col("kind") == "valid").select("book_id").distinct()
    keyed = valid.withColumn("raw_id", F.col("book_id").cast("string"))
    return keyed.join(done_ids(ledger), "raw_id", "left_anti").select("book_id")


def invalid_lines(work: DataFrame) -> DataFrame:
    """Distinct stripped invalid work-list lines, for the failed list."""
    return validate_ids(work).filter(F.col("kind") == "invalid").select(
        F.col("stripped").alias("raw_id")
    ).distinct()


def ledger_summary(work: DataFrame, ledger: DataFrame) -> DataFrame:
    """total work-list lines, distinct downloaded ids and distinct failed ids."""
    entries = ledger_read(ledger)
    total = work.select(F.count(F.lit(1))).scalar()
    return entries.agg(
        F.count_distinct(F.when(F.col("status") == "downloaded", F.col("raw_id"))).alias("downloaded"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("raw_id"))).alias("failed"),
    ).select(total.alias("total"), "downloaded", "failed")


def marker_check(attempts: DataFrame, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """(run_id, book_id, attempt, check) for every fetch attempt row."""
    return attempts.select(*ATTEMPT_KEY, marker_status(F.col("raw_text"), markers).alias("check"))


def split_books(attempts: DataFrame, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Header and body of every attempt row whose text passes the marker check."""
    ok = attempts.filter(marker_status(F.col("raw_text"), markers) == "ok")
    return ok.select(
        *ATTEMPT_KEY,
        header_part(F.col("raw_text"), markers).alias("header"),
        body_part(F.col("raw_text"), markers).alias("body"),
    )


def ingest_partitions(attempts: DataFrame) -> DataFrame:
    """UTC yyyyMMdd and HH keys of every attempt's fetched_at."""
    ts = F.col("fetched_at")
    return attempts.select(*ATTEMPT_KEY, ingest_date(ts).alias("ingest_date"), ingest_hour(ts).alias("ingest_hour"))


def attempt_ok(retries: int | None = DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> Column:
    """Status 200 and marker check 'ok' (and attempt <= retries when given)."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & (
        marker_status(F.col("raw_text"), markers) == "ok"
    )
    if retries is not None:
        ok = ok & (F.col("attempt") <= retries)
    return ok


# Which passing attempt wins: the earliest fetched, or for a stream the earliest logged.
BY_FETCH = ("fetched_at", "run_id", "attempt")
BY_ARRIVAL = ("logged_at", "fetched_at", "run_id", "attempt")


def winning_attempts(
    attempts: DataFrame, retries: int = DEFAULT_RETRIES, order: tuple[str, ...] = BY_FETCH, text: bool = True,
    markers: Markers = BOOK_MARKERS,
) -> DataFrame:
    """Per downloaded book, its first passing attempt in the given order, with the text unless told otherwise.

    Rows are filtered to passing attempts first, then a partial min-by per
    partition keeps one candidate per book before the shuffle, so a book that
    keeps failing (a hot key) never gathers its rows in one task.
    """
    kept = ["run_id", "attempt", "fetched_at"] + (["raw_text"] if text else [])
    best = attempts.filter(attempt_ok(retries, markers)).groupBy("book_id").agg(
        F.min_by(F.struct(*kept), F.struct(*order)).alias("w")
    )
    return best.select("book_id", "w.*")


def ingest_outcomes(attempts: DataFrame, retries: int = DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Per book: downloaded, the winning run_id, attempt and fetched_at, and distinct attempts."""
    per_book = attempts.groupBy("book_id").agg(
        F.count_distinct("run_id", "attempt").alias("attempts")
    )
    win = winning_attempts(attempts, retries, text=False, markers=markers)
    out = per_book.join(win, "book_id", "left")
    return out.select(
        "book_id",
        F.col("run_id").isNotNull().alias("downloaded"),
        "run_id",
        "attempt",
        "fetched_at",
        "attempts",
    )


def ingest_decisions(
    pending: DataFrame, attempts: DataFrame, retries: int = DEFAULT_RETRIES, order: tuple[str, ...] = BY_FETCH,
    markers: Markers = BOOK_MARKERS,
) -> DataFrame:
    """One row per pending id: status, header, body and the UTC ingest_date and ingest_hour.

    Failed rows (no passing attempt, or no attempt at all) carry nulls. Only
    passing attempts meet the pending ids, so failed pages are never shuffled.
    """
    passing = attempts.filter(attempt_ok(retries, markers))
    wins = winning_attempts(passing.join(pending, "book_id", "left_semi"), retries, order, markers=markers)
    j = pending.select("book_id").join(wins, "book_id", "left")
    won = F.col("run_id").isNotNull()
    ts = F.col("fetched_at")
    return j.select(
        "book_id",
        F.when(won, F.lit("downloaded")).otherwise(F.lit("failed")).alias("status"),
        F.when(won, header_part(F.col("raw_text"), markers)).alias("header"),
        F.when(won, body_part(F.col("raw_text"), markers)).alias("body"),
        F.when(won, ingest_date(ts)).alias("ingest_date"),
        F.when(won, ingest_hour(ts)).alias("ingest_hour"),
    )


def attempt_reasons(attempts: DataFrame, retries: int = DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """(book_id, reason, fetched_at, run_id, attempt) of the attempts within the budget, without their text."""
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no response"))
        .when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
        .otherwise(marker_status(F.col("raw_text"), markers))
    )
    return attempts.filter(F.col("attempt") <= retries).select("book_id", reason.alias("reason"), *BY_FETCH)


def failure_reason(attempts: DataFrame, retries: int = DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """A reason per book for the failed list, from its last attempt within the budget.

    It is reduced to one row per book before any join, so neither texts nor
    the many attempts of a hot book cross one.
    """
    return attempt_reasons(attempts, retries, markers).groupBy("book_id").agg(
        F.max_by("reason", F.struct(*BY_FETCH)).alias("reason")
    )


def ledger_lines_for(decisions: DataFrame, work: DataFrame, attempts: DataFrame, retries: int = DEFAULT_RETRIES,
                     ledger: DataFrame | None = None, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """New ledger rows of a run: one per decision and one per distinct invalid line.

    Invalid lines already in the given ledger are not listed again, so a rerun
    adds nothing.
    """
    d = decisions.select("book_id", "status").join(failure_reason(attempts, retries, markers), "book_id", "left")
    outcome = d.select(
        F.col("book_id").cast("string").alias("raw_id"),
        "status",
        F.when(F.col("status") == "failed", F.coalesce("reason", F.lit("no attempt"))).alias("reason"),
    )
    bad = invalid_lines(work)
    if ledger is not None:
        bad = bad.join(done_ids(ledger), "raw_id", "left_anti")
    bad = bad.select("raw_id", F.lit("failed").alias("status"), F.lit(INVALID_REASON).alias("reason"))
    return outcome.unionByName(bad)


def crawler_run_report(attempts: DataFrame, retries: int = DEFAULT_RETRIES, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Per run: books tried, downloaded and failed, distinct attempts, first and last fetch."""
    per_book = attempts.groupBy("run_id", "book_id").agg(
        F.bool_or(attempt_ok(retries, markers)).alias("ok"),
        F.count_distinct("attempt").alias("attempts"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return per_book.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if("ok").alias("downloaded"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.sum("attempts").alias("attempts"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def stuck_books(attempts: DataFrame, min_failures: int = 10, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Books with at least min_failures distinct failed attempts, with runs, ever_ok and last failure."""
    distinct_rows = fetch_status_rows(attempts, markers).dropDuplicates(list(ATTEMPT_KEY))  # the text stays behind
    ok = F.col("ok")
    per_book = distinct_rows.groupBy("book_id").agg(
        F.count_if(~ok).alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.bool_or(ok).alias("ever_ok"),
        F.max(F.when(~ok, F.col("fetched_at"))).alias("last_failed_at"),
    )
    return per_book.filter(F.col("failures") >= min_failures)


def fetch_status_rows(attempts: DataFrame, markers: Markers = BOOK_MARKERS) -> DataFrame:
    """Compact per-attempt status rows: key, hour of fetch and outcome flags."""
    status = F.col("http_status")
    return attempts.select(
        *ATTEMPT_KEY,
        "fetched_at",
        utc_hour(F.col("fetched_at")).alias("hour_start"),
        attempt_ok(None, markers).alias("ok"),
        (status.isNotNull() & (status != 200)).alias("http_error"),
        status.isNull().alias("no_response"),
    )


def fetch_status_hourly(status_rows: DataFrame) -> DataFrame:
    """Attempts per UTC hour of fetch with ok, http_error and no_response counts; copies once."""
    distinct_rows = status_rows.dropDuplicates(list(ATTEMPT_KEY) + ["fetched_at"])
    return distinct_rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("ok").alias("ok"),
        F.count_if("http_error").alias("http_error"),
        F.count_if("no_response").alias("no_response"),
    )
