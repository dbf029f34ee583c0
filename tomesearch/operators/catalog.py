"""The metadata catalog: header extraction, merges, API payloads and catalog reports.

Catalog rows have six columns: book_id, title, author, language, body_path and
extracted_at. The latest row of a book is the one from its greatest path,
which is its latest yyyyMMdd/HH folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.functions.headers import header_fields as header_field_columns
from tomesearch.functions.payloads import payload_fields as payload_field_columns
from tomesearch.functions.text import casefold, strip

CATALOG_COLUMNS = ("book_id", "title", "author", "language", "body_path", "extracted_at")
COMPARED = ("title", "author", "language", "body_path", "extracted_at")


def header_fields(headers: DataFrame, dialect: str = "lenient") -> DataFrame:
    """(book_id, path, title, author, language) for every header file."""
    return headers.select("book_id", "path", *header_field_columns(F.col("header"), dialect))


def catalog_rows(headers: DataFrame, as_of: dt.datetime, dialect: str = "lenient") -> DataFrame:
    """One catalog row per header file, before de-duplication, keeping its path.

    body_path is the sibling '<id>_body.txt', whether or not it exists;
    extracted_at is the given as_of time.
    """
    fields = header_fields(headers, dialect)
    body_path = F.regexp_replace(F.col("path"), "_header\\.txt$", "_body.txt")
    return fields.select(
        "book_id",
        "title",
        "author",
        "language",
        body_path.alias("body_path"),
        F.lit(as_of).cast("timestamp").alias("extracted_at"),
        "path",
    )


def latest_per_book(rows: DataFrame, order_col: str = "path") -> DataFrame:
    """Each book's row with the greatest `order_col` (binary order), without that column.

    `row_number() == 1` lets Spark keep one row per book in each partition
    before the shuffle.
    """
    w = Window.partitionBy("book_id").orderBy(F.col(order_col).desc())
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).drop("_rn", order_col)


def upsert(old: DataFrame, batch: DataFrame, key: str = "book_id") -> DataFrame:
    """Insert or wholly replace rows by key; batch rows win, nulls included; others stay."""
    cols = list(CATALOG_COLUMNS) if key == "book_id" else batch.columns
    kept = old.select(*cols).join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*cols))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def upsert_counts(old: DataFrame, batch: DataFrame) -> DataFrame:
    """operations, inserted, matched and modified rows of merging `batch` into `old`."""
    o = old.select("book_id", *[F.col(c).alias(f"old_{c}") for c in COMPARED], F.lit(True).alias("_in_old"))
    j = batch.join(o, "book_id", "left")
    modified = F.lit(False)
    for c in COMPARED:
        modified = modified | _differs(F.col(c), F.col(f"old_{c}"))
    return j.agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(F.col("_in_old").isNull()).alias("inserted"),
        F.count_if(F.col("_in_old").isNotNull()).alias("matched"),
        F.count_if(F.col("_in_old").isNotNull() & modified).alias("modified"),
    )


def catalog_diff(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """added, removed, changed or same per book of either side, with old and new title and author."""
    o = old.select("book_id", *[F.col(c).alias(f"o_{c}") for c in ("title", "author", "language", "body_path")], F.lit(True).alias("_o"))
    n = fresh.select("book_id", *[F.col(c).alias(f"n_{c}") for c in ("title", "author", "language", "body_path")], F.lit(True).alias("_n"))
    j = o.join(n, "book_id", "full_outer")
    changed = F.lit(False)
    for c in ("title", "author", "language", "body_path"):
        changed = changed | _differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "book_id",
        change.alias("change"),
        F.col("o_title").alias("old_title"),
        F.col("n_title").alias("new_title"),
        F.col("o_author").alias("old_author"),
        F.col("n_author").alias("new_author"),
    )


def catalog_null_report(rows: DataFrame) -> DataFrame:
    """Per field (title, author, language): missing (null), blank ('') and total rows."""
    aggs = []
    for c in ("title", "author", "language"):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}_missing"),
            F.count_if(F.col(c) == "").alias(f"{c}_blank"),
        ]
    wide = rows.agg(*aggs, F.count(F.lit(1)).alias("total"))
    stacked = ", ".join(f"'{c}', {c}_missing, {c}_blank" for c in ("title", "author", "language"))
    return wide.selectExpr(f"stack(3, {stacked}) as (field, missing, blank)", "total")


def language_counts(books: DataFrame) -> DataFrame:
    """Books and distinct raw spellings per stripped, lower-cased language (null is its own key)."""
    key = F.lower(strip(F.col("language")))
    return books.groupBy(key.alias("language")).agg(
        F.count(F.lit(1)).alias("books"),
        F.count_distinct(F.col("language")).alias("spellings"),
    )


def author_book_counts(books: DataFrame) -> DataFrame:
    """Books per case-folded author, most prolific first; display is the lowest id's spelling."""
    key = casefold(strip(F.col("author")))
    keyed = books.filter(F.col("author").isNotNull()).select(key.alias("author_key"), "book_id", "author")
    return keyed.groupBy("author_key").agg(
        F.min_by("author", "book_id").alias("display"),
        F.count(F.lit(1)).alias("books"),
    ).orderBy(F.desc("books"), "author_key")


def books_by_author(books: DataFrame, s: str) -> DataFrame:
    """Whole catalog rows whose author contains s, ignoring case; '%', '_' and '\\' are literal."""
    return books.filter(F.coalesce(_contains_folded(F.col("author"), s), F.lit(False))).select(*CATALOG_COLUMNS)


def paths_by_title(books: DataFrame, s: str) -> DataFrame:
    """(book_id, body_path) of rows whose title contains s, ignoring case."""
    return books.filter(F.coalesce(_contains_folded(F.col("title"), s), F.lit(False))).select("book_id", "body_path")


def _contains_folded(col: Column, s: str) -> Column:
    return casefold(col).contains(casefold(F.lit(s)))


def books_by_ids(books: DataFrame, ids: DataFrame) -> DataFrame:
    """(book_id, title, author, language) of catalog rows whose id is in `ids`."""
    return books.join(ids.select("book_id"), "book_id", "left_semi").select(
        "book_id", "title", "author", "language"
    )


def payload_fields(payloads: DataFrame) -> DataFrame:
    """(book_id, http_status, title, author, language) for every API response row."""
    return payloads.select(
        "book_id", "http_status", *payload_field_columns(F.col("http_status"), F.col("payload"))
    )


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Each book's response with the latest fetched_at, flattened."""
    w = Window.partitionBy("book_id").orderBy(F.col("fetched_at").desc())
    ranked = payloads.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return payload_fields(ranked)


def catalog_from_payloads(ids: DataFrame, payloads: DataFrame) -> DataFrame:
    """A row per id with title, author and language from its latest response; nulls otherwise."""
    fields = latest_payloads(payloads).select("book_id", "title", "author", "language")
    return ids.select("book_id").join(fields, "book_id", "left")


def catalog_replace_rows(ids: DataFrame, payloads: DataFrame) -> DataFrame:
    """The six-column catalog from API responses only; body_path and extracted_at are null."""
    return catalog_from_payloads(ids, payloads).select(
        "book_id", "title", "author", "language",
        F.lit(None).cast("string").alias("body_path"),
        F.lit(None).cast("timestamp").alias("extracted_at"),
    )


def payload_header_mismatch(header_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Books whose API title differs from the header title after stripping and case folding."""
    h = header_rows.select("book_id", F.col("title").alias("header_title"))
    a = api_rows.select("book_id", F.col("title").alias("api_title"))
    j = h.join(a, "book_id").filter(F.col("header_title").isNotNull() & F.col("api_title").isNotNull())
    differ = casefold(strip(F.col("header_title"))) != casefold(strip(F.col("api_title")))
    return j.filter(differ).select("book_id", "header_title", "api_title")


def metadata_reconcile(header_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """One best catalog row per book from header and API metadata.

    Header values win when present and non-blank; otherwise the API value is
    used. Language codes from the API are kept as given. `source_*` columns say
    where each field came from.
    """
    h = header_rows.select("book_id", *[F.col(c).alias(f"h_{c}") for c in ("title", "author", "language", "body_path", "extracted_at")])
    a = api_rows.select("book_id", *[F.col(c).alias(f"a_{c}") for c in ("title", "author", "language")])
    j = h.join(a, "book_id", "full_outer")
    out = [F.col("book_id")]
    for c in ("title", "author", "language"):
        h_ok = F.col(f"h_{c}").isNotNull() & (F.length(strip(F.col(f"h_{c}"))) > 0)
        a_ok = F.col(f"a_{c}").isNotNull() & (F.length(strip(F.col(f"a_{c}"))) > 0)
        out.append(F.when(h_ok, F.col(f"h_{c}")).when(a_ok, F.col(f"a_{c}")).alias(c))
        out.append(F.when(h_ok, F.lit("header")).when(a_ok, F.lit("api")).alias(f"source_{c}"))
    out += [F.col("h_body_path").alias("body_path"), F.col("h_extracted_at").alias("extracted_at")]
    return j.select(*out)
