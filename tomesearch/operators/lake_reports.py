"""Reports over the lake listing: folder inventory, orphans, duplicates and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.functions.text import is_index_term, raw_tokens
from tomesearch.sources.lake import file_kind, with_locator


def lake_inventory_hourly(files: DataFrame) -> DataFrame:
    """Per ingestion folder: files, header/body files, bad names, distinct books and bytes."""
    located = with_locator(files.select("path", "length")).withColumn("kind", file_kind(F.col("name")))
    return located.groupBy("ingest_date", "ingest_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("kind") == "header").alias("header_files"),
        F.count_if(F.col("kind") == "body").alias("body_files"),
        F.count_if(F.col("kind").isNull()).alias("bad_names"),
        F.count_distinct(F.when(F.col("kind").isNotNull(), F.col("book_id"))).alias("books"),
        F.sum("length").alias("bytes"),
    )


def orphan_files(files: DataFrame) -> DataFrame:
    """(book_id, folder) with a header but no body, or a body but no header."""
    located = with_locator(files.select("path")).withColumn("kind", file_kind(F.col("name")))
    per = located.filter(F.col("kind").isNotNull()).groupBy("book_id", "ingest_date", "ingest_hour").agg(
        F.bool_or(F.col("kind") == "header").alias("has_header"),
        F.bool_or(F.col("kind") == "body").alias("has_body"),
    )
    missing = F.when(~F.col("has_body"), F.lit("body")).when(~F.col("has_header"), F.lit("header"))
    return per.select("book_id", "ingest_date", "ingest_hour", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def duplicate_bodies(bodies: DataFrame) -> DataFrame:
    """Groups of different books with identical decoded bodies.

    Bodies are grouped by a 256-bit digest, with the length as a second key,
    so a group key never carries the text itself.
    """
    keyed = bodies.select(
        "book_id",
        F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"),
        F.length("body").cast("long").alias("chars"),
    )
    groups = keyed.groupBy("digest", "chars").agg(
        F.sort_array(F.collect_set("book_id")).alias("book_ids"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return groups.filter(F.size("book_ids") >= 2).select("book_ids", "n_files", "chars")


def body_term_counts(bodies: DataFrame) -> DataFrame:
    """Per body file: its path, ingest_date and the number of index terms."""
    n = F.size(F.filter(raw_tokens(F.col("body")), lambda t: is_index_term(F.lower(t))))
    return bodies.select("path", "ingest_date", n.cast("long").alias("n_terms"))


def book_length_quantiles(bodies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of terms per body file, per ingestion month."""
    counts = body_term_counts(bodies)
    q = F.percentile_approx("n_terms", [0.5, 0.9, 0.99], accuracy)
    per = counts.groupBy(F.substring("ingest_date", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"), q.alias("q")
    )
    return per.select(
        "month",
        "n_files",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def book_copies(bodies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Books whose body is stored in more than one ingestion hour, and which copy the catalog names.

    Per such book: body files, distinct hours, distinct texts, whether the
    texts differ, the earliest and latest copy's path, the catalog's
    body_path (null without a catalog row) and whether it names the latest
    copy. Texts are compared by a 256-bit digest, so no group holds text, and
    the per-book counts are partial aggregates before the shuffle, so a book
    with a great many copies costs no more than its partial rows.
    """
    keyed = bodies.select(
        "book_id", "path", "ingest_date", "ingest_hour",
        F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"),
    )
    per = keyed.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingest_date", "ingest_hour").alias("hours"),
        F.count_distinct("digest").alias("texts"),
        F.min("path").alias("first_path"),
        F.max("path").alias("latest_path"),
    ).filter(F.col("hours") >= 2)
    named = catalog.select("book_id", F.col("body_path").alias("catalog_path"))
    out = per.join(named, "book_id", "left")
    return out.select(
        "book_id", "copies", "hours", "texts",
        (F.col("texts") > 1).alias("texts_differ"),
        "first_path", "latest_path", "catalog_path",
        F.coalesce(F.col("catalog_path") == F.col("latest_path"), F.lit(False)).alias("catalog_is_latest"),
    )
