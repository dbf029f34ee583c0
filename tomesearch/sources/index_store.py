"""Stored layouts of the inverted index and their readers.

json:   JSON Lines, one {"<term>": {"<book_id>": tf, ...}} object per line.
        Ids are grouped in ranges `chunk_size` wide, so a line never holds
        more than `chunk_size` ids and no task gathers a whole hot term; a
        term spanning several ranges is written as several lines, which the
        reader merges back.
prefix: Parquet partitioned by the term's first character, range-partitioned
        and sorted by (term, book_id) so row-group statistics serve lookups.
terms:  Parquet of (term, chunk, postings map<string, long>) for per-term
        upserts, one row per term and id range, like the JSON layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.sources.storage import read_latest, write_snapshot

POSTINGS_SCHEMA = "term string, book_id long, tf long"
PREFIX_SCHEMA = "term string, book_id long, tf long, prefix string"
TERMS_SCHEMA = "term string, chunk long, postings map<string, bigint>"
JSON_INDEX_TYPE = "map<string, map<string, bigint>>"


def _chunked(postings: DataFrame, chunk_size: int) -> DataFrame:
    """Postings with _chunk, the id range (chunk_size ids wide) that holds the book.

    Ids are distinct within a term, so a (term, chunk) group never holds more
    than chunk_size ids, and no count of a term's books is needed first: the
    postings are read once. A term whose ids share one range, as almost all
    do, stays one group.
    """
    return postings.withColumn("_chunk", F.floor(F.col("book_id") / F.lit(chunk_size)).cast("long"))


def json_lines(postings: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """The text lines of the JSON index: {"term": {"id": tf, ...}} per term chunk."""
    chunked = _chunked(postings, chunk_size)
    per_chunk = chunked.groupBy("term", "_chunk").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("book_id").cast("string"), F.col("tf")))
        ).alias("ids")
    )
    return per_chunk.select(F.to_json(F.create_map(F.col("term"), F.col("ids"))).alias("value"))


def write_json_index(postings: DataFrame, root: str, chunk_size: int = 100_000) -> str:
    """Replace the JSON index with a new version; returns its folder."""
    return write_snapshot(json_lines(postings, chunk_size), root, fmt="text")


def parse_json_index(lines: DataFrame) -> DataFrame:
    """Long postings (term, book_id, tf) from JSON index lines."""
    parsed = lines.select(F.explode(F.from_json("value", JSON_INDEX_TYPE)).alias("term", "ids"))
    flat = parsed.select("term", F.explode("ids").alias("id", "tf"))
    return flat.select("term", F.col("id").cast("long").alias("book_id"), F.col("tf").cast("long"))


def read_json_index(spark: SparkSession, root: str) -> DataFrame:
    """The newest JSON index as long postings; a missing index is empty."""
    return parse_json_index(read_latest(spark, root, "value string", fmt="text"))


def prefix_layout(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Postings with prefix, range-partitioned and sorted for a prefix-partitioned write.

    Range partitioning on (prefix, term, book_id) splits a large prefix over
    many tasks, so a skewed first letter does not end up in one file. Spark
    sizes the partitions unless their number is given.
    """
    with_prefix = postings.select("term", "book_id", "tf", F.substring("term", 1, 1).alias("prefix"))
    number = [partitions] if partitions else []
    return with_prefix.repartitionByRange(*number, "prefix", "term", "book_id").sortWithinPartitions(
        "prefix", "term", "book_id"
    )


def write_prefix_index(postings: DataFrame, root: str, partitions: int | None = None) -> str:
    """Write a new prefix-partitioned version; returns its folder."""
    return write_snapshot(prefix_layout(postings, partitions), root, partition_by=["prefix"])


def read_prefix_index(spark: SparkSession, root: str) -> DataFrame:
    """The newest prefix index, prefix read back as a string (so '0' stays '0')."""
    return read_latest(spark, root, PREFIX_SCHEMA)


def term_rows(postings: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Rows of the per-term layout: (term, chunk, postings map).

    A term spans one row per id range (`chunk_size` ids wide), so no task
    and no row ever gathers a whole hot term.
    """
    chunked = _chunked(postings, chunk_size)
    rows = chunked.groupBy("term", "_chunk").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("book_id").cast("string"), F.col("tf")))
        ).alias("postings")
    )
    return rows.select("term", F.col("_chunk").alias("chunk"), "postings")


def explode_term_rows(rows: DataFrame) -> DataFrame:
    flat = rows.select("term", F.explode("postings").alias("id", "tf"))
    return flat.select("term", F.col("id").cast("long").alias("book_id"), F.col("tf").cast("long"))


def write_term_index(postings: DataFrame, root: str, chunk_size: int = 100_000) -> str:
    return write_snapshot(term_rows(postings, chunk_size), root)


def read_term_index(spark: SparkSession, root: str) -> DataFrame:
    return explode_term_rows(read_latest(spark, root, TERMS_SCHEMA))
