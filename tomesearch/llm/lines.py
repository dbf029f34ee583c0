"""Removal of lines that many documents share, with DataFrame functions only.

Long lines are hashed and range-partitioned by hash and document, so the
occurrences of one very common line spread over many tasks. Each partition is
sorted by hash, document and position, and the first occurrence in each
document is read off that order. Their counts name the repeated lines. The
result is a run-length bitmap of the kept lines of each document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.llm.rows import SPACES, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """h1, h2, doc_id, text_hash, pos and first (in its document) of every line key of at least `min_chars`."""
    keys = (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
        .select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))  # so a text is hashed once, not for each line
        .select("doc_id", "text_hash", "pos", F.btrim("line", F.lit(SPACES)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .withColumn(
            "key",
            F.when(F.octet_length("key") == F.char_length("key"), F.lower("key")).otherwise(F.translate("key", UPPER, LOWER)),
        )
    )
    hashed = keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "pos")
    in_doc = Window.partitionBy("h1", "h2", "doc_id").orderBy("pos")
    return (
        hashed.repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "pos")
        .withColumn("first", F.row_number().over(in_doc) == 1)
    )


def dropped_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text_hash and the sorted positions of the lines that each document loses."""
    seen = saved(occurrences(docs, min_chars), "line-hashes")
    repeated = (
        seen.where("first").groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    return (
        seen.join(repeated, ["h1", "h2"]).where("doc_id < keeper")
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines of each document stay once lines shared by many documents are cut to one document.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased. Keys of at least `min_chars` code points in at least
    `min_docs` documents stay only in the largest doc_id that has them, there
    with all their repeats.

    Returns a row per input row: row (all its columns), n_lines, n_dropped
    and kept, the runs (first line, number of lines) that stay. A null or
    empty text is one empty line. Rows that share a doc_id count as one
    document; rows without one keep all lines and count for none.
    """
    own = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), F.size(_lines(F.col("text"))).alias("n_lines"))
    ends = F.concat(F.array(F.lit(-1)), F.coalesce("dropped", F.expr("cast(array() as array<int>)")), F.array("n_lines"))
    gaps = F.zip_with(
        F.slice("ends", 1, F.size("ends") - 1), F.slice("ends", 2, F.size("ends") - 1),
        lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("n")),
    )
    return (
        own.join(dropped_lines(docs, min_chars, min_docs), ["doc_id", "text_hash"], "left")
        .withColumn("ends", ends)
        .select(
            "row", F.col("n_lines").cast("long"), (F.size("ends") - 2).cast("long").alias("n_dropped"),
            F.filter(gaps, lambda g: g["n"] > 0).alias("kept"),
        )
    )


def kept_text(text: Column, n_dropped: Column, kept: Column) -> Column:
    """The text's kept lines joined by line feeds; null stays null if nothing was dropped."""
    runs = F.concat(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("n"))), kept)
    keep = F.flatten(F.zip_with(runs, kept, lambda last, run: F.when(run.isNotNull(), F.concat(
        F.array_repeat(F.lit(False), run["first"] - last["first"] - last["n"]), F.array_repeat(F.lit(True), run["n"])
    )).otherwise(F.expr("cast(array() as array<boolean>)"))))
    # As the only entry of a list, the lines are split once and not again for each line.
    once = F.array(F.struct(_lines(text).alias("lines"), keep.alias("keep")))
    cut = F.transform(once, lambda t: F.array_join(F.filter(t["lines"], lambda line, at: F.get(t["keep"], at)), "\n"))
    return F.when(n_dropped == 0, text).otherwise(cut[0])


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`docs` with the texts cut to their kept lines and n_chars brought in line; no row is lost."""
    found = keep_bitmaps(docs, min_chars, min_docs)
    text = kept_text(F.col("row.text"), F.col("n_dropped"), F.col("kept"))
    cut = found.select("row", text.alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
