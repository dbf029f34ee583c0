"""Prepares a corpus for training: each stage writes its result, and the next one reads it.

Stages drop poor documents, lines that many documents share, near-duplicates
and documents that hold benchmark passages, and encode the rest. All but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.llm import contamination, lines, pieces, quality, queries, simhash
from tomesearch.llm.rows import saved
from tomesearch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and are no outliers in their language and source."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that five or more share, but for the last document that has them."""
    return lines.drop_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the largest doc_id; rows without an id all stay.

    That is the side on which line_dedup leaves shared lines, so copies keep them.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    last = groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id")).select("doc_id")
    kept = docs.join(last, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages, or with too few words of them to matter."""
    found = contamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select("row.*")


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, piece ids and their byte offsets in the text."""
    return pieces.encode(docs, queries.tokenizer_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
