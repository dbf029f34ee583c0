"""Named corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesearch.llm import (
    brown, collocations, contamination, hilbert, licences, lines, pieces, quality, repeats, secrets, simhash, wordpieces,
)
from tomesearch.llm.rows import saved
from tomesearch.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in `folder`, by default the one that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 50 or more words in every document that other documents have too."""
    return repeats.find_repeats(read_table(spark, tables_dir, "documents"), length=50)


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a class bigram model that four fifths of the documents train."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 1
    return brown.score(read_table(spark, tables_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    stats = saved(quality.statistics(docs).select("row.doc_id", "*").drop("row"), "quality-stats")
    return quality.judge(stats, quality.fit(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece count, and digests of its ids and of the text decoded from them."""
    model = tokenizer_model()
    done = pieces.decode(pieces.encode(read_table(spark, tables_dir, "documents"), model), model)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's count of lower-case word pieces, and digests of its ids and of the text decoded from them."""
    spec = wordpieces.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL))
    done = wordpieces.decode(wordpieces.encode(read_table(spark, tables_dir, "documents"), spec), spec)
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), min_count=30, longest=4, top=2000)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie inside 13-word passages of benchmark items, and of which."""
    found = contamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "row.doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated", "spans",
    )


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards that follow a Hilbert curve through its metadata."""
    return hilbert.assign_shards(read_table(spark, tables_dir, "documents"), n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked with at four bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "n_links")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses because five or more documents share them, and a digest of the rest."""
    found = lines.keep_bitmaps(read_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    text = lines.kept_text(F.coalesce("row.text", F.lit("")), F.col("n_dropped"), F.col("kept"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), count("novel").alias("n_novel"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document, with how much of each notice is there and where."""
    return licences.find_licences(read_table(spark, tables_dir, "documents")).withColumn("n_found", F.size("found").cast("long"))
