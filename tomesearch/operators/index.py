"""The inverted index: tokens, terms, postings and the reports built on them.

Postings are kept in long form, (term, book_id, tf), because a row per term
would grow with the corpus for common terms. Counting explodes the raw token
runs and applies lower-casing and the term filter as plain columns, so the hot
path is code-generated; the partial aggregate collapses each partition's
repeats before the shuffle on (term, book_id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.functions.text import STOP_WORDS, TOKEN_PATTERN, is_index_term, raw_tokens


def corpus_tokens(bodies: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per token occurrence: path, book_id, token (lower-cased, unfiltered)."""
    return bodies.select(
        "path", "book_id", F.explode(raw_tokens(F.col("body"), pattern)).alias("token")
    ).select("path", "book_id", F.lower("token").alias("token"))


def corpus_terms(bodies: DataFrame, pattern: str = TOKEN_PATTERN, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """One row per kept term occurrence: path, book_id, term."""
    tokens = corpus_tokens(bodies, pattern)
    return tokens.filter(is_index_term(F.col("token"), stop_words)).select(
        "path", "book_id", F.col("token").alias("term")
    )


def term_frequencies(
    bodies: DataFrame, pattern: str = TOKEN_PATTERN, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Postings (term, book_id, tf); copies of a book in several hours add up."""
    terms = corpus_terms(bodies, pattern, stop_words)
    return terms.groupBy("term", "book_id").agg(F.count(F.lit(1)).alias("tf"))


def stored_postings(snapshot: DataFrame) -> DataFrame:
    """(term, book_id, tf) of a stored index whose repeated (term, book_id) rows are copies."""
    return snapshot.select("term", "book_id", "tf").dropDuplicates(["term", "book_id"])


def posting_lists(postings: DataFrame) -> DataFrame:
    """One row per term with its id-sorted (book_id, tf) list, n_books and total_tf.

    A common term's list grows with the corpus; use this for exports, not search.
    """
    return postings.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("book_id", "tf"))).alias("postings"),
        F.count(F.lit(1)).alias("n_books"),
        F.sum("tf").alias("total_tf"),
    )


def indexed_ids(bodies: DataFrame) -> DataFrame:
    """Distinct ids of a build, books with empty bodies or no terms included."""
    return bodies.select("book_id").distinct()


def index_stats(bodies: DataFrame, postings: DataFrame) -> DataFrame:
    """processed_docs (body files, copies each time), terms and postings of a build."""
    docs = bodies.agg(F.count(F.lit(1)).alias("processed_docs"))
    vocab = postings.agg(
        F.count_distinct("term").alias("terms"), F.count(F.lit(1)).alias("postings")
    )
    return docs.crossJoin(vocab)


def term_lookup(postings: DataFrame, term: str) -> DataFrame:
    """(book_id, tf) of one exact term; an unknown term gives no rows.

    On a prefix-partitioned index the prefix predicate prunes partitions.
    """
    cond = F.col("term") == F.lit(term)
    if "prefix" in postings.columns and term:
        cond = (F.col("prefix") == F.lit(term[0])) & cond
    return postings.filter(cond).select("book_id", "tf")


def posting_sample(postings: DataFrame, term: str, k: int = 5) -> DataFrame:
    """The first k ids of a term, ranked 1..k by ascending id."""
    hits = term_lookup(postings, term).orderBy("book_id").limit(k)
    w = Window.orderBy("book_id")
    return hits.select(F.row_number().over(w).cast("int").alias("rank"), "book_id", "tf")


def top_terms(postings: DataFrame, k: int = 100) -> DataFrame:
    """The k terms found in the most books, ties by term; rank 1..k."""
    per_term = postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_books"), F.sum("tf").alias("total_tf")
    )
    top = per_term.orderBy(F.desc("n_books"), "term").limit(k)
    w = Window.orderBy(F.desc("n_books"), "term")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "n_books", "total_tf"
    )


def stale_index_terms(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored postings missing from a fresh build or with another tf; fresh_tf null if absent."""
    f = fresh.select("term", "book_id", F.col("tf").alias("fresh_tf"))
    joined = stored.select("term", "book_id", "tf").join(f, ["term", "book_id"], "left")
    return joined.filter(F.col("fresh_tf").isNull() | (F.col("fresh_tf") != F.col("tf")))


def merge_terms(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per-term upsert: each fresh term's whole list replaces the stored one.

    Terms absent from the fresh build keep their stored postings, stale ones
    included. Running it again with the same build changes nothing.
    """
    fresh_terms = fresh.select("term").distinct()
    kept = stored.select("term", "book_id", "tf").join(fresh_terms, "term", "left_anti")
    return kept.unionByName(fresh.select("term", "book_id", "tf"))


def distinct_terms_approx(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the vocabulary, per first character and overall.

    One row per prefix plus a row with prefix null for the whole corpus.
    """
    with_prefix = postings.select("term", F.substring("term", 1, 1).alias("prefix"))
    rolled = with_prefix.rollup("prefix").agg(
        F.approx_count_distinct("term", rsd).alias("approx_terms")
    )
    return rolled.select("prefix", F.col("approx_terms").cast("long").alias("approx_terms"))
