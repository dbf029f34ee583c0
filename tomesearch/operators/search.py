"""Ranked AND/OR keyword search over the long-form postings, a table of queries at a time.

Queries are not tokenized: the text is stripped, split on whitespace and
lower-cased, so a stop word or 'sea,' has no postings. 'or' (after
lower-casing, not stripping) selects OR; anything else means AND. The score is
the sum of the book's tf over the query's term occurrences.

Search work depends only on a query's term multiset and mode, so logged
queries are first reduced to distinct signatures. A hot query repeated a
million times is answered once; its hits are fanned back out to the log rows
at the end. `scoring` finds the matches of a signature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.functions.text import casefold, is_blank, split_words
from tomesearch.operators.scoring import (
    SIG, TOP_K, best_matches, matched_signatures, signature_matches, term_postings, top_k,
)
from tomesearch.operators.substrings import containing
from tomesearch.sources.storage import write_once

SEARCHES = 500  # log rows with one signature whose matches one task lists


def _mode(op: Column) -> Column:
    return F.when(F.lower(op) == F.lit("or"), F.lit("or")).otherwise(F.lit("and"))


def parse_queries(log: DataFrame, mode: str | None = None) -> DataFrame:
    """Per log row: words (lower-cased, in order), mode, blank flag and signature key.

    `mode` forces 'and' or 'or' for every query; by default it comes from op.
    """
    words = split_words(F.lower(F.col("q")))
    m = F.lit(mode) if mode else _mode(F.col("op"))
    parsed = log.select(
        "query_id",
        is_blank(F.col("q")).alias("blank"),
        F.when(~is_blank(F.col("q")), words).alias("words"),
        m.alias("mode"),
        *[c for c in ("q", "op", "author", "lang", "asked_at") if c in log.columns],
    )
    sig = F.concat_ws("|", F.col("mode"), F.array_join(F.sort_array("words"), " "))
    keyed = parsed.withColumn("qkey", F.when(~F.col("blank"), sig))
    return keyed.withColumns(signature_ids(F.col("qkey")))


def signature_ids(text: Column) -> dict[str, Column]:
    """Two independent 64-bit hashes of a signature text.

    Search shuffles these fixed-width ids instead of the text, which can hold
    dozens of words; 128 bits make a collision between distinct signatures
    vanishingly unlikely at any realistic number of queries.
    """
    return {"sig1": F.xxhash64(text), "sig2": F.xxhash64(F.lit("\u0001"), text)}


def normalized_query(words: Column) -> Column:
    """Query terms joined by one space in their original order."""
    return F.array_join(words, " ")


def _exploded_terms(parsed: DataFrame, keys: list[str]) -> DataFrame:
    distinct_words = F.array_distinct("words")
    return parsed.select(
        *keys,
        "mode",
        F.size(distinct_words).cast("long").alias("n_terms"),
        "words",
        F.explode(distinct_words).alias("term"),
    ).select(
        *keys,
        "mode",
        "n_terms",
        "term",
        F.size(F.filter("words", lambda w: w == F.col("term"))).cast("long").alias("weight"),
    )


def query_terms(log: DataFrame) -> DataFrame:
    """One row per (query_id, term) with weight, mode and n_terms; blank queries give one error row."""
    parsed = parse_queries(log)
    ok = _exploded_terms(parsed.filter(~F.col("blank")), ["query_id"])
    errors = parsed.filter(F.col("blank")).select(
        "query_id",
        F.lit(None).cast("string").alias("term"),
        F.lit(None).cast("long").alias("weight"),
        F.lit("error").alias("mode"),
        F.lit(None).cast("long").alias("n_terms"),
    )
    return ok.select("query_id", "term", "weight", "mode", "n_terms").unionByName(errors)


def signature_terms(parsed: DataFrame) -> DataFrame:
    """Distinct (sig1, sig2, mode, n_terms, term, weight) over the non-blank queries."""
    sigs = parsed.filter(~F.col("blank")).select(*SIG, "mode", "words").dropDuplicates(SIG)
    return _exploded_terms(sigs, SIG)


def fan_out(per_key: DataFrame, parsed: DataFrame) -> DataFrame:
    """Attach per-signature rows to every log row with that signature."""
    ids = parsed.filter(~F.col("blank")).select("query_id", *SIG)
    return ids.join(per_key, SIG).drop(*SIG)


def search_matches(log: DataFrame, postings: DataFrame, mode: str | None = None) -> DataFrame:
    """(query_id, book_id, score) of every match of every non-blank query, no cut.

    The log rows of a signature go along to where it is scored, so that no match is shuffled.
    """
    parsed = parse_queries(log, mode)
    rows = F.count(F.lit(1)).over(Window.partitionBy(*SIG))
    part = F.pmod(F.xxhash64("query_id"), F.ceil(F.col("n") / SEARCHES)).alias("part")
    searches = parsed.filter(~F.col("blank")).select("query_id", *SIG, rows.alias("n"))
    searches = searches.groupBy(*SIG, part).agg(F.collect_list("query_id").alias("query_ids"))
    return signature_matches(signature_terms(parsed), postings, searches=searches)


def enrich(hits: DataFrame, books: DataFrame) -> DataFrame:
    """Left-join catalog title, author and language; hits without a catalog row stay."""
    meta = books.select("book_id", "title", "author", "language")
    return hits.join(meta, "book_id", "left")


def signature_top_hits(parsed: DataFrame, postings: DataFrame, books: DataFrame | None, k: int = TOP_K) -> DataFrame:
    """Top-k hits per signature, enriched when a catalog is given."""
    top = best_matches(signature_terms(parsed), postings, k)
    return enrich(top, books) if books is not None else top


def search_top_k(log: DataFrame, postings: DataFrame, k: int = TOP_K) -> DataFrame:
    """(query_id, rank, book_id, score): the k best matches of each non-blank query."""
    parsed = parse_queries(log)
    top = signature_top_hits(parsed, postings, None, k)
    return fan_out(top, parsed).select("query_id", "rank", "book_id", "score")


def search_batch(log: DataFrame, postings: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k hits of every logged query with catalog metadata; author and lang are ignored."""
    parsed = parse_queries(log)
    top = signature_top_hits(parsed, postings, books, k)
    return fan_out(top, parsed).select(
        "query_id", "rank", "book_id", "score", "title", "author", "language"
    )


def search_filtered(log: DataFrame, postings: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Search restricted by each request's author and lang before the top-k cut.

    A non-null author keeps books whose catalog author contains it (literal,
    ignoring case); a non-null lang keeps books whose language equals it
    ignoring case. A filter drops books lacking the field.
    """
    parsed = parse_queries(log)
    stored = term_postings(signature_terms(parsed), postings)
    filtered = F.col("author").isNotNull() | F.col("lang").isNotNull()
    plain = search_batch(log.filter(~filtered), stored, books, k)

    asked = parsed.filter(filtered & ~F.col("blank")).select(
        "query_id", "words", "mode", "blank", *SIG, casefold(F.col("author")).alias("part"), casefold(F.col("lang")).alias("lang")
    ).withColumn("f", F.xxhash64(F.to_json(F.struct("part", "lang"))))
    asked = write_once(asked, "filtered_queries")
    allowed = write_once(allowed_books(asked.select("f", "part", "lang").dropDuplicates(["f"]), books), "allowed_books")
    terms = _exploded_terms(asked.dropDuplicates(["f", *SIG]), ["f", *SIG])
    top = top_k(signature_matches(terms, stored, keys=["f", *SIG], allowed=allowed), ["f", *SIG], k)
    hits = asked.select("query_id", "f", *SIG).join(enrich(top, books), ["f", *SIG])
    return hits.select(*plain.columns).unionByName(plain)


def allowed_books(filters: DataFrame, books: DataFrame) -> DataFrame:
    """(f, book_id) of the catalogued books that each of `filters` (f, part, lang, all case-folded) lets through."""
    named = books.select("book_id", casefold(F.col("author")).alias("author"), casefold(F.col("language")).alias("language"))
    by_author = filters.filter("part is not null")
    pairs = containing(by_author.select("part").distinct(), named.select(F.col("author").alias("value")).distinct())
    in_language = F.col("lang").isNull() | (F.col("lang") == F.col("language"))
    authors = by_author.join(pairs, "part").join(named, F.col("value") == F.col("author")).filter(in_language)
    languages = filters.filter("part is null").join(named, F.col("lang") == F.col("language"))
    return authors.select("f", "book_id").unionByName(languages.select("f", "book_id"))


def blank_query_errors(log: DataFrame) -> DataFrame:
    """(query_id, error) of the log rows that a search can't answer, to publish beside its hits."""
    return log.filter(is_blank(F.col("q"))).select("query_id", F.lit("blank query").alias("error"))


def search_response(log: DataFrame, postings: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """One nested response per log row, zero-hit and blank queries included.

    docs lists (id, title, author, lang) in rank order without the score;
    count is the number returned; blank queries carry error 'blank query'.
    """
    parsed = parse_queries(log)
    top = signature_top_hits(parsed, postings, books, k)
    docs = top.groupBy(*SIG).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", F.col("book_id").alias("id"), "title", "author", F.col("language").alias("lang")))
        ).alias("ranked")
    ).select(
        *SIG,
        F.transform("ranked", lambda d: F.struct(
            d["id"].alias("id"), d["title"].alias("title"), d["author"].alias("author"), d["lang"].alias("lang")
        )).alias("docs"),
    )
    empty = F.array().cast("array<struct<id:bigint,title:string,author:string,lang:string>>")
    out = parsed.join(docs, SIG, "left")
    return out.select(
        "query_id",
        F.col("q").alias("query"),
        "op",
        "author",
        "lang",
        F.coalesce(F.size("docs"), F.lit(0)).cast("int").alias("count"),
        F.coalesce("docs", empty).alias("docs"),
        F.when(F.col("blank"), F.lit("blank query")).alias("error"),
    )


def zero_hit_queries(log: DataFrame, postings: DataFrame) -> DataFrame:
    """(query, mode, searches) of normalized non-blank queries without any match."""
    parsed = parse_queries(log).filter(~F.col("blank"))
    matched = matched_signatures(signature_terms(parsed), postings)
    missing = parsed.join(matched, SIG, "left_anti")
    return missing.groupBy(normalized_query(F.col("words")).alias("query"), "mode").agg(
        F.count(F.lit(1)).alias("searches")
    )


def search_term_coverage(log: DataFrame, postings: DataFrame) -> DataFrame:
    """Per logged query term: uses (log rows), in_index and n_books."""
    terms = query_terms(log).filter(F.col("mode") != "error")
    uses = terms.groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    books = (
        postings.join(uses.select("term"), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_books"))
    )
    out = uses.join(books, "term", "left")
    return out.select(
        "term",
        "uses",
        F.col("n_books").isNotNull().alias("in_index"),
        F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"),
    )


def search_one(postings: DataFrame, books: DataFrame | None, q: str, op: str = "and", k: int = TOP_K) -> DataFrame:
    """Answer one request: ranked hits (rank, book_id, score[, title, author, language]).

    A blank query is an error, as for a request without text.
    """
    if q is None or not q.strip():
        raise ValueError(f"the query {q!r} is blank")
    spark = postings.sparkSession
    log = spark.createDataFrame([(0, q, op)], "query_id long, q string, op string")
    parsed = parse_queries(log)
    top = signature_top_hits(parsed, postings, books, k)
    return top.drop(*SIG)

