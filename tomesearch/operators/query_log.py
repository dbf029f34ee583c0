"""Reports over the search log: most frequent searches, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.functions.paths import utc_hour
from tomesearch.operators.search import normalized_query, parse_queries


def normalized_searches(log: DataFrame) -> DataFrame:
    """(query_id, asked_at, query) for every non-blank search; query is the normalized text."""
    parsed = parse_queries(log)
    cols = ["query_id"] + (["asked_at"] if "asked_at" in log.columns else [])
    return parsed.filter(~F.col("blank")).select(*cols, normalized_query(F.col("words")).alias("query"))


def top_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent normalized searches, ties by query text; rank 1..k."""
    counts = normalized_searches(log).groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
    top = counts.orderBy(F.desc("searches"), "query").limit(k)
    w = Window.orderBy(F.desc("searches"), "query")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query", "searches")


def query_completions(log: DataFrame, k: int = 10) -> DataFrame:
    """(prefix, rank, query, searches): the k most frequent normalized queries for every typed beginning.

    Ties go by query text. Queries are counted before they are cut into
    prefixes, and each task keeps only k queries of a prefix for the shuffle.
    """
    counts = normalized_searches(log).groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
    cuts = counts.select("query", "searches", F.explode(F.sequence(F.lit(1), F.length("query"))).alias("n"))
    typed = cuts.select(F.substring("query", F.lit(1), F.col("n")).alias("prefix"), "query", "searches")
    w = Window.partitionBy("prefix").orderBy(F.desc("searches"), "query")
    ranked = typed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "query", "searches")


def query_heavy_hitters_approx(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalized searches with at least `min_share` of all non-blank searches.

    A frequent-items sketch at half the share bounds the candidates to
    2 / min_share values with no false negatives, using bounded memory per
    task. The candidates are then counted in a second pass over the log, so
    every reported count is exact.
    """
    searches = normalized_searches(log).select("query")
    support = min_share / 2
    candidates = searches.freqItems(["query"], support).select(
        F.explode("query_freqItems").alias("query")
    )
    total = searches.select(F.count(F.lit(1))).scalar()
    counted = searches.join(F.broadcast(candidates), "query", "left_semi").groupBy("query").agg(
        F.count(F.lit(1)).alias("approx_searches")
    )
    return counted.filter(F.col("approx_searches") >= F.lit(min_share) * total)


def signature_reuse_hourly(log: DataFrame) -> DataFrame:
    """Per UTC hour of asked_at: how much search work repeated queries save.

    A signature is a query's mode with its sorted words: two searches with the
    same signature have the same hits, and batch search answers each signature
    once. Per hour: searches (log rows), blank searches, distinct signatures,
    reused rows (non-blank rows beyond the first of their signature) and
    reuse_share (reused over non-blank rows, null when there is none).
    """
    parsed = parse_queries(log)
    sig1 = F.when(~F.col("blank"), F.col("sig1"))
    per = parsed.groupBy(utc_hour(F.col("asked_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_distinct(sig1, F.col("sig2")).alias("signatures"),
    )
    asked = F.col("searches") - F.col("blank")
    reused = asked - F.col("signatures")
    return per.select(
        "hour_start", "searches", "blank", "signatures",
        reused.alias("reused"),
        F.when(asked > 0, reused / asked).alias("reuse_share"),
    )
