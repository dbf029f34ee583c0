"""Quality rules for documents: fixed limits on length and repetition, then robust outlier detection.

Word statistics of each text become a small vector. For every language and
source a minimum-covariance-determinant estimate describes the vectors of
ordinary documents, and documents far from it by Mahalanobis distance are
rejected. The estimate's concentration steps run over all documents: each step
adds up, per group and band of distance, the moments of the vectors, and the
next estimate comes from the nearest bands that hold `share` of the group.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.rows import saved, text_function

SYMBOLS = "#*$%&|<>"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct long"
VECTOR = ("x0", "x1", "x2")
FLOOR = np.array([0.01, 0.005, 0.05])  # least spread taken for each entry, so that a constant one rejects nothing slight
PRIOR_WORDS, PRIOR_CHARS = 50, 5  # ordinary words added to each text, which steady the statistics of short ones
BANDS = 16  # of distance for each doubling
CHI2_MEDIAN = 2.366  # of three degrees of freedom
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def repeated_words(words: list[str], size: int = 8) -> int:
    """Words inside windows of `size` words that occur twice or more in the list, the first one included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = sum(codes[i : i + n] * POWERS[i] for i in range(size))
    in_order = np.sort(rolled)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(rolled, twice)).tolist()
    seen = Counter(tuple(words[i : i + size]) for i in at)  # equal sums are checked word by word
    inside = np.zeros(len(words) + 1, np.int64)
    for i in at:
        if seen[tuple(words[i : i + size])] > 1:
            inside[i] += 1
            inside[i + size] -= 1
    return int((np.cumsum(inside) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The word statistics of STATS; all zero for null."""
    data = (text or "").encode()
    words = data.split()
    seen, repeats = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip():
            seen.add(line)
    chars = len(text or "") - sum(map(data.count, b" \t\n\x0b\x0c\r"))
    return len(words), chars, sum(map(data.count, SYMBOLS.encode())), repeats, repeated_words(words), len(set(words))


def _vector() -> list[Column]:
    """Logarithms of mean word length, of distinct words against all, and of symbols a word."""
    n = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_CHARS) / n),
        F.log((F.col("n_distinct") + PRIOR_WORDS) / n) / F.log(n),
        F.log1p(F.col("n_symbols") / F.greatest("n_words", F.lit(1))),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance of the vector from its group's estimate."""
    d = len(VECTOR)
    off = [F.col(x) - F.col("mean")[i] for i, x in enumerate(VECTOR)]
    return sum(off[i] * off[j] * F.col("precision")[i * d + j] for i in range(d) for j in range(d))


def _estimate(share: float):
    """A column function: the next estimate from (band, n, sums, products) of a group, and the median distance to the last one."""
    d = len(VECTOR)
    pairs = list(combinations_with_replacement(range(d), 2))

    def step(bands):
        bands = sorted(bands, key=lambda b: b["band"])
        upto = np.cumsum([b["n"] for b in bands])
        near = bands[: int(np.searchsorted(upto, share * upto[-1])) + 1]
        n = sum(b["n"] for b in near)
        mean = sum(np.array(b["sums"]) for b in near) / n
        cov = np.zeros((d, d))
        for (i, j), p in zip(pairs, sum(np.array(b["products"]) for b in near) / n):
            cov[i, j] = cov[j, i] = p - mean[i] * mean[j]
        precision = np.linalg.inv(cov + np.diag(FLOOR**2))
        middle = bands[int(np.searchsorted(upto, upto[-1] / 2))]["band"]
        return mean.tolist(), precision.ravel().tolist(), float(2 ** ((middle + 0.5) / BANDS))

    return text_function(lambda: step, "mean array<double>, precision array<double>, median double")


def _concentrate(vectors: DataFrame, model: DataFrame, share: float) -> DataFrame:
    """One concentration step for every group."""
    x = [F.col(c) for c in VECTOR]
    band = F.floor(F.log2(F.greatest(_distance(), F.lit(1e-6))) * BANDS).cast("int")
    bands = (
        vectors.join(model, "cell").groupBy("cell", band.alias("band"))
        .agg(
            F.count("*").alias("n"), F.array(*(F.sum(a) for a in x)).alias("sums"),
            F.array(*(F.sum(a * b) for a, b in combinations_with_replacement(x, 2))).alias("products"),
        )
    )
    grouped = bands.groupBy("cell").agg(F.collect_list(F.struct("band", "n", "sums", "products")).alias("bands"))
    return grouped.select("cell", _estimate(share)("bands").alias("m")).select("cell", "m.*")


def statistics(docs: DataFrame) -> DataFrame:
    """A row per input row: row (all its columns), source_key, lang_key and the counts of STATS."""
    found = text_function(lambda: text_stats, STATS)("text")
    return docs.select(
        F.struct("*").alias("row"), F.to_json(F.struct("lang", "source")).alias("source_key"),
        F.to_json(F.struct("lang")).alias("lang_key"), found.alias("s"),
    ).select("row", "source_key", "lang_key", "s.*")


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _cells(usable: DataFrame, min_rows: int) -> DataFrame:
    """For every source_key, the cell whose estimate judges it, and the cells whose estimates its rows feed.

    Cells are sources, whole languages and the whole table; the larger ones
    are made only where a small source needs them.
    """
    sources = saved(usable.groupBy("source_key", "lang_key").agg(F.count("*").alias("n")), "quality-sources")
    langs = sources.groupBy("lang_key").agg(F.sum("n").alias("lang_n"), F.min("n").alias("least"))
    rare_langs = not langs.where(F.col("lang_n") < min_rows).isEmpty()
    large, large_lang = F.col("n") >= min_rows, F.col("lang_n") >= min_rows
    lang, everything = F.concat(F.lit("*"), "lang_key"), F.lit("*")
    feeds = F.array(
        F.when(large, F.col("source_key")), F.when(large_lang & (F.col("least") < min_rows), lang), F.when(F.lit(rare_langs), everything)
    )
    return sources.join(langs, "lang_key").select(
        "source_key", F.when(large, F.col("source_key")).when(large_lang, lang).otherwise(everything).alias("cell"),
        F.array_compact(feeds).alias("feeds"),
    )


def fit(stats: DataFrame, share: float = 0.75, steps: int = 5, min_rows: int = 50) -> DataFrame:
    """Estimates of ordinary documents for every source_key: mean, precision and median distance.

    `stats` has the columns of `statistics`; rows that fail the fixed rules
    are left out. A source with fewer than `min_rows` rows in a language is
    judged by the estimate of the whole language, and where that has too few
    rows as well, by the one of all rows. There is no estimate only where the
    whole table has fewer than `min_rows` rows.
    """
    usable = stats.where(~base_failed()).select("source_key", "lang_key", *(v.alias(x) for v, x in zip(_vector(), VECTOR)))
    cells = saved(_cells(usable, min_rows), "quality-cells")
    vectors = saved(
        usable.join(cells.drop("cell"), "source_key").select(F.explode("feeds").alias("cell"), *VECTOR), "quality-vectors"
    )
    spread = [F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000) for x in VECTOR]
    start = vectors.groupBy("cell").agg(F.count("*").alias("n"), *(s.alias(f"q{i}") for i, s in enumerate(spread)))
    d = len(VECTOR)
    variance = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) + float(FLOOR[i] ** 2) for i in range(d)]
    model = saved(
        start.where(F.col("n") >= min_rows).select(
            "cell", F.array(*(F.col(f"q{i}")[1] for i in range(d))).alias("mean"),
            F.array(*(1 / variance[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d))).alias("precision"),
        ),
        "quality-model",
    )
    for _ in range(steps):
        model = saved(_concentrate(vectors, model, share).drop("median"), "quality-model")
    middle = _concentrate(vectors, model, share).select("cell", "median")
    return saved(cells.drop("feeds").join(model, "cell").join(middle, "cell").drop("cell"), "quality-model")


def judge(stats: DataFrame, model: DataFrame, cutoff: float = 7.0) -> DataFrame:
    """`stats` with base_failed, distance and kept.

    Where the estimate, made from the nearest documents, is too narrow for
    the middle one, the distance is scaled down to fit it; it is null where there is no estimate. Documents beyond
    `cutoff`, and those that fail the fixed rules, are not kept. A null text
    has no words and fails; null languages and sources are groups of their own.
    """
    placed = stats.select("*", *(v.alias(x) for v, x in zip(_vector(), VECTOR))).join(model, "source_key", "left")
    distance = F.sqrt(_distance() * CHI2_MEDIAN / F.greatest("median", F.lit(CHI2_MEDIAN)))
    return (
        placed.withColumn("base_failed", base_failed()).withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
        .drop(*VECTOR, "mean", "precision", "median")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass, as they came; the statistics are computed once to fit and once to judge."""
    stats = statistics(docs)
    model = fit(saved(stats.drop("row"), "quality-stats"))
    return judge(stats, model).where("kept").select("row.*")
