"""Groups of words that differ by one letter, each with the spelling that the corpus prefers.

Two words are one edit apart if their common beginning and common end together
cover the longer word but one letter. Words are laid out in tiles that agree on
all but one window of letters, as padded matrices of code points, and every
tile is compared with itself or with another tile of its group in one step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.lines import LOWER, UPPER
from tomesearch.llm.rows import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
CELLS = 4_000_000  # code points compared in one step


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word: every run of Latin letters in the texts, with A-Z lower-cased; none for null."""
    ascii_only = F.octet_length("text") == F.char_length("text")
    text = F.when(ascii_only, F.lower("text")).otherwise(F.translate("text", UPPER, LOWER))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _tiles(words: DataFrame, windows: int, most: int) -> DataFrame:
    """Every word in each group of words that agree with it outside one window of letters.

    A group belongs to words of `size` letters and of one fewer. Groups of over
    `most` words are cut into blocks, and each pair of blocks is a tile.
    """
    length = F.char_length("word")
    size, part = F.col("size"), F.col("part")
    placed = (
        words.select("word", "n", length.alias("length"))
        .withColumn("size", F.explode(F.array(F.col("length"), F.col("length") + 1)))
        .withColumn("part", F.explode(F.array(*map(F.lit, range(windows)))))
        .withColumn("first", F.floor(part * size / windows).cast("int"))
        .withColumn("after", F.floor((part + 1) * size / windows).cast("int"))
        .where("first < after")
        .withColumn("key", F.xxhash64("size", "part", F.expr("left(word, first)"), F.expr("right(word, size - after)")))
        .select("size", "key", "first", "after", "word", "n")
    )
    large = placed.groupBy("size", "key").count().where(F.col("count") > most)
    blocks = large.select("size", "key", F.ceil(F.col("count") / most).cast("int").alias("blocks"))
    own = F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64("word"), F.col("blocks"))).cast("int")
    return (
        placed.join(blocks, ["size", "key"], "left")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .select("*", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
        .drop("blocks", "other")
    )


def _matrix(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int, right: bool) -> np.ndarray:
    """The words' code points, one word a row, padded with zeros to `size` on one side."""
    at = np.arange(size) - (size - lengths[:, None] if right else 0)
    inside = (at >= 0) & (at < lengths[:, None])
    return np.where(inside, codes[np.where(inside, starts[:, None] + at, 0)], 0)


def _single_edits(tile: dict[str, np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words one edit apart, among rows sorted by tile, all of groups of one size."""
    words = tile["word"]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    new = np.r_[True, np.any([tile[c][1:] != tile[c][:-1] for c in ("key", "row", "column")], axis=0)]
    group = np.cumsum(new)
    step = max(1, CELLS // size)
    for shift in range(1, int(np.bincount(group).max())):
        left = np.flatnonzero(group[shift:] == group[:-shift])
        across = (tile["block"][left] != tile["block"][left + shift]) | (tile["row"][left] == tile["column"][left])
        left = left[across]
        for at in range(0, len(left), step):
            a = left[at : at + step]
            b = a + shift
            same = [
                _matrix(codes, starts[a], lengths[a], size, right) == _matrix(codes, starts[b], lengths[b], size, right)
                for right in (False, True)
            ]
            begin, end = same[0].argmin(axis=1), same[1][:, ::-1].argmin(axis=1)
            # The first letter that differs lies in one window, so each pair is found in one group only.
            near = (begin + end >= size - 1) & (tile["first"][a] <= begin) & (begin < tile["after"][a])
            yield a[near], b[near]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, near and near_n for both words of each pair; the rows come sorted by size and tile."""
    names = ["size", "key", "row", "column"]

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = {c: table[c].to_numpy() for c in table.column_names}
        edges = np.flatnonzero(np.diff(columns["size"], prepend=-1, append=-1))
        for start, stop in zip(edges, edges[1:]):
            tile = {c: v[start:stop] for c, v in columns.items()}
            for a, b in _single_edits(tile, int(tile["size"][0])):
                a, b = np.r_[a, b], np.r_[b, a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile["word"][a], pa.string()), pa.array(tile["word"][b], pa.string()), pa.array(tile["n"][b])],
                    names=["word", "near", "near_n"],
                )

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if table.num_rows:
            last = np.all([(v := table[c].to_numpy()) == v[-1] for c in names], axis=0)
            cut = int(last.argmax())  # the last tile may go on in the next batch
            yield from found(table.slice(0, cut)) if cut else ()
            rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield from found(rest)


def near_words(words: DataFrame, windows: int = 3, most: int = 2000) -> DataFrame:
    """word, near, near_n for every two of `words` (word, n) that one inserted, deleted or replaced letter parts.

    `words` has each word once. Both directions of a pair are returned.
    """
    tiles = _tiles(words, windows, most)
    order = ["size", "key", "row", "column"]
    return tiles.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare, "word string, near string, near_n long")


def final_forms(links: DataFrame) -> DataFrame:
    """word and root, the last word reached from it along `links` (word, form), which hold no circle."""
    roots = links.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(onward, "root", "left"), "spelling-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if not step.where("next is not null").head(1):
            return roots


def variants(runs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The distinct words of `runs` (word), with the spelling that each is probably a variant of.

    Words of at least `min_chars` code points and `min_count` occurrences count.
    Returns word, form, root, n, n_near and form_n: n occurrences, n_near words
    one edit away, and as form the most frequent of them (of equals, the first
    by code points) if it is at least `ratio` times as frequent, else null. The
    root is the last word along the forms, or the word itself. Null words are
    left out.
    """
    words = saved(
        runs.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
        "spelling-words",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    preferred = -F.col("best.n") >= ratio * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word", F.when(preferred, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(preferred, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = final_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
