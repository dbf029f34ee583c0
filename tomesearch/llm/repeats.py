"""Passages that several documents share, found with a sparse suffix array.

Suffixes are kept only where content selects them: at the smallest hash of
every `spacing` neighbouring word groups. Equal passages select equal places,
so a passage of `length` words has a kept suffix whose first
`length - spacing + 1` words, its beginning, lie inside it. Suffixes that begin
alike in several documents are compared by the words around that beginning.
Where all of them have the same surroundings, the match extends over the whole
of these. The others are sorted by each stretch of surroundings that makes
`length` words with the beginning, and equal neighbours in the order show how
far one match extends to the left and to the right.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.contamination import merged
from tomesearch.llm.rows import map_rows, saved, text_function, words

GROUP = 5  # words whose hash decides whether a suffix is kept
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))


class WordCodes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


class Runs:
    """Hashes of runs of codes along the last axis, the same wherever a run stands."""

    def __init__(self, codes: np.ndarray):
        n = codes.shape[-1]
        up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, ODD)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, INVERSE)])
        self.total = np.zeros((*codes.shape[:-1], n + 1), np.uint64)
        np.cumsum(codes * up, axis=-1, out=self.total[..., 1:])

    def between(self, starts, ends) -> np.ndarray:
        return _mix((self.total[..., ends] - self.total[..., starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        last = len(self.down) - size
        return self.between(slice(0, last), slice(size, last + size))


def suffixes(codes: np.ndarray, length: int, spacing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the kept suffixes, hashes of their beginnings, and hashes of these with all their surroundings."""
    n, reach = len(codes), length - spacing + 1
    if n < length:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = Runs(codes)
    order = np.lib.stride_tricks.sliding_window_view(runs.every(GROUP), spacing)
    least = np.zeros(n, bool)
    for at in range(0, len(order), 1 << 16):
        part = order[at : at + (1 << 16)]
        least[at + np.arange(len(part)) + part.argmin(axis=1)] = True
    places = np.flatnonzero(least[: n - reach + 1])
    starts, ends = np.maximum(places - spacing + 1, 0), np.minimum(places + length, n)
    cut = ((places - starts) * length + ends - places).astype(np.uint64)  # texts may end within the surroundings
    keys, wholes = runs.between(places, places + reach), _mix(runs.between(starts, ends) + cut)
    return places.astype(np.int32), keys.view(np.int64), wholes.view(np.int64)


def _stretches(rows: list[tuple], length: int, spacing: int):
    """Hashes of the `length` words from each of `spacing` starts on around each row's beginning.

    Returns the hashes, the row of each, and the start of each; only those that lie within the text.
    """
    keys, arounds, _, _, places, sizes = list(zip(*rows))[:6]
    around = np.frombuffer(b"".join(arounds), "<u4").reshape(len(rows), -1).astype(np.uint64)
    steps = np.arange(spacing)
    found = Runs(around).every(spacing - 1) + np.array(keys, np.int64).view(np.uint64)[:, None] * ODD
    found = _mix(found + steps.astype(np.uint64))
    starts = np.array(places)[:, None] - spacing + 1 + steps
    row, step = np.nonzero((starts >= 0) & (starts + length <= np.array(sizes)[:, None]))
    return found[row, step], row, starts[row, step]


def _matches(rows: list[tuple], length: int, spacing: int):
    """(doc, doc_id, start, end, whether an earlier document has it too, None) of stretches that several documents have.

    Stretches of one row join into one, as all of them hold the row's
    beginning. Documents are in the order of doc_id; those without one come
    last, in the order of their hashes.
    """
    found, row, starts = _stretches(rows, length, spacing)
    if not len(found):
        return
    docs = np.array([r[2] for r in rows])
    orders = [(r[3] is None, r[2] if r[3] is None else r[3]) for r in rows]
    rank = {order: n for n, order in enumerate(sorted(set(orders)))}
    ranks = np.array([rank[order] for order in orders])
    by = np.argsort(found, kind="stable")
    found, row, starts = found[by], row[by], starts[by]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    size = np.diff(np.r_[first, len(found)])
    least = lambda values: np.repeat(np.minimum.reduceat(values[row], first), size)
    shared = least(docs) != np.repeat(np.maximum.reduceat(docs[row], first), size)
    for earlier, those in ((False, shared), (True, shared & (least(ranks) < ranks[row]))):
        low, high = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
        np.minimum.at(low, row[those], starts[those])
        np.maximum.at(high, row[those], starts[those])
        for n in np.flatnonzero(high >= 0).tolist():
            yield rows[n][2], rows[n][3], int(low[n]), int(high[n]) + length, earlier, None


def _compare(length: int, spacing: int, crowd: int):
    """Compares rows (key, around, doc, doc_id, place, n_words, holders), sorted by key, some thousand whole keys at a time.

    The rows of a key with more than `crowd` holders lie in several tasks:
    their stretches are returned with their hashes, to be compared by Spark.
    """

    def compare(rows):
        held, key = [], None
        for row in rows:
            if len(held) >= crowd and row[0] != key or len(held) >= 2 * crowd:
                yield from settle(held)
                held = []
            held.append(row)
            key = row[0]
        if held:
            yield from settle(held)

    def settle(rows):
        few, many = [r for r in rows if r[6] <= crowd], [r for r in rows if r[6] > crowd]
        if few:
            yield from _matches(few, length, spacing)
        if many:
            found, row, starts = _stretches(many, length, spacing)
            for h, n, start in zip(found.view(np.int64).tolist(), row.tolist(), starts.tolist()):
                yield many[n][2], many[n][3], start, start + length, None, h

    return compare


def _earlier(first: str, least: str) -> F.Column:
    """Whether a document before this row's is among those with these smallest doc_id and doc."""
    return F.coalesce(F.col(first) < F.col("doc_id"), F.col(first).isNotNull() | (F.col(least) < F.col("doc")))


def find_repeats(docs: DataFrame, length: int = 50, spacing: int = 25, crowd: int = 20_000) -> DataFrame:
    """Passages of `length` words or more that also stand in another document.

    Words are split at ASCII white space and compared with A-Z lower-cased.
    The passages hold exactly the words that lie in `length` words in a row
    which one other document has too; passages that touch or overlap are
    reported as one. A beginning with more than `crowd` holders is compared in
    several tasks, with the same result.

    Returns a row per input row of `docs` (doc_id, text): doc_id, n_words,
    n_repeated, spans (start and end word of each passage) and extra, the
    spans to cut so that each passage stays in its smallest doc_id: every word
    in them is in a passage that a smaller doc_id has. A missing id counts as
    larger than all others, and of documents without one the first by hash keeps the passage. A
    document is an id with its text: repeated rows are one document, and
    repeats inside one document do not count. Null and empty texts have no words.
    """
    reach, beside = length - spacing + 1, spacing - 1

    def make_scan():
        known = WordCodes()

        def scan(text):
            codes = known.of(words(text))
            return len(codes), *suffixes(codes, length, spacing)

        return scan

    def make_surroundings():
        known = WordCodes()
        near = np.r_[0:beside, beside + reach : 2 * beside + reach]

        def surroundings(row):
            codes = (known.of(words(row["text"])) >> np.uint64(32)).astype("<u4")
            padded = np.pad(codes, beside)
            return ([{**m, "n_words": len(codes), "around": padded[m["place"] + near].tobytes()} for m in row["marks"]],)

        return surroundings

    def make_spans():
        def spans(row):
            n, found = row["n_words"], [(s["start"], s["end"], s["earlier"]) for s in row["found"] or ()]
            found += [(max(m["place"] - beside, 0), min(m["place"] + length, n), m["earlier"]) for m in row["whole"] or ()]
            both = merged([s[:2] for s in found]), merged([s[:2] for s in found if s[2]])
            return tuple([{"start": a, "end": b} for a, b in part] for part in both)

        return spans

    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc = F.xxhash64("doc_id", "text").alias("doc")
    scan = text_function(make_scan, "n_words long, places array<int>, keys array<long>, wholes array<long>")
    kept = saved(docs.select("doc_id", doc, scan("text").alias("f")).select("doc_id", "doc", "f.*"), "suffixes")
    zipped = F.explode(F.arrays_zip("keys", "places", "wholes")).alias("s")
    each = kept.select("doc_id", "doc", zipped).select(
        "doc_id", "doc", F.col("s.keys").alias("key"), F.col("s.places").alias("place"), F.col("s.wholes").alias("whole")
    )
    shared = (
        each.groupBy("key").agg(
            F.min("doc").alias("least"), F.max("doc").alias("most"), F.min("doc_id").alias("first"),
            F.min("whole").alias("a"), F.max("whole").alias("b"), F.count("*").alias("holders"),
        )
        .where("least != most").select("key", "least", "first", "holders", F.expr("a = b").alias("alike"))
    )
    mark = F.struct("place", "key", "holders")
    marks = saved(
        each.drop("whole").join(shared, "key").groupBy("doc").agg(
            F.collect_set(F.when(F.col("alike"), F.struct("place", _earlier("first", "least").alias("earlier")))).alias("whole"),
            F.collect_set(F.when(~F.col("alike"), mark)).alias("marks"),
        ),
        "shared-suffixes",
    )
    around = text_function(make_surroundings, "s array<struct<key:long,around:binary,place:int,n_words:int,holders:long>>")
    unlike = (
        docs.select(doc, "doc_id", "text").join(marks.where(F.size("marks") > 0).select("doc", "marks"), "doc")
        .select("doc", "doc_id", F.explode(around(F.struct("text", "marks"))["s"]).alias("s"))
        .select("s.key", "s.around", "doc", "doc_id", "s.place", "s.n_words", "s.holders")
        .repartition("key", F.expr(f"pmod(doc, 1 + holders div {crowd + 1})")).sortWithinPartitions("key")
    )
    columns = f"doc long, doc_id {id_type}, start int, end int, earlier boolean, stretch long"
    compared = saved(map_rows(unlike, _compare(length, spacing, crowd), columns), "compared-suffixes")
    crowded = compared.where("stretch is not null").drop("earlier")
    held = (
        crowded.groupBy("stretch")
        .agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.min("doc_id").alias("first"))
        .where("least != most")
    )
    span = F.struct("start", "end", "earlier")
    found = (
        compared.where("stretch is null").select("doc", "start", "end", "earlier")
        .unionByName(crowded.join(held, "stretch").select("doc", "start", "end", _earlier("first", "least").alias("earlier")))
        .groupBy("doc").agg(F.collect_set(span).alias("found"))
    )
    spans_type = "array<struct<start:int,end:int>>"
    spans = marks.select("doc", "whole").join(found, "doc", "left")
    merge = text_function(make_spans, f"spans {spans_type}, extra {spans_type}")
    return (
        kept.select("doc_id", "doc", "n_words").join(spans, "doc", "left")
        .select("doc_id", "n_words", merge(F.struct("n_words", "whole", "found")).alias("f"))
        .select("doc_id", "n_words", "f.*")
        .select(
            "doc_id", "n_words",
            F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_repeated"),
            "spans", "extra",
        )
    )
