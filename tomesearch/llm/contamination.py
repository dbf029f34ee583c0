"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Texts are normalised to lower-case alphanumeric words. A window of `window`
item words that occurs in a document holds at least one of the item's aligned
pieces of half that length, so the automaton holds these pieces only, and each
hit is extended word by word to the longest match. Its spans are mapped back
to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.rows import alnum_words, text_function

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
RUNS = "runs array<struct<first:int,last:int,start:int,end:int>>"


class Matcher:
    """An automaton over the pieces of a block of items (item_id, text)."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.window, self.items = window, [(i, w) for i, w in ((i, alnum_words(t)) for i, t in items) if w]
        places = defaultdict(list)
        for n, (_, words) in enumerate(self.items):
            size = (window + 1) // 2 if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places[b" ".join(words[at : at + size])].append((n, at, size))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(f" {piece.decode('latin-1')} ", found)
        if places:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged half-open runs of document words inside item windows, and the items found."""
        if not self.items or not words:
            return [], set()
        text = f" {b' '.join(words).decode('latin-1')} "
        hits = list(self.automaton.iter(text))
        if not hits:
            return [], set()
        after = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)  # the space behind word i is at i + 1
        spans, ids, reach = [], set(), {}
        for end, found in hits:
            stop = int(np.searchsorted(after, end))
            for n, at, size in found:
                item_id, item = self.items[n]
                first, last, shift = stop - size, stop, stop - size - at
                if last <= reach.get((n, shift), 0):
                    continue
                while first > 0 and first > shift and words[first - 1] == item[first - 1 - shift]:
                    first -= 1
                while last < len(words) and last - shift < len(item) and words[last] == item[last - shift]:
                    last += 1
                reach[n, shift] = last
                if last - first >= min(self.window, len(item)):
                    spans.append((first, last))
                    ids.add(item_id)
        return merged(spans), ids


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _scan(items: list[tuple], window: int):
    """A column function of a text: n_words, runs of hit words with their place in the text, and item_ids."""

    def make():
        matcher = Matcher(items, window)

        def scan(text):
            found = alnum_words(text)
            runs, ids = matcher.runs(found)
            at = [m.span() for m in WORD.finditer(text)] if runs else []
            return (
                len(found),
                [{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in runs],
                [i for i in ids if i is not None],
            )

        return scan

    return text_function(make, f"n_words long, {RUNS}, item_ids array<long>")


def _union(runs: list[dict]) -> tuple[list[dict]]:
    """Runs of several blocks merged where they meet."""
    out: list[dict] = []
    for r in sorted(runs, key=lambda r: r["first"]):
        if out and r["first"] <= out[-1]["last"]:
            if r["last"] > out[-1]["last"]:
                out[-1] |= {"last": r["last"], "end": r["end"]}
        else:
            out.append(dict(r))
    return (out,)


def _blocks(benchmark: DataFrame, block_bytes: int):
    """The benchmark in blocks of about `block_bytes`, the bound on what an executor's automaton holds."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    for b in range(n):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(n)) == b
        yield [tuple(r) for r in benchmark.where(mine).select("item_id", "text").collect()]


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, block_bytes: int = 4 << 20
) -> DataFrame:
    """How much of each document lies inside passages of benchmark items.

    A window is `window` consecutive words of an item, or a shorter item
    whole. Document words inside an occurrence of a window are hit, and a
    document is contaminated if at least `percent` of its words are.

    Returns a row per input row: row (all its columns), n_words, n_hit,
    item_ids (found items, sorted as text), spans (start and end of each hit
    passage in the original text, in code points) and contaminated. Null texts have
    no words. Items without words match nothing; items without an id count as
    hits but are not listed. A benchmark larger than `block_bytes` is matched
    in blocks of that size, each by its own automaton.
    """
    matched = docs.select(F.struct("*").alias("row"), "text")
    names = []
    for items in _blocks(benchmark, block_bytes):
        names.append(f"f{len(names)}")
        matched = matched.withColumn(names[-1], _scan(items, window)("text"))
    found = matched.select(
        "row", "f0.n_words", F.concat(*(f"{f}.runs" for f in names)).alias("runs"),
        F.array_sort(F.transform(F.concat(*(f"{f}.item_ids" for f in names)), lambda i: i.cast("string"))).alias("item_ids"),
    )
    if len(names) > 1:
        found = found.withColumn("runs", text_function(lambda: _union, RUNS)("runs")["runs"])
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return found.withColumn("n_hit", n_hit).select(
        "row", "n_words", "n_hit", "item_ids",
        F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
    )
