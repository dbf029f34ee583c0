"""Phrases whose words occur together far more often than apart, counted level by level.

A double-array trie holds the frequent phrases of one length and goes to every
task. There numpy moves all text positions through it at once, one word at a
time. Where a frequent phrase ends and another begins one word later, the two
make a candidate that is one word longer; only these are counted, and Spark
sums the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesearch.llm.rows import saved

SLICE = 4 << 20  # bytes of text that a task works on at once

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))  # between the pieces of a text
LETTERS = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))


class PhraseTrie:
    """A double-array trie of phrases of one length, with a root for each language.

    A word's number is written as two digits, so that a state's children lie
    close together. From state s, digit d leads to base[s] + d if check names s
    there. State 0 is a dead end.
    """

    def __init__(self, phrases: pa.Table):
        """`phrases` has id, lang and words."""
        lang = phrases["lang"].combine_chunks().dictionary_encode()
        flat = phrases["words"].combine_chunks().flatten().dictionary_encode()
        self.langs, self.words, n = lang.dictionary, flat.dictionary, phrases.num_rows
        self.digit = int(len(self.words) ** 0.5) + 1
        path = flat.indices.to_numpy().reshape(n, -1)
        self.depth = path.shape[1]
        path = np.stack(np.divmod(path, self.digit), axis=2).reshape(n, -1)
        order = np.lexsort([*path.T[::-1], lang.indices.to_numpy()])
        path, self.ids = path[order], phrases["id"].to_numpy()[order]
        self.roots = np.arange(1, len(self.langs) + 1, dtype=np.int32)
        self.floor = self.end = len(self.langs) + 1  # the first slot that may be free, and the slot after the last taken one
        self.base, self.check = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self._reserve()
        self.check[: self.end] = -2  # taken, and no state's child
        state = self.roots[lang.indices.to_numpy()[order]]
        for digits in path.T:
            new = np.r_[True, (state[1:] != state[:-1]) | (digits[1:] != digits[:-1])]
            state = self._add(state[new], digits[new])[np.cumsum(new) - 1]
        size = self.end + self.digit
        self.base, self.check = self.base[:size].copy(), self.check[:size].copy()
        self.phrase = np.zeros(size, np.int32)
        self.phrase[state] = np.arange(n)

    def _reserve(self, more: int = 0) -> None:
        """Room for `more` slots at the end, and any digit after them."""
        size = self.end + more + 2 * self.digit
        if size > len(self.check):
            grown = max(size, 2 * len(self.check)) - len(self.check)
            self.check = np.r_[self.check, np.full(grown, -1, np.int32)]
            self.base = np.r_[self.base, np.zeros(grown, np.int32)]

    def _add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """New states for the children of `parents`, which come grouped."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        made = np.zeros(len(parents), np.int32)
        for i in np.argsort(-sizes, kind="stable")[: (sizes > 1).sum()]:
            children = slice(starts[i], starts[i] + sizes[i])
            made[children] = slots = self._place(digits[children])
            self.check[slots] = parents[starts[i]]
            self.end = max(self.end, int(slots[-1]) + 1)
        single = starts[sizes == 1]
        self._reserve(len(single))
        made[single] = np.flatnonzero(self.check == -1)[: len(single)]
        self.check[made[single]] = parents[single]
        self.end = max(self.end, int(made.max(initial=0)) + 1)
        self.base[parents] = made - digits
        return made

    def _place(self, digits: np.ndarray) -> np.ndarray:
        """Free slots as far from each other as the digits, among the next few or else at the end."""
        self._reserve()
        free = self.floor + np.flatnonzero(self.check[self.floor : min(self.end, self.floor + 1024)] == -1)
        slots = free[:, None] + (digits - digits[0])
        fits = np.flatnonzero((self.check[slots] == -1).all(axis=1))
        if len(fits):
            return slots[fits[0]]
        if self.floor + 1024 < self.end:
            self.floor += 128
        return self.end + digits - digits[0]

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where each state goes with its word; unknown words are -1."""
        for digits in np.divmod(words, self.digit):
            to = self.base[states] + digits
            states = np.where(self.check[to] == states, to, 0)
        return np.where(words >= 0, states, 0)


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts, A-Z lower-cased, with the piece and the text that each belongs to."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = FOLDED[data]
    inside = LETTERS[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets[:-1]] = True
    begins = begins[:-1]
    start = inside & (begins | np.r_[True, ~inside[:-1]][: len(data)])
    at = np.r_[np.flatnonzero(start[inside]), inside.sum()].astype(np.int32)
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data[inside]))
    piece = np.cumsum(begins | BREAKS[data], dtype=np.int32)[start]
    return words.dictionary_encode(), piece, np.searchsorted(offsets, np.flatnonzero(start), "right") - 1


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """lang and text of a few rows at a time."""
    for batch in batches:
        lang, text = batch.column(0), pc.fill_null(batch.column(1), "")
        step = max(1, batch.num_rows * SLICE // max(text.nbytes, 1))
        for at in range(0, batch.num_rows, step):
            yield lang.slice(at, step), text.slice(at, step)


def _longer(trie, whole: bool):
    """Counts of each phrase of the trie with the word after it: id, next and n.

    If the trie is `whole`, the phrase that begins one word later must be in it
    too. Then the trie knows both the phrase and the word, and they come as one
    number, `pair`, which `_spelt` turns back.
    """

    def run(batches):
        t = trie.value
        for lang, text in _slices(batches):
            words, piece, row = split_words(text)
            n = len(words) - t.depth
            if n <= 0:
                continue
            word = words.indices.to_numpy()
            code = pc.fill_null(pc.index_in(words.dictionary, t.words), -1).to_numpy()[word]
            root = pc.index_in(lang, t.langs)
            state = np.where(root.is_valid(), t.roots[pc.fill_null(root, 0).to_numpy()], 0)[row]
            for shift in range(t.depth):
                to = len(word) - shift
                state = t.step(state[:to], code[shift:])
                state[piece[shift:] != piece[:to]] = 0
            alive = (state[:n] > 0) & (piece[t.depth :] == piece[:n])
            if whole:
                alive &= state[1 : n + 1] > 0
            found = np.flatnonzero(alive)
            known, number = (t.words, code) if whole else (words.dictionary, word)
            pair, count = np.unique(t.phrase[state[found]].astype(np.int64) * len(known) + number[found + t.depth], return_counts=True)
            if whole:
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count)], names=["pair", "n"])
            else:
                yield _named(t, pair, known, pa.array(count))

    return run


def _named(t: PhraseTrie, pair: np.ndarray, words: pa.Array, count: pa.Array) -> pa.RecordBatch:
    """id, next and n for numbers that join a phrase of the trie with one of `words`."""
    phrase, word = np.divmod(pair, max(len(words), 1))
    return pa.RecordBatch.from_arrays([pa.array(t.ids[phrase]), words.take(pa.array(word)), count], names=["id", "next", "n"])


def _spelt(trie):
    """The pairs of a whole trie as id, next and n."""

    def run(batches):
        for batch in batches:
            yield _named(trie.value, batch.column(0).to_numpy(), trie.value.words, batch.column(1))

    return run


def extended(docs: DataFrame, phrases: DataFrame, min_count: int, most: int) -> DataFrame:
    """How often each of `phrases` (id, lang, words) is followed by each word within a piece: id, next, n.

    `docs` has lang and text. Only counts of at least `min_count` are returned.
    A trie holds at most `most` phrases, about 50 bytes each, which bounds what
    is sent to the tasks; more phrases take several tries, each with a pass of
    its own over the texts. With a single trie of phrases that have words, only
    numbers are shuffled, and words are written out for the counts that stay.
    """
    spark, blocks = docs.sparkSession, -(-phrases.count() // most) or 1
    texts, named = docs.select("lang", "text"), "id long, next string, n long"
    counts, tries = spark.createDataFrame([], named), []

    def enough(counts: DataFrame, *key: str) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)

    whole = False
    for b in range(blocks):
        block = phrases.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).select("id", "lang", "words").toArrow()
        if block.num_rows:
            trie = PhraseTrie(block)
            whole = blocks == 1 and trie.depth > 0
            tries.append(spark.sparkContext.broadcast(trie))
            if not whole:
                counts = counts.union(texts.mapInArrow(_longer(tries[-1], False), named))
    if whole:
        pairs = texts.mapInArrow(_longer(tries[0], True), "pair long, n long")
        found = saved(enough(pairs, "pair").mapInArrow(_spelt(tries[0]), named), "phrase-counts")
    else:
        found = saved(enough(counts, "id", "next"), "phrase-counts")
    for trie in tries:
        trie.destroy()
    return found


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, most: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and n of all phrases of up to `longest` words with `min_count` occurrences; lang and n of all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    no_words = F.expr("cast(array() as array<string>)")
    number = F.monotonically_increasing_id().alias("id")
    known = saved(docs.select("lang").distinct().select(number, "lang", no_words.alias("words")), "phrases")
    every = totals = None
    for size in range(1, longest + 1):
        counts = extended(docs, known, min_count if size > 1 else 1, most)
        if size == 1:
            totals = counts.groupBy("id").agg(F.sum("n").alias("n")).join(known, "id").select("lang", "n")
        longer = counts.where(F.col("n") >= min_count).join(known.select("id", "lang", "words"), "id")
        known = saved(longer.select(number, "lang", F.concat("words", F.array("next")).alias("words"), "n"), "phrases")
        found = known.select("lang", F.array_join("words", " ").alias("phrase"), F.lit(size).alias("size"), "n")
        every = found if every is None else every.unionByName(found)
    return every, totals


def _part(first, size) -> F.Column:
    """`size` words of the phrase, from word `first`."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The `top` phrases of each language whose words belong together most.

    Texts are cut into pieces at .,;:!? and line ends, and pieces at spaces and
    tabs into words, with A-Z lower-cased. Phrases of two to `longest` words with
    at least `min_count` occurrences count. Such a phrase, a times in the texts,
    is cut in two where its parts, l and r times there, give the lowest score
    2000000 * a / (l + r), rounded down. It is left out if a longer phrase that
    holds it occurs at least `covered` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score. A null language is `und`; null texts have no words.
    """
    every, totals = frequent_phrases(docs, min_count, longest)
    parts = every.select("lang", "phrase", "n")
    long = every.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cut = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    halves = cut.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    scored = (
        halves.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("2000000BD * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    spans = F.array(*(F.struct(F.lit(i).alias("first"), F.lit(n).alias("n")) for n in range(2, longest) for i in range(1, longest - n + 2)))
    inner = (
        long.withColumn("span", F.explode(F.filter(spans, lambda s: (s["n"] < F.col("size")) & (s["first"] + s["n"] <= F.col("size") + 1))))
        .groupBy("lang", _part(F.col("span.first"), F.col("span.n")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    covering = F.expr(f"100BD * cast(coalesce(longer, 0) as decimal(19, 0)) >= {covered}BD * cast(a as decimal(19, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inner, ["lang", "phrase"], "left").where(~covering)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
    )
