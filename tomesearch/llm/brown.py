"""A class-based bigram language model, trained and applied on Spark.

Words are put into classes by the exchange method: a word moves to the class
that makes the class bigrams most likely. The most frequent words are exchanged
first, one by one until none moves, and the others join the class that fits
their neighbours best. Then the whole vocabulary is exchanged for some rounds,
each with every word's neighbours counted anew in the whole corpus. A text's
probability is the product of class transitions and word emissions.

The vocabulary holds at most `vocabulary` words, so all that is sent to the
driver or to every task has a bound set by parameters. Rarer words form one
class of their own, and their counts, which have no such bound, meet the texts
in a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.rows import map_rows, saved, text_function, words

END, RARE, FIRST = 0, 1, 2  # codes of the end of a text, of rare words, and of the most frequent word
BLOCK = 1 << 16  # counts sent in one row
CHUNK = 1 << 20  # codes counted at a time


def word_counts(texts: DataFrame) -> DataFrame:
    """word and n over all rows of `texts` (text); each task adds up before it sends."""

    def work(rows):
        seen = Counter()
        for (text,) in rows:
            seen.update(words(text))
            if len(seen) > 300_000:
                yield from ((w.decode(), n) for w, n in seen.items())
                seen.clear()
        yield from ((w.decode(), n) for w, n in seen.items())

    return map_rows(texts.select("text"), work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """The most frequent words, at most `most`: all above a count that is read off a histogram."""
    band = F.floor(F.log2("n") * 16)
    sizes = sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("k")).collect(), reverse=True)
    taken, least = 0, None
    for b, k in sizes:
        taken += k
        if taken > most:
            break
        least = b
    if least is None:
        return []
    return sorted(((r.word, r.n) for r in counts.where(band >= least).collect()), key=lambda r: (-r[1], r[0]))


def _summed(coded: DataFrame, count, size: int) -> np.ndarray:
    """The sum over the training texts of count(previous codes, codes), arrays of `size` numbers."""

    def work(rows):
        total, held, n = np.zeros(size, np.int64), [np.array([END])], 1
        for (codes,) in rows:
            held.append(np.frombuffer(codes, np.uint16))
            n += len(held[-1])
            if n > CHUNK:
                stream = np.concatenate(held).astype(np.int64)
                total += count(stream[:-1], stream[1:])
                held, n = [np.array([END])], 1
        stream = np.concatenate(held).astype(np.int64)
        total += count(stream[:-1], stream[1:])
        for at in range(0, size, BLOCK):
            yield from packed(at, total[at : at + BLOCK])

    def packed(at, part):
        places = np.flatnonzero(part)
        if len(places):
            yield at, places.astype(np.uint16).tobytes(), part[places].tobytes()

    def add(rows):
        last, total = None, None
        for at, places, counts in rows:
            if at != last:
                if last is not None:
                    yield from packed(last, total)
                last, total = at, np.zeros(BLOCK, np.int64)
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.int64)
        if last is not None:
            yield from packed(last, total)

    schema = "at int, places binary, counts binary"
    parts = map_rows(coded.where("not held_out").select("codes"), work, schema)
    out = np.zeros(size, np.int64)
    for at, places, counts in map_rows(parts.repartition("at").sortWithinPartitions("at"), add, schema).collect():
        out[at + np.frombuffer(places, np.uint16).astype(np.int64)] = np.frombuffer(counts, np.int64)
    return out


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _best_classes(grid, old, before, behind, loop, first: int = 0) -> np.ndarray:
    """For each of some words, the class from `first` on that makes the class bigrams `grid` most likely.

    `before` and `behind` count each word's neighbours by class, `loop` the
    word next to itself. A word stays in its class `old` unless another is better.
    """
    each, diagonal = np.arange(len(old)), lambda x: np.einsum("nii->ni", x)
    rest = np.repeat(grid[None], len(old), axis=0)  # the bigrams without the word's own
    rest[each, old] -= behind
    rest[each, :, old] -= before
    rest[each, old, old] -= loop
    loop = loop[:, None]
    now, corner = _xlogx(rest), diagonal(rest)
    rows, columns = rest.sum(axis=2) + before, rest.sum(axis=1) + behind  # bigrams with others count whatever the word's class
    right, left = _xlogx(rest + behind[:, None]) - now, _xlogx(rest + before[:, :, None]) - now
    gain = right.sum(axis=2) - diagonal(right) + left.sum(axis=1) - diagonal(left)
    gain += _xlogx(corner + behind + before + loop) - diagonal(now)
    gain -= _xlogx(rows + behind.sum(axis=1, keepdims=True) + loop) - _xlogx(rows)
    gain -= _xlogx(columns + before.sum(axis=1, keepdims=True) + loop) - _xlogx(columns)
    gain[:, :first] = -np.inf
    new = gain.argmax(axis=1)
    return np.where(gain[each, new] > gain[each, old] + 1e-9, new, old)


def exchange(pairs: np.ndarray, n_classes: int, sweeps: int = 10) -> np.ndarray:
    """Classes of words from their bigram counts: each in turn moves to its best class until none moves."""
    n = len(pairs)
    classes = np.arange(n) % n_classes
    member = np.eye(n_classes)[classes]
    grid = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, loop = classes[w], pairs[w, w]
            member[w] = 0
            behind, before = pairs[w] @ member, pairs[:, w] @ member
            new = _best_classes(grid, classes[w : w + 1], before[None], behind[None], pairs[w : w + 1, w])[0]
            moved += new != old
            classes[w], member[w, new] = new, 1
            for c, sign in ((old, -1), (new, 1)):
                grid[c] += sign * behind
                grid[:, c] += sign * before
                grid[c, c] += sign * loop
        if not moved:
            break
    return classes


def exchange_round(near: np.ndarray, classes: np.ndarray, first: int) -> np.ndarray:
    """New classes of all words after one round of exchange, from counts of their neighbours by class.

    A row of `near` counts a word's neighbours before it by class, those
    behind it by class, and the word next to itself. Words come by falling
    frequency, and the first `first` ones keep their classes, which no other
    word joins. Words move in batches, each a small share of the words before it,
    and each batch sees the class bigrams that the last one left.
    """
    width = near.shape[1] // 2
    before, behind, loop = near[:, :width].astype(float), near[:, width:-1].astype(float), near[:, -1].astype(float)
    classes, grid = classes.copy(), np.zeros((width, width))
    np.add.at(grid.T, classes, before)
    np.add.at(grid, (classes, classes), loop)
    at = first
    while at < len(near):
        batch = np.arange(at, min(len(near), at + 1 + at // 64))
        old = classes[batch]
        new = _best_classes(grid, old, before[batch], behind[batch], loop[batch], first)
        moving = new != old
        for c, sign in ((old[moving], -1), (new[moving], 1)):
            np.add.at(grid, c, sign * behind[batch[moving]])
            np.add.at(grid.T, c, sign * before[batch[moving]])
            np.add.at(grid, (c, c), sign * loop[batch[moving]])
        classes[batch] = new
        at = batch[-1] + 1
    return classes


def score(
    docs: DataFrame, held_out, n_classes: int = 32, vocabulary: int = 60_000, seeds: int = 500, rounds: int = 2,
    prior: float = 5.0,
) -> DataFrame:
    """Score every text of `docs` (doc_id, text) with a model of those where the column `held_out` is false.

    Tokens are the words between ASCII white space with A-Z lower-cased, and
    the end of the text. Returns a row per input row: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under smoothed word frequencies) and score (log10 probability
    under the class model; perplexity is 10 ** (-score / n_tokens)). Null and
    empty texts are an end alone. A null `held_out` counts as false. With no
    training text, every token is unseen.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = texts.where("not held_out")
    counts = saved(word_counts(train), "word-counts")
    n_ends = train.count()
    n_words, n_types = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    total, types = n_words + n_ends, n_types + (n_ends > 0)
    frequent = _frequent(counts, vocabulary)
    seen = np.array([n_ends, 0, *(n for _, n in frequent)], np.int64)
    seen[RARE] = total - seen.sum()
    size, listed = len(seen), [w.encode() for w, _ in frequent]

    def make_code():
        places = dict(zip(listed, range(FIRST, size)))

        def code(text):
            found = words(text)
            codes = [places.get(w, RARE) for w in found]
            rare = Counter(w.decode() for w, c in zip(found, codes) if c == RARE)
            return np.array([*codes, END], np.uint16).tobytes(), list(rare), list(rare.values())

        return code

    coding = text_function(make_code, "codes binary, rare array<string>, times array<int>")
    coded = saved(
        texts.select("doc_id", "held_out", coding("text").alias("f"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "f.*"),
        "coded-texts",
    )

    # Classes: 0 the end, 1 rare words, then those that words are exchanged between.
    top, width = min(seeds, size - FIRST), n_classes + FIRST

    def seed_pairs(before, now):
        a, b = before - FIRST, now - FIRST
        both = (a >= 0) & (a < top) & (b >= 0) & (b < top)
        return np.bincount(a[both] * top + b[both], minlength=top * top)

    classes = np.full(size, -1)
    classes[END], classes[RARE] = END, RARE
    if top:
        pairs = _summed(coded, seed_pairs, top * top).reshape(top, top).astype(float)
        classes[FIRST : FIRST + top] = exchange(pairs, n_classes) + FIRST

    def near_words(placed):
        """Each word's neighbours before and behind it by class, and the word next to itself; unplaced neighbours are left out."""
        row = 2 * width + 1

        def neighbours(before, now):
            a, b, apart = placed[before], placed[now], before != now
            found = np.bincount((now * row + a)[apart & (a >= 0)], minlength=size * row)
            found += np.bincount((before * row + width + b)[apart & (b >= 0)], minlength=size * row)
            return found + np.bincount((now * row + row - 1)[~apart], minlength=size * row)

        return _summed(coded, neighbours, size * row).reshape(size, row)

    if size - FIRST > top:
        near, known = near_words(classes)[:, :-1], classes >= 0
        fit = np.zeros((2 * width, width))
        np.add.at(fit.T, classes[known], near[known])
        fit = np.log((fit + 0.1) / (fit + 0.1).sum(axis=0))
        classes = np.where(known, classes, (near @ fit[:, FIRST:]).argmax(axis=1) + FIRST)
    for _ in range(rounds if top else 0):
        classes = exchange_round(near_words(classes), classes, FIRST)

    placed = classes
    moves = _summed(coded, lambda a, b: np.bincount(placed[a] * width + placed[b], minlength=width * width), width * width)
    moves = moves.reshape(width, width).astype(float)
    members = np.bincount(placed, weights=seen, minlength=width)
    rare_types = types - (size - FIRST) - (n_ends > 0)
    share = (members + 0.5) / (members.sum() + 0.5 * width)
    steps = np.log10((moves + prior * share) / (moves.sum(axis=1, keepdims=True) + prior))
    emit = np.log10(np.maximum(seen, 1) / np.maximum(members[placed], 1))
    emit[RARE] = -np.log10(seen[RARE] + 0.5 * (rare_types + 1))  # the word's own count comes from the join
    floor = float(np.log10(total + 0.5 * (types + 1)))
    base = np.log10(seen + 0.5) - floor
    base[RARE] = -floor
    there = seen > 0
    there[RARE] = False

    def make_score():
        def scored(codes):
            codes = np.frombuffer(codes, np.uint16)
            now = placed[codes]
            path = steps[np.r_[END, now[:-1]], now].sum()
            return len(codes), int(there[codes].sum()), float(base[codes].sum()), float(path + emit[codes].sum())

        return scored

    rare = coded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    looked_up = (
        rare.join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(n + 0.5)).alias("logs"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"))
    )
    whole = text_function(make_score, "n_tokens long, n_known long, base double, score double")("codes")
    logs = F.coalesce("logs", F.lit(0.0))
    return (
        coded.select("row", "doc_id", "held_out", whole.alias("f")).join(looked_up, "row", "left")
        .select(
            "doc_id", "held_out", "f.n_tokens", (F.col("f.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"), (F.col("f.base") + logs).alias("base_score"), (F.col("f.score") + logs).alias("score"),
        )
    )
