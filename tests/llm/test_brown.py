import math
import random
from collections import Counter

import numpy as np
from corpus import documents, odd_texts
from pyspark.sql import functions as F

from tomesearch.llm.brown import exchange, exchange_round, score


def test_exchange_separates_alternating_words():
    r = np.random.default_rng(10)
    kinds = r.integers(0, 3, 60)
    pairs = np.zeros((60, 60))
    for _ in range(20_000):
        a = r.integers(60)
        pairs[a, r.choice(np.flatnonzero(kinds == (kinds[a] + 1) % 3))] += 1
    classes = exchange(pairs, 3)
    assert len({(k, c) for k, c in zip(kinds, classes)}) == 3


def test_rounds_of_exchange_raise_the_likelihood_for_every_word():
    r = np.random.default_rng(12)
    n, width = 900, 5
    kinds = r.integers(0, 3, n)
    pairs = np.zeros((n, n))
    for kind in range(3):
        a, b = np.flatnonzero(kinds == kind), np.flatnonzero(kinds == (kind + 1) % 3)
        np.add.at(pairs, (r.choice(a, 20_000), r.choice(b, 20_000)), 1)
    np.add.at(pairs, (r.integers(0, n, 3000), r.integers(0, n, 3000)), 1)
    classes = np.r_[0, 1, r.integers(2, width, n - 2)]

    def likelihood():
        member = np.eye(width)[classes]
        grid = member.T @ pairs @ member
        logs = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return logs(grid) - logs(grid.sum(0)) - logs(grid.sum(1))

    found = [likelihood()]
    for _ in range(6):
        member, apart = np.eye(width)[classes], pairs * (1 - np.eye(n))
        classes = exchange_round(np.c_[apart.T @ member, apart @ member, np.diag(pairs)], classes, 2)
        found.append(likelihood())
    assert found[-1] > found[0] and list(classes[:2]) == [0, 1] and classes[2:].min() == 2
    largest = sum(np.bincount(classes[2:][kinds[2:] == k]).max() for k in range(3))
    assert largest > 0.98 * n


def test_counts_and_base_scores_match_their_definition(spark):
    texts = [*odd_texts(), "seen only here", "moon moon UNSEEN words"]
    held = lambda i: i % 5 == 1
    train = [w for i, t in enumerate(texts) if not held(i) for w in [*(t or "").encode().lower().split(), None]]
    counts, n = Counter(train), len(train)
    for most in (60_000, 5):  # the whole vocabulary in classes, and most of it in the join
        got = score(documents(spark, texts), F.col("doc_id") % 5 == 1, vocabulary=most, n_classes=4).collect()
        assert len(got) == len(texts)
        for x in got:
            tokens = [*(texts[x.doc_id] or "").encode().lower().split(), None]
            base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in tokens)
            assert (x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (held(x.doc_id), len(tokens), sum(w in counts for w in tokens), n)
            assert math.isclose(x.base_score, base, rel_tol=1e-9) and x.score < 0


def test_classes_predict_held_out_texts_better_than_word_frequencies(spark):
    r = random.Random(11)
    parts = [[f"{kind}{i}" for i in range(200)] for kind in ("det", "noun", "verb")]
    texts = [" ".join(r.choice(parts[i % 3]) for i in range(r.randint(30, 90))) for _ in range(600)]
    got = score(documents(spark, texts), F.col("doc_id") % 5 == 1, n_classes=6, seeds=100).where("held_out")
    bits, base = got.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert bits > base + 0.4  # the kind of the next word is known: log10(3) = 0.48


def test_no_rows_and_no_training_rows(spark):
    docs = documents(spark, ["a b", None])
    assert score(docs.limit(0), F.lit(False)).count() == 0
    assert [x.n_known for x in score(docs, F.lit(True)).collect()] == [0, 0]
