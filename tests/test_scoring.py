"""Ranked search against brute force on made-up postings, and what it reads of them."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tomesearch.operators import search as se

LOG = "query_id long, q string, op string, author string, lang string"


def made_up(seed: int, n_books: int = 400):
    """Postings whose terms range from rare to common, with few very high frequencies, and queries over them."""
    r = random.Random(seed)
    terms = [f"t{i}" for i in range(12)]
    postings = {
        (t, b): int(1 / (1 - r.random()) ** 0.8) for i, t in enumerate(terms) for b in range(n_books) if r.random() < 0.9 / (1 + i)
    }
    queries = [
        (i, " ".join(r.choices([*terms, "absent"], [*(3 / (1 + j) for j in range(12)), 0.3], k=r.randint(1, 5))), r.choice(["or", "and"]))
        for i in range(150)
    ]
    return postings, queries


def brute_force(postings, q, op):
    words = q.split()
    books = [{b for t, b in postings if t == w} for w in set(words)]
    hits = set.union(*books) if op == "or" else set.intersection(*books)
    return sorted(((-sum(postings.get((w, b), 0) for w in words), b) for b in hits))


@pytest.fixture(scope="module")
def world(spark):
    postings, queries = made_up(7)
    table = spark.createDataFrame([(t, b, n) for (t, b), n in postings.items()], "term string, book_id long, tf long")
    log = spark.createDataFrame([(*q, None, None) for q in queries], LOG)
    return postings, queries, table, log


@pytest.mark.parametrize("k", [1, 5, 50])
def test_best_matches_equal_brute_force(world, k):
    postings, queries, table, log = world
    got = {}
    for r in sorted(se.search_top_k(log, table, k).collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((-r.score, r.book_id))
    for i, q, op in queries:
        assert got.get(i, []) == brute_force(postings, q, op)[:k], (q, op)
