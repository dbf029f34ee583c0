"""Properties on generated corpora and queries, checked against plain-Python brute force.

Texts mix cases, punctuation, apostrophes, digits, stop words, one-letter words
and non-ASCII letters (which split tokens); books may have copies in several
hours, whose term counts add up.
"""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import listing
from tomesearch.functions.text import STOP_WORDS, TOKEN_PATTERN
from tomesearch.operators import index as ix
from tomesearch.operators import search as se
from tomesearch.sources.lake import scan_bodies

WORDS = ["Sea", "sea", "ocean", "OCEAN", "don't", "42", "a", "I", "the", "of", "storm", "café", "x9", "'tis", "wave"]
SEPARATORS = [" ", ", ", ".\n", "\t", "--", "! ", "é"]
LOG = "query_id long, q string, op string"

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=25).map(
    lambda parts: "".join(w + s for w, s in parts)
)
# (book id, hour) -> text; a book in two hours has two copies.
corpora = st.dictionaries(
    st.tuples(st.integers(1, 6), st.sampled_from(["07", "08"])), texts, min_size=1, max_size=8
)
queries = st.lists(
    st.tuples(
        st.lists(st.sampled_from(WORDS + ["SEA", "sea,"]), max_size=4).map(" ".join),
        st.sampled_from(["and", "or", "OR", " or", None]),
    ),
    min_size=1, max_size=5,
)


def _terms(text):
    kept = [t.lower() for t in re.findall(TOKEN_PATTERN, text)]
    return [t for t in kept if len(t) > 1 and t not in STOP_WORDS]


def _postings(corpus):
    counts = Counter()
    for (book, _hour), text in corpus.items():
        for t in _terms(text):
            counts[(t, book)] += 1
    return counts


def _bodies(spark, corpus):
    return scan_bodies(listing(spark, {f"20250101/{h}/{b}_body.txt": t for (b, h), t in corpus.items()}))


def _search(postings, q, op, k):
    words = q.lower().split()
    if not words:
        return []
    mode = "or" if (op or "").lower() == "or" else "and"
    weights = Counter(words)
    books = {b for (_, b) in postings}
    hits = []
    for b in books:
        held = [w for w in weights if postings.get((w, b))]
        if not held or (mode == "and" and len(held) < len(weights)):
            continue
        hits.append((sum(n * postings[(w, b)] for w, n in weights.items() if postings.get((w, b))), b))
    hits.sort(key=lambda h: (-h[0], h[1]))
    return [(rank, b, s) for rank, (s, b) in enumerate(hits[:k], start=1)]


@SETTINGS
@given(corpus=corpora)
def test_postings_equal_brute_force_counts(spark, corpus):
    got = {(r.term, r.book_id): r.tf for r in ix.term_frequencies(_bodies(spark, corpus)).collect()}
    assert got == dict(_postings(corpus))


@SETTINGS
@given(corpus=corpora, qs=queries)
def test_top_k_equals_brute_force_search(spark, corpus, qs):
    k = 3
    log = spark.createDataFrame([(i, q, op) for i, (q, op) in enumerate(qs)], LOG)
    got = {}
    for r in se.search_top_k(log, ix.term_frequencies(_bodies(spark, corpus)), k).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.book_id, r.score))
    counts = _postings(corpus)
    want = {i: _search(counts, q, op, k) for i, (q, op) in enumerate(qs)}
    assert {i: sorted(v) for i, v in got.items()} == {i: v for i, v in want.items() if v}


postings_maps = st.dictionaries(
    st.sampled_from(["sea", "ocean", "storm", "wave", "don't", "42"]),
    st.dictionaries(st.integers(1, 9), st.integers(1, 5), min_size=1, max_size=4),
    max_size=5,
)


def _long(spark, index):
    rows = [(t, b, tf) for t, ids in index.items() for b, tf in ids.items()]
    return spark.createDataFrame(rows, "term string, book_id long, tf long")


@SETTINGS
@given(stored=postings_maps, fresh=postings_maps)
def test_term_upsert_replaces_whole_terms_and_is_idempotent(spark, stored, fresh):
    want = {**stored, **fresh}
    once = ix.merge_terms(_long(spark, stored), _long(spark, fresh))
    twice = ix.merge_terms(once, _long(spark, fresh))
    flat = sorted((t, b, tf) for t, ids in want.items() for b, tf in ids.items())
    assert sorted(tuple(r) for r in once.collect()) == flat
    assert sorted(tuple(r) for r in twice.collect()) == flat
