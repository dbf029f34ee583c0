import random

import pytest
from corpus import documents, odd_texts

from tomesearch.llm.repeats import find_repeats


def shared_words(texts, length):
    """Places of the words inside `length`-word windows that another text has too, and that an earlier one has."""
    split = [(t or "").encode().lower().split() for t in texts]
    holders = {}
    for n, w in enumerate(split):
        for i in range(len(w) - length + 1):
            holders.setdefault(tuple(w[i : i + length]), set()).add(n)

    def inside(n, w, wanted):
        starts = (i for i in range(len(w) - length + 1) if wanted(holders[tuple(w[i : i + length])], n))
        return {j for i in starts for j in range(i, i + length)}

    return [(inside(n, w, lambda h, n: len(h) > 1), inside(n, w, lambda h, n: min(h) < n)) for n, w in enumerate(split)]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_passages_equal_a_comparison_of_all_windows(spark, crowd):
    r = random.Random(9)
    word = lambda: f"w{r.randint(0, 5000)}"
    common = [[word() for _ in range(r.choice([20, 21, 25, 40, 90]))] for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [[word() for _ in range(r.randint(0, 30))] for _ in range(3)]
        cut = [c[r.randint(0, 5) :][: r.randint(10, 90)] for c in r.sample(common, 2)]
        texts.append(" ".join(sum([parts[0], cut[0], parts[r.choice([1, 1, 1, 0])][:r.choice([0, 30])], cut[1], parts[2]], [])))
    twice = " ".join(word() for _ in range(30))
    texts += [f"{twice} and {twice}", *texts[:3], *odd_texts()[:12]]
    got = {x.doc_id: x for x in find_repeats(documents(spark, texts), length=20, spacing=8, crowd=crowd).collect()}
    for i, (every, earlier) in enumerate(shared_words(texts, 20)):
        assert {w for s in got[i].spans for w in range(s.start, s.end)} == every, i
        assert {w for s in got[i].extra for w in range(s.start, s.end)} == earlier, i
        assert got[i].n_repeated == len(every)
    assert not got[150].spans  # repeats inside one document do not count


def test_short_matches_with_different_documents_are_no_passage(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    x, y = run("x", 35), run("y", 35)
    texts = [f"{x} {y}", f"{run('a', 40)} {x} {run('b', 40)}", f"{run('c', 40)} {y} {run('d', 40)}"]
    assert all(not r.spans and not r.extra for r in find_repeats(documents(spark, texts)).collect())


def test_copies_keep_the_smallest_id(spark):
    text = " ".join(f"x{i}" for i in range(80))
    docs = documents(spark, [text, text, text, f"new words {text}", None, text], [7, 3, 3, 9, None, 5])
    got = sorted(((x.doc_id or 0, x.n_repeated, len(x.extra)) for x in find_repeats(docs).collect()))
    assert got == [(0, 0, 0), (3, 80, 0), (3, 80, 0), (5, 80, 1), (7, 80, 1), (9, 80, 1)]


def test_cut_words_stand_in_an_earlier_document(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    x, y = run("x", 60), run("y", 20)
    texts = [f"{x} {run('a', 30)}", f"{x} {y} {run('b', 30)}", f"{x} {y} {run('c', 30)}", run("n", 70), f"new {run('n', 70)}"]
    got = {(r.doc_id, r.n_words): [tuple(s) for s in r.extra] for r in find_repeats(documents(spark, texts, [1, 5, 9, None, None])).collect()}
    assert got[1, 90] == [] and got[5, 110] == [(0, 60)] and got[9, 110] == [(0, 80)]
    assert sorted(len(got[None, n]) for n in (70, 71)) == [0, 1]  # one copy stays without ids too


def test_long_and_no_rows(spark):
    long = " ".join(f"y{i % 70_001}" for i in range(150_000))
    got = {x.doc_id: x for x in find_repeats(documents(spark, [long, long + " more", "a"])).collect()}
    assert (got[0].n_repeated, got[1].n_repeated, got[2].n_repeated) == (150_000, 150_000, 0)
    assert find_repeats(documents(spark, ["a"]).limit(0)).count() == 0
