import random
from collections import Counter

from corpus import documents, odd_texts

from tomesearch.llm.spelling import letter_runs, near_words, variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def misspelt(seed: int, n: int, letters: str = "abé") -> list[str]:
    """Made-up words, many of them one or two edits apart."""
    r = random.Random(seed)
    words = {"".join(r.choices(letters, k=r.randint(1, 9))) for _ in range(n)}
    return sorted(words | {w[:i] + w[i + 1 :] for w in list(words)[:n // 4] for i in range(len(w))} - {""})


def expected(counts: Counter, min_chars: int = 6, min_count: int = 5) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    form, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if one_edit(v, w)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_pairs_match_brute_force_with_small_tiles(spark):
    words = misspelt(1, 300) + ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500]
    table = spark.createDataFrame([(w, n) for n, w in enumerate(words)], "word string, n long")
    want = sorted((a, b) for a in words for b in words if one_edit(a, b))
    for most in (3, 2000):
        got = near_words(table, most=most).collect()
        assert sorted((r.word, r.near) for r in got) == want
        assert all(words[r.near_n] == r.near for r in got)


def test_variants_match_brute_force(spark):
    r = random.Random(2)
    words = misspelt(3, 200, "abcÉ")
    texts = ["; ".join(r.choices(words, [3.0 ** r.randint(0, 7) for _ in words], k=600)) for _ in range(60)]
    texts += odd_texts() + ["letter Letter LETTER lettre ÉTOILE"] * 5 + ["lettér"] * 7
    texts += ["harbour"] * 5 + ["harbur"] * 25 + ["harbun"] * 125  # each is a variant of the next
    runs = letter_runs(documents(spark, texts))
    counts = Counter(row.word for row in runs.select("word").collect())
    assert counts["letter"] == 15 and counts["Étoile"] == 5
    got = variants(runs).collect()
    assert {tuple(row) for row in got} == expected(counts) and len(got) == len(expected(counts))
    assert {row.word: row.root for row in got}["harbour"] == "harbun"
    assert variants(runs.limit(0)).count() == 0
