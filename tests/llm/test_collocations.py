import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus import documents, odd_texts
from helpers import plan_steps

from tomesearch.llm import collocations as collocations_module
from tomesearch.llm.collocations import PhraseTrie, collocations, extended
from tomesearch.llm.rows import saved


def expected(rows, min_count, longest=4, top=2000):
    """The same by counting every phrase."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            seen.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {p: n for p, n in seen.items() if len(p) > 2 and n >= min_count}
    covered = set()
    for (lang, *words), n in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if 100 * n >= 80 * often[part]:
                    covered.add(part)
    out = {}
    for p, a in often.items():
        if p not in covered:
            cuts = [(seen[p[: k + 1]], seen[p[:1] + p[k + 1 :]]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]), l, r))
    return [
        (lang, rank, phrase, -a, l, r, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2].encode()))[:top], 1)
    ]


def test_phrases_match_counting_all(spark):
    r = random.Random(4)
    words = ["New", "york", "of", "the", "city", "é", "x\x00", "the"]
    texts = [r.choice([" ", "  ", "\t"]).join(r.choices(words, k=r.randint(1, 40))) + r.choice(".,\n; ") for _ in range(150)]
    texts += ["in the long run; New York city, the the the the the"] * 40 + odd_texts()
    langs = ("en", "de", "en", None, "und")
    docs = documents(spark, texts, langs=langs)
    rows = [(langs[i % len(langs)], t) for i, t in enumerate(texts)]
    for min_count, top in ((5, 2000), (30, 3)):
        got = sorted(map(tuple, collocations(docs, min_count, top=top).collect()))
        assert got == sorted(expected(rows, min_count, top=top)) and got
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("text is null")).count() == 0


def test_several_tries_count_the_same(spark):
    docs = documents(spark, ["a b c a b, a b c"] * 5 + ["b c d"], langs=("en", "de"))
    phrases = spark.createDataFrame(
        [(n, lang, [a, b]) for n, (lang, a, b) in enumerate((x, *y) for x in ("en", "de") for y in ("ab", "bc", "ca", "cd"))],
        "id long, lang string, words array<string>",
    )
    one, many = ({tuple(r) for r in extended(docs, phrases, 1, most).collect()} for most in (100, 3))
    assert (0, "c", 6) in one and one <= many  # one trie leaves out what is followed by no known phrase


def test_only_numbers_of_phrases_are_shuffled(spark, monkeypatch):
    plans = []

    def keep(df, purpose):
        plans.append(plan_steps(df, "Exchange"))
        return saved(df, purpose)

    monkeypatch.setattr(collocations_module, "saved", keep)
    docs = documents(spark, ["a b c a b, a b é", None, ""])
    phrases = spark.createDataFrame([(7, "en", ["a"]), (8, "en", ["b"]), (9, "en", ["é"])], "id long, lang string, words array<string>")
    assert sorted(map(tuple, extended(docs, phrases, 1, 100).collect())) == [(7, "b", 3), (8, "é", 1)]
    assert plans[0] and not any("next" in step for step in plans[0])


def test_many_different_words(spark):
    n = 60_000  # so many that the pairs of their numbers pass 32 bits
    docs = documents(spark, [" ".join(f"w{i}" for i in range(n))] * 2)
    phrases = spark.range(n).selectExpr("id", "'en' as lang", "array(concat('w', id)) as words")
    got = extended(docs, phrases, 2, n).collect()
    assert sorted((r.id, r.next, r.n) for r in got) == [(i, f"w{i + 1}", 2) for i in range(n - 1)]


def test_trie_knows_its_phrases_only():
    r = random.Random(6)
    phrases = sorted({tuple(r.choices("abcdefghijklmnop", k=3)) for _ in range(2500)})
    table = pa.table({"id": range(len(phrases)), "lang": ["x"] * len(phrases), "words": [list(p) for p in phrases]})
    trie = PhraseTrie(table)
    code = {w: i for i, w in enumerate(trie.words.to_pylist())}
    every = [(a, b, c) for a in code for b in code for c in code]
    state = np.full(len(every), trie.roots[0])
    for column in zip(*every):
        state = trie.step(state, np.array([code[w] for w in column]))
    assert {p for p, s in zip(every, state) if s} == set(phrases)
    assert all(phrases[trie.ids[trie.phrase[s]]] == p for p, s in zip(every, state) if s)
