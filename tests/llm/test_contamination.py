import random

from corpus import documents, odd_texts

from tomesearch.llm.contamination import WORD, contamination
from tomesearch.llm.rows import alnum_words


def expected(text, items, window=13):
    """(n_words, hit word places, item ids) by trying every place."""
    words, hit, ids = alnum_words(text), set(), set()
    for item_id, t in items:
        item = alnum_words(t)
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if item else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == item[at : at + size]:
                    hit |= set(range(i, i + size))
                    ids.add(item_id)
    return len(words), hit, sorted(str(i) for i in ids if i is not None)


def items_and_texts():
    r = random.Random(4)
    word = lambda: r.choice("ab cd ef gh".split())
    items = [(i, " ".join(word() for _ in range(r.choice([1, 5, 12, 13, 14, 30, 60])))) for i in range(12) if i != 3]
    items += [(3, "Über-Fluß, 2nd\x00river; " * 6), (3, "again the same id"), (None, "no id but words"), (90, None), (91, " -!- "), (1, items[1][1])]
    cut = lambda t: " ".join(t.split()[r.randint(0, 9) :][: r.randint(5, 40)])
    texts = [f"{cut(r.choice(items[:12])[1])}. {' '.join(word() for _ in range(60))}, {cut(items[11][1])}" for _ in range(60)]
    return items, texts + ["NO id, but... WORDS"] + odd_texts()[:60]


def test_hits_match_a_plain_search(spark):
    items, texts = items_and_texts()
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (4 << 20, 300):  # one automaton, and several
        got = {r.row.doc_id: r for r in contamination(documents(spark, texts), table, block_bytes=block).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            n_words, hit, ids = expected(text, items)
            r = got[i]
            assert (r.n_words, r.n_hit, r.item_ids) == (n_words, len(hit), ids), text
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= n_words)
            covered = [w for s in r.spans for w in WORD.findall(text[s.start : s.end])]
            assert covered == [w for n, w in enumerate(WORD.findall(text or "")) if n in hit]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a b", None])
    assert [r.n_hit for r in contamination(docs, items).collect()] == [0, 0]
    assert contamination(docs.limit(0), items).count() == 0
