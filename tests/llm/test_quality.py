import random
import re
from collections import Counter

from corpus import documents, odd_texts

from tomesearch.llm.quality import fit, judge, keep_good, statistics, text_stats


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = (text or "").split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:n] for n, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated), len(set(words))


def test_statistics_match_their_definition():
    phrase = " ".join(f"w{i}" for i in range(9))
    for text in [*odd_texts()[:-1], f"{phrase} # {phrase} *<b> {phrase}", f"a\n a\n \n \na\n{phrase}\n{phrase}", "x " * 50]:
        assert text_stats(text) == plain_stats(text), text


def prose(r, odd=False):
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(r.randint(60, 400))]
    return " | ".join(words) if odd else " ".join(words)


def test_outliers_of_each_source_are_rejected(spark):
    r = random.Random(5)
    bad = set(r.sample(range(600), 50))
    texts = [prose(r, i in bad) for i in range(600)]
    docs = documents(spark, texts, langs=("en", None), sources=("a", "b", None))
    stats = statistics(docs)
    got = judge(stats, fit(stats)).collect()
    assert len(got) == 600 and {x.row.doc_id for x in got if not x.kept} == bad
    assert not any(x.base_failed for x in got)
    kept = keep_good(docs)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(range(600)) - bad


def test_small_sources_and_languages_are_judged_too(spark):
    r = random.Random(6)
    texts = [prose(r) for _ in range(600)] + [prose(r, odd=i % 2 == 0) for i in range(60)]
    place = lambda i: ("en", "big") if i < 600 else ("en", "new") if i < 640 else ("fo", "rare")
    docs = spark.createDataFrame([(i, t, *place(i)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {x.doc_id for x in keep_good(docs).collect()} == {i for i in range(660) if i < 600 or i % 2}


def test_few_odd_and_no_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts, langs=(None, "en"), sources=(None, "a", ""))
    stats = statistics(docs)
    got = {x.row.doc_id: x for x in judge(stats, fit(stats)).collect()}
    for i, text in enumerate(texts):
        n, _, _, _, repeated, _ = plain_stats(text) if n_small(text) else text_stats(text)
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n)
    assert not got[0].kept and got[0].n_words == 0
    assert keep_good(docs.limit(0)).count() == 0


def n_small(text):
    return len(text or "") < 10_000
