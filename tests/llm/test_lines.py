import hashlib
import time
from collections import defaultdict

from corpus import documents, odd_texts
from pyspark.sql import functions as F

from tomesearch.llm.lines import drop_shared_lines, keep_bitmaps, kept_text

UPPER = {i: i + 32 for i in range(65, 91)}


def expected(rows, min_chars=40, min_docs=5):
    """(n_lines, n_dropped, kept text) of each (doc_id, text)."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        gone = lambda x: i is not None and len(holders.get(x, ())) >= min_docs and i != max(holders[x])
        kept = [x for x in lines if not gone(key(x))]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def rows_of(docs):
    found = keep_bitmaps(docs)
    text = kept_text(F.coalesce("row.text", F.lit("")), F.col("n_dropped"), F.col("kept"))
    return found.select("row.doc_id", "n_lines", "n_dropped", text.alias("t")).collect()


def test_lines_match_a_plain_loop(spark):
    shared = ["The same long footer stands here, word for word, again", "  the SAME long footer stands here, word for word, AGAIN\t"]
    texts = odd_texts() + [f"start {i}\n{shared[i % 2]}\n{shared[0]}\nend" for i in range(9)] + [shared[0]]
    ids = [*range(len(texts) - 1), None]
    got = rows_of(documents(spark, texts, ids))
    want = [(i, *w) for i, w in zip(ids, expected(list(zip(ids, texts))))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(r.n_dropped for r in got) >= 16


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    line = "x" * 40
    rows = [(1, line), (1, f"a\n{line}"), (1, f"a\n{line}"), (2, line), (3, line), (4, line), (5, f"{line}\nb\n{line}")]
    got = rows_of(documents(spark, [t for _, t in rows], [i for i, _ in rows]))
    assert sorted(r.t for r in got) == sorted(["", "a", "a", "", "", "", f"{line}\nb\n{line}"])


def test_cut_documents_keep_their_columns_and_count_characters(spark):
    line = "y" * 50
    docs = documents(spark, [f"é{i}\n{line}" for i in range(5)] + [None])
    got = drop_shared_lines(docs)
    assert got.columns == docs.columns and got.count() == 6
    assert {(r.text, r.n_chars) for r in got.where("doc_id < 4").collect()} == {(f"é{i}", 2) for i in range(4)}
    assert got.where("doc_id = 5").first().text is None
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_a_text_of_many_kept_stretches_takes_seconds(spark):
    shared = "a line of forty or more letters that many documents share"
    long = "\n".join(f"{i}\n{shared}" for i in range(100_000))
    start = time.monotonic()
    got = drop_shared_lines(documents(spark, [long] + [shared] * 5)).where("doc_id = 0").first().text
    assert got == "\n".join(map(str, range(100_000))) and time.monotonic() - start < 60
