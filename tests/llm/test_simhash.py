import random

import numpy as np
import xxhash
from corpus import documents, odd_texts

from tomesearch.llm.components import components
from tomesearch.llm.simhash import fingerprint, near_duplicates, trie_pairs


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    parts = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in odd_texts():
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_trie_join_finds_each_close_pair_once():
    r = np.random.default_rng(3)
    base = r.integers(0, 2**64, 40, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in r.integers(0, 40, 400)]
    keys = np.unique(np.concatenate([base, base[r.integers(0, 40, 400)] ^ np.array(flips)]))
    got = sorted((min(a, b), max(a, b)) for i, j in trie_pairs(keys, 4, 3) for a, b in zip(i.tolist(), j.tolist()))
    near = lambda a, b: int(keys[a] ^ keys[b]).bit_count() <= 3 and keys[a] >> np.uint64(60) == keys[b] >> np.uint64(60)
    assert got == [(a, b) for a in range(len(keys)) for b in range(a + 1, len(keys)) if near(a, b)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 240)]
    random.Random(1).shuffle(chain)
    rows = chain + star + [(7, 7), (None, 3), (5, 4), (4, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {i: 200 for i in [999, *range(201, 240)]} | {5: 4}
    assert got == want


def test_groups_match_all_pairs(spark):
    r = random.Random(2)
    long = [f"w{r.randint(0, 9**6)}" for _ in range(3000)]
    copies = []
    for _ in range(60):  # a chain of small edits
        long = [*long]
        long[r.randrange(3000)] = "edit"
        copies.append(" ".join(long))
    texts = odd_texts() + copies + ["only this row has no id", copies[0]]
    ids = [*range(len(texts) - 2), None, None]
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    for _ in range(len(texts)):
        new = [min(root[b] for b in range(len(texts)) if ids[b] is not None and near(a, b)) if ids[a] is not None else a for a in range(len(texts))]
        if new == root:
            break
        root = new
    got = near_duplicates(documents(spark, texts, ids)).collect()
    assert {(x.doc_id, x.fingerprint % 2**64, x.component_id) for x in got if x.doc_id is not None} == {
        (i, p, c) for i, p, c in zip(ids, prints, root) if i is not None
    }
    assert [x.component_id for x in got if x.doc_id is None and x.fingerprint % 2**64 == prints[-1]] == [root[-2 - len(copies)]]
    assert len(got) == len(texts)
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0
