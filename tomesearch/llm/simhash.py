"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Each text gets a 64-bit fingerprint from its word shingles. Fingerprints that
differ in few bits are linked, and linked documents form components. To spread
the join, the bits are cut into `max_bits + 2` blocks: two fingerprints within
the distance agree on at least two blocks, so a copy of the table for each pair
of blocks, keyed by their bits, brings every linked pair together. Within a
key, a binary trie over the sorted fingerprints is joined with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.components import components
from tomesearch.llm.rows import map_rows, saved, words

NODE_PAIRS = 1 << 18


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text as a signed 64-bit integer; zero for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes
    (seed 42). Repeated shingles count each time; a text of fewer words than
    a shingle is one shingle.
    """
    found = words(text)
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    parts = zip(*(found[i : i + n] for i in range(shingle))) if len(found) >= shingle else [found]
    hashes = np.fromiter((digest(join(p), 42) for p in parts), np.uint64, n)
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, n, 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint of every row of `docs` (doc_id, text)."""

    def work(rows):
        for doc_id, text in rows:
            yield doc_id, fingerprint(text, shingle)

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, fingerprint long")


def _layouts(max_bits: int) -> list[tuple[list[int], list[tuple[int, int]]]]:
    """For each pair of blocks: block order with the pair first, and (start, width) of all blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    pairs = combinations(range(len(blocks)), 2)
    return [([*p, *(i for i in range(len(blocks)) if i not in p)], blocks) for p in pairs]


def _permuted(fp, order: list[int], blocks: list[tuple[int, int]]):
    """The fingerprint column with its blocks moved into the given order, first block highest."""
    out, at = F.lit(0).cast("long"), 64
    for i in order:
        start, width = blocks[i]
        at -= width
        out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1)), at))
    return out


def trie_pairs(keys: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct 64-bit keys that agree in the top `depth` bits and differ in at most `max_bits`.

    A node of the trie is a range of the sorted keys. Pairs of nodes descend
    together; the bits in which their paths differ add up, and a pair over the
    budget is dropped with all below it. The frontier is worked off in pieces,
    so memory stays bounded.
    """
    cut = np.flatnonzero(np.diff(keys >> np.uint64(64 - depth))) + 1
    lo, hi = np.r_[0, cut], np.r_[cut, len(keys)]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    todo = [(depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))] if len(lo) else []
    while todo:
        depth, nodes = todo.pop()
        if nodes.shape[1] > NODE_PAIRS:
            half = nodes.shape[1] // 2
            todo += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        if single.any():
            i, j = nodes[0, single], nodes[2, single]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
            yield i[near], j[near]
            nodes = nodes[:, ~single]
        if not nodes.shape[1]:
            continue
        bit = np.uint64(63 - depth)
        half = lambda at: np.searchsorted(keys, ((keys[at] >> bit) | np.uint64(1)) << bit)
        lo1, hi1, lo2, hi2, differ = nodes
        mid1, mid2, same = half(lo1), half(lo2), lo1 == lo2
        below = np.concatenate(
            [
                np.stack([lo1, mid1, lo2, mid2, differ]),
                np.stack([mid1, hi1, mid2, hi2, differ]),
                np.stack([lo1, mid1, mid2, hi2, differ + 1]),
                np.stack([mid1, hi1, lo2, mid2, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        full = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        todo.append((depth + 1, below[:, full & ~alone]))


def merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets that i and j are in; labels name each entry's smallest member."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, higher := labels[labels]):
            labels = higher


def links(prints: DataFrame, max_bits: int = 4, block_rows: int = 200_000) -> DataFrame:
    """Links between distinct fingerprints (fingerprint, node), as a forest with link counts.

    Returns (node, root, n_links): within one key, each linked node with the
    smallest node it hangs together with there, and how many links it has that
    no earlier pair of blocks has counted. Rows never outnumber the input's
    copies, however dense a group is.
    """
    layouts = _layouts(max_bits)
    copies = F.explode(
        F.array(*(
            F.struct(F.lit(t).alias("t"), _permuted(F.col("fingerprint"), order, blocks).alias("bits"))
            for t, (order, blocks) in enumerate(layouts)
        ))
    )
    narrow = min(sum(blocks[i][1] for i in order[:2]) for order, blocks in layouts)
    spread = (
        prints.where("node is not null").select("node", copies.alias("c")).select("c.t", "c.bits", "node")
        .withColumn("key", F.shiftrightunsigned("bits", 64 - narrow))
        .repartition("t", "key")
        .sortWithinPartitions("t", "key")
        .select("t", "key", "bits", "node")
    )

    def joined(t, bits, nodes):
        order, blocks = layouts[t]
        keys = np.array(bits, np.int64).view(np.uint64)
        at = np.argsort(keys)
        keys, nodes = keys[at], np.array(nodes, np.int64)[at]
        masks, top = {}, 64
        for i in order:
            top -= blocks[i][1]
            masks[i] = np.uint64(((1 << blocks[i][1]) - 1) << top)
        earlier = [masks[i] for i in range(order[1]) if i != order[0]]
        labels, count = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for i, j in trie_pairs(keys, blocks[order[0]][1] + blocks[order[1]][1], max_bits):
            own = np.ones(len(i), bool)
            for m in earlier:
                own &= (keys[i] ^ keys[j]) & m != 0
            i, j = i[own], j[own]
            count += np.bincount(i, minlength=len(keys)) + np.bincount(j, minlength=len(keys))
            labels = merge(labels, i, j)
        linked = np.flatnonzero(count)
        yield from zip(nodes[linked].tolist(), nodes[labels[linked]].tolist(), count[linked].tolist())

    def work(rows):
        last, bits, nodes = None, [], []
        for t, key, b, node in rows:
            if last is not None and (t != last[0] or key != last[1] and len(bits) >= block_rows):
                yield from joined(last[0], bits, nodes)
                bits, nodes = [], []
            last = t, key
            bits.append(b)
            nodes.append(node)
        if bits:
            yield from joined(last[0], bits, nodes)

    return map_rows(spread, work, "node long, root long, n_links long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at `max_bits` or fewer differing bits.

    Returns a row per input row: doc_id, fingerprint, component_id (the
    smallest doc_id reachable over links, the document itself included) and
    n_links (other fingerprints linked with this one). Null and empty texts
    have fingerprint zero and link like any other. Rows without a doc_id are
    returned but name no component: if no row with an id has the same
    fingerprint, their component_id is null. Repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, shingle), "simhash-prints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    linked = saved(links(nodes, max_bits), "simhash-links")
    counts = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = (
        nodes.join(components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
        .join(counts, "node", "left")
        .select(
            "fingerprint",
            F.coalesce("component", "node").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "n_links")
