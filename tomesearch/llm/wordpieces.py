"""Byte-pair encoding of words that share their beginnings' work.

A word's encoding is its last token after the encoding of what comes before
it, so one token id for each beginning is all that has to be kept. The distinct
words of some texts are put in order, which walks the trie of their letters
depth first: a word keeps what it shares with the word before it and computes
the rest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tomesearch.llm.rows import batch_function, text_function

REMEMBERED = 400_000  # distinct pieces of text whose ids a task keeps


# Text whose normal form, lower case and kinds of characters are the same in every version of Unicode.
SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch


class WordTrie:
    """Ids of words under a table of merges, in which each token comes from one merge of earlier tokens."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.end = end
        self.rank, self.parts, self.made = {}, {}, {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            if whole in self.parts or self.made.get(left, -1) >= rank or self.made.get(right, -1) >= rank:
                raise ValueError("the merges are not in the order in which tokens arise")
            self.rank[left, right], self.parts[whole], self.made[whole] = rank, (left, right), rank
        tokens = {t: i for t, i in vocab.items() if i in self.parts or len(t.removesuffix(end)) == 1}
        self.inner = _endings({t: i for t, i in tokens.items() if not end or not t.endswith(end)})
        self.closing = _endings({t.removesuffix(end): i for t, i in tokens.items() if t.endswith(end)}) if end else self.inner
        self.stable, self.adjacent = cache(self._stable), cache(self._adjacent)

    def _joined(self, left: int, right: int, before: float) -> bool:
        """Whether a merge across the border of two tokens comes before one inside them, and before rank `before`.

        Each token's edge is, over time, the parts that it is built from. Two
        edges can merge only while both stand there; of equal merges, the one
        further left comes first.
        """
        left_ends = before
        while True:
            edge, right_ends = right, before
            while True:
                rank = self.rank.get((left, edge))
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return True
                if edge not in self.parts:
                    break
                right_ends, edge = self.made[edge], self.parts[edge][0]
            if left not in self.parts:
                return False
            left_ends, left = self.made[left], self.parts[left][1]

    def _stable(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.stable(left) and self.stable(right) and not self._joined(left, right, self.made[token])

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding."""
        return self.stable(right) and not self._joined(left, right, float("inf"))

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each word."""
        done, path = {}, ""
        last, starts = [-1], [0]  # the last token of path[:n], and where it starts
        inner, closing, stable, adjacent = self.inner.get, self.closing.get, self.stable, self.adjacent
        for word in sorted(words):
            token, size = closing(word, -1), len(word)
            if token >= 0 and stable(token):
                done[word] = (token,)
                continue
            shared, most = 0, min(len(path), size - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :]
            for stop in range(shared + 1, size + 1):
                find = inner if stop < size else closing
                for start in range(stop - 1, -1, -1):
                    token = find(word[start:stop])
                    if token is None:
                        raise ValueError(f"no token for {word[stop - 1]!r}")  # none ends like this
                    if token >= 0 and (adjacent(last[start], token) if start else stable(token)):
                        break
                last.append(token)
                starts.append(start)
            ids, stop = [], size
            while stop:
                ids.append(last[stop])
                stop = starts[stop]
            done[word] = tuple(reversed(ids))
            del last[size:], starts[size:]
            path = word[:-1]
        return done


def _endings(tokens: dict[str, int]) -> dict[str, int]:
    """The tokens, and with -1 all their endings that are none."""
    return {t[at:]: -1 for t in tokens for at in range(1, len(t))} | tokens


class WordCodec:
    """Encodes texts exactly as the tokenizer's library does, and decodes ids with it.

    `spec` is the JSON of a tokenizer that drops white space. Texts are cut at
    ASCII white space; the library normalises each distinct piece and splits it
    into words, but for pieces of Western European letters, where its rules are simple.
    """

    def __init__(self, spec: str):
        rules = json.loads(spec)
        model, added = rules["model"], rules["added_tokens"]
        odd = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        odd += [k for k in ("normalized", "single_word", "lstrip", "rstrip") if any(t[k] for t in added)]
        self.library = Tokenizer.from_str(spec)
        self.library.no_padding()
        self.library.no_truncation()
        if odd or model["type"] != "BPE" or self._by_library("a b") != self._by_library("a") + self._by_library("b"):
            raise ValueError(f"not a plain byte-pair tokenizer that drops white space: {odd}")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.trie = WordTrie(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: (t["id"],) for t in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]
        self.plain = self._plain_words(rules)
        self.letters = {ord(c): "".join(self._by_library(c)) for c in map(chr, range(0xC0, 0x100))}
        self.ids: dict[bytes | str, tuple[int, ...]] = {}  # of pieces
        self.known: dict[str, tuple[int, ...]] = {}  # of words

    def _by_library(self, piece: str) -> list[str]:
        if self.library.normalizer:
            piece = self.library.normalizer.normalize_str(piece)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(piece)]

    @staticmethod
    def _plain_words(rules: dict):
        """Finds the words of a lower-case piece, if the tokenizer lower-cases texts and takes a pattern's matches."""
        steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
        split, *rest = rules["pre_tokenizer"].get("pretokenizers", [{}])
        matches = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
        as_bytes = [(r["type"], r.get("add_prefix_space"), r.get("use_regex")) for r in rest] == [("ByteLevel", False, False)]
        if steps != ["NFC", "Replace", "Lowercase"] or not matches or not as_bytes:
            return None
        return regex.compile(split["pattern"]["Regex"]).findall

    def _words(self, piece: bytes) -> list[str]:
        text = piece.decode()
        if self.plain and SIMPLE(text):
            words = self.plain(text.lower())
            return words if text.isascii() else [w.translate(self.letters) for w in words]
        return self._by_library(text)

    def _pieces(self, text: str | None) -> list[bytes | str]:
        """The text between white space, as bytes, and added tokens, as text."""
        if not text:
            return []
        out = []
        for part in self.cut(text):
            out += [part] if part in self.added else part.encode().split()
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        pieces = [self._pieces(t) for t in texts]
        wanted = set().union(*pieces)
        if len(self.ids) + len(wanted) > REMEMBERED:
            self.ids, self.known = {}, {}
        words = {p: self._words(p) for p in wanted - self.ids.keys() - self.added.keys()}
        self.known |= self.trie.encode(set(chain.from_iterable(words.values())) - self.known.keys())
        of = self.known.__getitem__
        self.ids |= self.added
        self.ids |= {p: of(ws[0]) if len(ws) == 1 else tuple(chain.from_iterable(map(of, ws))) for p, ws in words.items()}
        return [np.array(list(chain.from_iterable(map(self.ids.__getitem__, found))), "<u4") for found in pieces]


def read_spec(path: str) -> str:
    """A tokenizer's JSON, which travels to the executors with the code that uses it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id, n_tokens and ids of every row of `docs` (doc_id, text); null and empty texts have no ids.

    ids are little-endian unsigned 32-bit integers, the form in which training reads them.
    """

    def make():
        codec = WordCodec(spec)

        def work(texts):
            ids = codec.encode(texts)
            return [len(i) for i in ids], [i.tobytes() for i in ids]

        return work

    found = batch_function(make, "n_tokens long, ids binary", step=512)("text")
    return docs.select("doc_id", found.alias("f")).select("doc_id", "f.n_tokens", "f.ids")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """`encoded` with the text that its ids stand for, as column decoded, special tokens included."""

    def make():
        library = Tokenizer.from_str(spec)
        return lambda ids: (library.decode(np.frombuffer(ids or b"", "<u4").tolist(), skip_special_tokens=False),)

    return encoded.withColumn("decoded", text_function(make, "decoded string")("ids")["decoded"])
