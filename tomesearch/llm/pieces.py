"""Subword encoding with SentencePiece models that keeps each piece's place in the original text.

The model's own normalisation is done here: at each position the longest
prefix found in the model's compiled character map is replaced, and each byte
written remembers which byte of the original it came from. The library then
segments the normalised text, and the pieces are projected back.
"""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tomesearch.llm.rows import text_function

SPACE = "▁".encode()  # stands for a space inside pieces


class CharacterMap:
    """The compiled map of a model: a double-array trie of byte strings and the texts that replace them."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of data[at:]."""
        found, place = None, self._children(0, self.units[0])
        for end in range(at, len(data)):
            place ^= data[end]
            unit = self.units[place] if place < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            place = self._children(place, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]

    @staticmethod
    def _children(place: int, unit: int) -> int:
        return place ^ (unit >> 10 << (unit >> 6 & 8))


class PieceCodec:
    """Encodes texts to ids with byte offsets, and decodes ids, exactly as the model's library does."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes, and its end, the original byte offset."""
        data = text.encode()
        if self.map is None:
            out, source = data, np.arange(len(data) + 1)
        else:
            out, source = self._mapped(data)
        if self.rules.remove_extra_whitespaces:
            spaces = np.frombuffer(out, np.uint8) == 32
            keep = ~(spaces & np.r_[True, spaces[:-1]])
            if keep.any() and spaces[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            last = np.flatnonzero(keep)[-1] + 1 if keep.any() else 0
            out, source = np.frombuffer(out, np.uint8)[keep].tobytes(), np.r_[source[:-1][keep], source[last]]
        if not out:
            return b"", np.zeros(1, np.int64)
        if self.rules.add_dummy_prefix:
            out = out + b" " if self.suffix else b" " + out
            source = np.r_[source, source[-1]] if self.suffix else np.r_[source[0], source]
        if self.rules.escape_whitespaces:
            widths = np.where(np.frombuffer(out, np.uint8) == 32, len(SPACE), 1)
            out, source = out.replace(b" ", SPACE), np.r_[np.repeat(source[:-1], widths), source[-1]]
        return out, source

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(data):
            found = self.map.longest(data, at)
            if found is None:
                size = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                found = size, data[at : at + size]
            out += found[1]
            source += [at] * len(found[1])
            at += found[0]
        return bytes(out), np.array([*source, len(data)], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the original byte offsets between which each piece lies (one more than ids)."""
        if not text:
            return np.zeros(0, np.int32), np.zeros(1, np.int32)
        seen, source = self.normalise(text)
        ids = np.array(self.encoder.encode(seen.decode()), np.int32)
        if (ids == self.unknown).any():
            spans = self.encoder.encode(seen.decode(), out_type="immutable_proto").pieces
            ends = np.cumsum([len(p.surface.encode()) for p in spans], dtype=np.int64)
        else:
            ends = np.cumsum(self.lengths[ids])
        return ids, np.r_[0, source[ends]].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.decoder.decode(ids)


def read_model(path: str) -> bytes:
    """The bytes of a model file, which travel to the executors with the code that uses them."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and offsets of every row of `docs` (doc_id, text).

    Piece i covers the original text's bytes from offsets[i] to offsets[i + 1].
    Null and empty texts have no ids. No begin or end ids are added.
    """

    def make():
        return PieceCodec(model).encode

    found = text_function(make, "ids array<int>, offsets array<int>")("text")
    return docs.select("doc_id", found.alias("f")).select("doc_id", "f.ids", "f.offsets")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` with the text that its ids stand for, as column decoded."""

    def make():
        codec = PieceCodec(model)
        return lambda ids: (codec.decode(ids or []),)

    return encoded.withColumn("decoded", text_function(make, "decoded string")("ids")["decoded"])
