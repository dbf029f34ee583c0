"""Secrets in texts: known shapes by pattern, and others by how badly they compress.

An ordinary identifier repeats what the text around it or other documents
already hold, so it adds few bytes to a compressed copy of them. A key or
password adds almost all its characters. Candidates in a sensitive context are
therefore compressed after their surroundings, with a dictionary of the
corpus's common identifiers, and reported if they add many bytes.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.rows import saved, text_function

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
# Words that announce a credential.
SENSITIVE = re.compile(
    r"passw|passphrase|pwd|secret|token|credential|auth|bearer|private|signature|api.?key|access.?key|akia|client.?id|login", re.I | re.A
)
# A private key in PEM form, over all its lines; a block that never ends stops at the next one.
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----((?:(?!-----BEGIN ).)*?)-----END \1-----", re.S)
KEY_LINE = re.compile(r"[A-Za-z0-9+/=]{32}")  # blocks without one are mere examples
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]+")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
MIN_LENGTH, CONTEXT = 12, 200
# The words, numbers and signs that an identifier is made of. In keys and passwords they are short.
PARTS, PART_LENGTH = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]", 4
SPAN = "kind:string,start:int,end:int"
FOUND = f"spans array<struct<{SPAN}>>, candidates array<struct<start:int,end:int,value:string,before:string,after:string>>"


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret with a known shape, by start and kind."""
    spans = []
    low = text.encode().lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if any(len(w) >= 24 for w in low.split()):
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of long strings with letters and digits that stand near a word which announces a credential."""
    near = [(m.start() - CONTEXT // 4, m.end() + CONTEXT // 4) for m in SENSITIVE.finditer(text)]
    out, i = [], 0
    for c in CANDIDATE.finditer(text) if near else ():
        a, b = c.span()
        while i < len(near) and near[i][1] <= a:
            i += 1
        if i == len(near):
            break
        if near[i][0] < b and b - a >= MIN_LENGTH and DIGIT.search(text, a, b) and LETTER.search(text, a, b):
            out.append((a, b))
    return out


def _scan(text: str | None) -> tuple[list[dict], list[dict]]:
    if not text:
        return [], []
    spans = known_spans(text)
    if "PRIVATE KEY" in text:
        spans += [(*m.span(), "novel") for m in PRIVATE_KEY.finditer(text) if KEY_LINE.search(m[2])]
    inside = lambda a, b: any(s < b and a < e for s, e, _ in spans)
    return (
        [{"kind": k, "start": a, "end": b} for a, b, k in spans],
        [
            {"start": a, "end": b, "value": text[a:b], "before": text[max(0, a - CONTEXT) : a], "after": text[b : b + CONTEXT]}
            for a, b in candidates(text) if not inside(a, b)
        ],
    )


def marginal_bytes(value: str, before: str, after: str, dictionary: bytes) -> int:
    """Bytes that `value` adds to its compressed surroundings, given a dictionary of identifiers."""
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    press = zstandard.ZstdCompressor(level=19, dict_data=shared, write_content_size=False)
    around = f"{before} {after}\n".encode()
    return len(press.compress(around + value.encode())) - len(press.compress(around))


def find_secrets(docs: DataFrame, novelty: float = 0.7, dictionary_words: int = 4000, min_docs: int = 3) -> DataFrame:
    """Every secret in the texts of `docs` (doc_id, text).

    The dictionary holds up to `dictionary_words` of the identifiers that most
    documents have in a sensitive context, `min_docs` of them at least, so
    its size is bounded. Only strings made of whole words can enter it, so a key
    that many documents leak is found in each. A candidate is a secret if it
    adds `novelty` bytes a character or more.

    Returns a row per input row: doc_id and spans (kind, start, end in code
    points, end exclusive), sorted by start and kind. The kinds are assign,
    access and hex for known shapes and novel for the rest; a private key in
    PEM form is one novel span from its BEGIN to its END line. Null and empty
    texts have none.
    """
    found = saved(
        docs.select("doc_id", text_function(lambda: _scan, FOUND)("text").alias("f")).select("doc_id", "f.*"), "secret-candidates"
    )
    reads_well = F.regexp_count("value", F.lit(PARTS)) * PART_LENGTH <= F.length("value")
    common = (
        found.select("doc_id", F.explode("candidates.value").alias("value")).distinct()
        .groupBy("value").agg(F.count("*").alias("n")).where((F.col("n") >= min_docs) & (F.length("value") <= CONTEXT) & reads_well)
        .orderBy(F.desc("n"), "value").limit(dictionary_words)
    )
    dictionary = "\n".join(r.value for r in reversed(common.collect())).encode()

    def make():
        def novel(some):
            return ([
                {"kind": "novel", "start": c["start"], "end": c["end"]} for c in some
                if marginal_bytes(c["value"], c["before"], c["after"], dictionary) >= novelty * len(c["value"])
            ],)

        return novel

    more = text_function(make, f"spans array<struct<{SPAN}>>")("candidates")["spans"]
    rank = F.array(*map(F.lit, KINDS))
    in_order = F.array_sort(F.transform(
        F.concat("spans", "more"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    ))
    return found.withColumn("more", more).select(
        "doc_id",
        F.transform(in_order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
    )
