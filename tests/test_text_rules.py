"""Golden cases for splitting, header fields, tokens and id parsing."""

import pytest
from pyspark.sql import functions as F

from helpers import listing, texts
from tomesearch.functions.headers import header_field
from tomesearch.functions.ids import canonical_id
from tomesearch.functions.markers import END_MARKER, START_MARKER, body_part, header_part, marker_check
from tomesearch.functions.text import WHITESPACE, strip
from tomesearch.operators import index as ix
from tomesearch.sources.lake import scan_bodies

S, E = START_MARKER, END_MARKER

SPLITS = [
    (f"h {S} T ***\nbody\n{E} f", "ok", "h", "T ***\nbody"),
    (f"{E} h {S} b {E}", "ok", f"{E} h", "b"),
    (f"h {S} a {S} b {E} c {E}", "ok", "h", f"a {S} b"),
    (f"{S}{E}", "ok", "", ""),
    (f"{E} h {S} b", "marker_order", None, None),
    (f"h {S} b", "missing_marker", None, None),
    ("", "missing_marker", None, None),
    (None, "missing_marker", None, None),
]


def test_split_books(spark):
    df = texts(spark, [s[0] for s in SPLITS])
    got = df.select(
        "i", marker_check(F.col("t")).alias("c"),
        F.when(marker_check(F.col("t")) == "ok", header_part(F.col("t"))).alias("h"),
        F.when(marker_check(F.col("t")) == "ok", body_part(F.col("t"))).alias("b"),
    ).orderBy("i").collect()
    assert [(r.c, r.h, r.b) for r in got] == [s[1:] for s in SPLITS]


HEADERS = [
    ("Title: Tides", "Tides", "Tides"),
    ("TITLE:Tides  ", "Tides", "Tides"),
    ("  Title: Tides", "Tides", None),
    ("Title:\nTitle: Late", "Late", "Late"),
    ("Title:  \nTitle: Late", "", "Late"),
    ("Title: One\nTitle: Two", "One", "One"),
    ("Title: Long\n  continued", "Long", "Long"),
    ("\n" * 199 + "Title: Deep", "Deep", "Deep"),
    ("\n" * 200 + "Title: Deep", "Deep", None),
    ("\ufeffTitle: Tides", None, None),
    ("x\r\nTitle:\u00a0Tides\r\n", "Tides", "Tides"),
    ("x\fTitle: Tides", "Tides", "Tides"),
    ("x Title: Tides", None, None),
    ("x\u2028Title: Tides\x85Author: Ames", "Tides", "Tides"),
    ("Subtitle: Tides", None, None),
    ("Release date: 2001\nAuthor: Ames", None, None),
]


def test_header_dialects(spark):
    df = texts(spark, [h[0] for h in HEADERS])
    got = df.select(
        "i", header_field(F.col("t"), "title").alias("l"), header_field(F.col("t"), "title", "strict").alias("s")
    ).orderBy("i").collect()
    assert [(r.l, r.s) for r in got] == [h[1:] for h in HEADERS]


def test_author_and_language_fields(spark):
    df = texts(spark, ["Catalog record\n\nAuthor:  Ames, Bo \nlanguage: English\nAuthor: Other"])
    r = df.select(header_field(F.col("t"), "author").alias("a"), header_field(F.col("t"), "language").alias("g")).first()
    assert (r.a, r.g) == ("Ames, Bo", "English")


TOKENS = [
    ("The Sea, the SEA!", ["sea", "sea"]),
    ("don't 'tis '' 'the' x 42", ["don't", "'tis", "''", "'the'", "42"]),
    ("café naïve über", ["caf", "na", "ve", "ber"]),
    ("well-known snake_case 3.14", ["well", "known", "snake", "case", "14"]),
    ("\u212aelvin \u0130stanbul", ["elvin", "stanbul"]),
    ("I a of", []),
    ("", []),
]


def test_terms_of_bodies(spark):
    files = {f"20250101/07/{i + 1}_body.txt": t for i, (t, _) in enumerate(TOKENS)}
    files["20250101/07/99_body.txt"] = b"ab\xffcd"
    terms = ix.corpus_terms(scan_bodies(listing(spark, files)))
    got = {}
    for r in terms.collect():
        got.setdefault(r.book_id, []).append(r.term)
    for i, (_, want) in enumerate(TOKENS):
        assert sorted(got.get(i + 1, [])) == sorted(want)
    assert got[99] == ["abcd"]


def test_invalid_utf8_joins_neighbours_and_keeps_real_replacement_char(spark):
    files = {"20250101/07/1_body.txt": b"61 62\xff\xfe63", "20250101/07/2_body.txt": "ok \ufffd".encode()}
    bodies = {r.book_id: r.body for r in scan_bodies(listing(spark, files)).collect()}
    assert bodies == {1: "61 6263", 2: "ok \ufffd"}


@pytest.mark.parametrize(
    "raw, want",
    [("7", 7), ("007", 7), (" 8 ", None), ("1_0", None), ("+7", None), ("-5", None), ("12a", None),
     ("３６８", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
     ("12345678901234567890123", None), ("", None)],
)
def test_canonical_id(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(canonical_id(F.col("s")).alias("v")).first().v == want


def test_strip_matches_python(spark):
    samples = [WHITESPACE + "a b" + WHITESPACE, "\u200bx\u200b", "\ufeffy", "  "]
    got = [r.s for r in texts(spark, samples).orderBy("i").select(strip(F.col("t")).alias("s")).collect()]
    assert got == [s.strip() for s in samples]
