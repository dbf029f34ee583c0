"""Small document tables that the tests build, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, kept boolean, h1 long, row int"


def documents(spark, texts, ids=None, langs=("en",), sources=("a",)):
    """A documents table with columns whose names clash with the operators' own."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, t, langs[n % len(langs)], sources[n % len(sources)], len(t) if t is not None else None, "k", False, 1, 2)
        for n, (i, t) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOCS)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty and blank texts, ties, odd characters, and one very long text."""
    r = random.Random(seed)
    vocabulary = ["Sun", "moon", "river", "Éa", "stone", "of", "the", "a", "x1", "naïve", "漢字"]
    prose = [" ".join(r.choices(vocabulary, k=r.randint(1, 60))) for _ in range(40)]
    lines = ["\n".join(r.choices(prose, k=r.randint(1, 4))) for _ in range(40)]
    return [
        None, "", " ", "\n", "\n\n \t\n", "one", "one", "İ K ſ ß", "a\x00b\x0bc\x1cd\x85e f g", "▁ ▁a  b ",
        *prose, *lines, *lines[:5], " ".join(r.choices(vocabulary, k=20000)),
    ]
