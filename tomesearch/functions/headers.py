"""Title, author and language lines of a book header, in two dialects.

Both dialects split lines at every break that str.splitlines() knows, match the
key case-insensitively, take the first accepted line per field and ignore
continuation lines. Each field is one regular expression over the whole header,
anchored at line starts with a look-behind on the break characters, so no
per-line array is built.

lenient: every line; whitespace before the key allowed; a line with nothing
    after the colon is skipped; a value of only whitespace gives '' and is final.
strict: first 200 lines; the key must start the line; lines whose stripped
    value is empty are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tomesearch.functions.text import (
    BREAK_CLASS,
    INLINE_WS_CLASS,
    LINE_SPLIT,
    NOT_BREAK_CLASS,
    NOT_WS_CLASS,
    strip,
)

FIELDS = ("title", "author", "language")
STRICT_LINE_LIMIT = 200

_LINE_START = f"(?:^|(?<={BREAK_CLASS}))"


def _lenient_pattern(key: str) -> str:
    return f"(?iu){_LINE_START}{INLINE_WS_CLASS}*{key}:({NOT_BREAK_CLASS}+)"


def _strict_pattern(key: str) -> str:
    return f"(?iu){_LINE_START}{key}:((?={NOT_BREAK_CLASS}*{NOT_WS_CLASS}){NOT_BREAK_CLASS}*)"


def first_lines(header: Column, n: int = STRICT_LINE_LIMIT) -> Column:
    """The first n lines of a text, joined by '\\n'."""
    return F.array_join(F.slice(F.split(header, LINE_SPLIT, n + 1), 1, n), "\n")


def header_field(header: Column, key: str, dialect: str = "lenient") -> Column:
    """Value of one header field, or null when no line is accepted."""
    if dialect == "lenient":
        raw = F.regexp_extract(header, _lenient_pattern(key), 1)
    elif dialect == "strict":
        raw = F.regexp_extract(first_lines(header), _strict_pattern(key), 1)
    else:
        raise ValueError(f"unknown header dialect {dialect!r}")
    # A match always captures at least one character, so '' means no match.
    return F.when(F.length(raw) > 0, strip(raw))


def header_fields(header: Column, dialect: str = "lenient") -> list[Column]:
    """title, author and language columns of a header."""
    return [header_field(header, k, dialect).alias(k) for k in FIELDS]
