"""Text rules shared by every job: whitespace, line breaks, stripping and tokens.

All helpers return native Spark column expressions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.isspace() treats as whitespace, in code
# point order: tab, newline, vertical tab, form feed, carriage return, the four
# information separators 0x1c-0x1f, space, NEL, no-break space, ogham space,
# the eleven spaces U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The characters that end a line for str.splitlines(): \n, \x0b, \x0c, \r,
# the separators 0x1c-0x1e, NEL, line separator, paragraph separator.
LINE_BREAKS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"


def _regex_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


# Java regex character classes built from the sets above.
WS_CLASS = f"[{_regex_class(WHITESPACE)}]"
NOT_WS_CLASS = f"[^{_regex_class(WHITESPACE)}]"
BREAK_CLASS = f"[{_regex_class(LINE_BREAKS)}]"
NOT_BREAK_CLASS = f"[^{_regex_class(LINE_BREAKS)}]"
# Whitespace that may sit inside one line (all whitespace except breaks).
INLINE_WS_CLASS = f"[{_regex_class(''.join(c for c in WHITESPACE if c not in LINE_BREAKS))}]"
# One line break, with CRLF counted once as str.splitlines() does.
LINE_SPLIT = f"\\r\\n|{BREAK_CLASS}"

# A token is a maximal run of ASCII letters, digits and apostrophes.
TOKEN_PATTERN = "[A-Za-z0-9']+"
# The same for texts in any language: letters, combining marks, decimal digits and apostrophes.
UNICODE_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}']+"

# The 43 stop words dropped from the index.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its me my not of "
    "on or our she that the their they this to us was we were which with you"
).split()


def strip(col: Column) -> Column:
    """Remove Unicode whitespace at both ends, like Python's str.strip()."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for null or whitespace-only strings."""
    return col.isNull() | (F.length(strip(col)) == 0)


def split_words(col: Column) -> Column:
    """Split a stripped string on whitespace runs, like Python's str.split().

    A blank string gives an empty array; null stays null.
    """
    s = strip(col)
    return F.when(F.length(s) == 0, F.array().cast("array<string>")).otherwise(
        F.split(s, WS_CLASS + "+")
    )


def raw_tokens(col: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the token runs of a text, in order, case kept."""
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def is_index_term(term: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A lower-cased token is an index term if longer than one character and not a stop word."""
    return (F.length(term) > 1) & ~term.isin(list(stop_words))


@cache
def _folds(several: bool) -> dict[str, str]:
    """The characters that case folding turns into one other character, or into several; none lies above U+1EFFF."""
    folds = {c: c.casefold() for c in map(chr, range(0x1F000))}
    return {c: f for c, f in folds.items() if f != c and (len(f) > 1) == several}


def casefold(col: Column) -> Column:
    """Unicode case folding, like Python's str.casefold()."""
    one, several = _folds(False), _folds(True)
    folded = F.translate(col, "".join(one), "".join(one.values()))
    pairs = F.array(*(F.struct(F.lit(c).alias("from"), F.lit(f).alias("to")) for c, f in several.items()))
    spelt = F.aggregate(pairs, folded, lambda text, p: F.replace(text, p["from"], p["to"]))
    return (
        F.when(F.octet_length(col) == F.char_length(col), F.lower(col))
        .when(F.rlike(col, F.lit(f"[{''.join(several)}]")), spelt)
        .otherwise(folded)
    )
