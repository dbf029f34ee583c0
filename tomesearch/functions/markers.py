"""Start and end markers of a fetched book and the split into header and body."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tomesearch.functions.text import strip

# The case-sensitive marker literals that frame the body of a fetched book.
START_MARKER = "*** START OF THE PROJECT GUTENBERG EBOOK"
END_MARKER = "*** END OF THE PROJECT GUTENBERG EBOOK"


class Markers(NamedTuple):
    """The texts that stand before and behind the body of a fetched book."""

    start: str = START_MARKER
    end: str = END_MARKER


BOOK_MARKERS = Markers()


def _start_pos(text: Column, markers: Markers) -> Column:
    return F.instr(text, markers.start)


def _body_start(text: Column, markers: Markers) -> Column:
    return _start_pos(text, markers) + F.lit(len(markers.start))


def _end_pos(text: Column, markers: Markers) -> Column:
    """1-based position of the first end marker after the first start marker, 0 if none."""
    return F.call_function("locate", F.lit(markers.end), text, _body_start(text, markers))


def marker_check(text: Column, markers: Markers = BOOK_MARKERS) -> Column:
    """'ok', 'marker_order' or 'missing_marker' for a fetched text.

    ok: a start marker and an end marker after its first occurrence.
    marker_order: both occur, but every end marker precedes the first start.
    Anything else, null and empty text included, is missing_marker.
    """
    has_start = F.coalesce(_start_pos(text, markers) > 0, F.lit(False))
    has_end = F.coalesce(F.instr(text, markers.end) > 0, F.lit(False))
    return (
        F.when(has_start & has_end & (_end_pos(text, markers) > 0), F.lit("ok"))
        .when(has_start & has_end, F.lit("marker_order"))
        .otherwise(F.lit("missing_marker"))
    )


def header_part(text: Column, markers: Markers = BOOK_MARKERS) -> Column:
    """Stripped text before the first start marker."""
    return strip(F.substring(text, F.lit(1), _start_pos(text, markers) - 1))


def body_part(text: Column, markers: Markers = BOOK_MARKERS) -> Column:
    """Stripped text from just after the first start marker to the first end marker after it.

    The rest of the start-marker line stays in the body; the footer is dropped.
    """
    start = _body_start(text, markers)
    return strip(F.substring(text, start, _end_pos(text, markers) - start))
