"""Book id parsing: ASCII digits that fit a signed 64-bit integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "^[0-9]+$"


def canonical_id(col: Column) -> Column:
    """The integer value of a string of ASCII digits, else null.

    Leading zeros are allowed. Signs, '_', full-width digits, letters and
    values beyond 64 bits give null (try_cast never raises).
    """
    return F.when(col.rlike(DIGITS), col.try_cast("long"))
