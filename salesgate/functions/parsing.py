"""Column expressions that turn the text cells of an extract into typed values.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesgate.constants import MISSING_TOKENS

# Spaces and tabs are the only padding that senders add around a cell.
_PADDING = " \t"


def _padded(pattern: str) -> str:
    """The pattern for a whole cell, padding included, so that no trimmed copy of the text is needed."""
    return rf"\A[{_PADDING}]*+(?:{pattern})[{_PADDING}]*+\z"


# A decimal number: optional sign, digits with at most one '.', at least one digit, optional exponent.
DECIMAL_PATTERN = _padded(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
MISSING_PATTERN = _padded("|".join(["", *(re.escape(t) for t in MISSING_TOKENS)]))

# Accepted sales-date texts: yyyy-M-d (optionally followed by a time H:mm:ss, which is dropped) and M/d/yyyy.
ISO_DATE_PATTERN = _padded(r"\d{4}-\d{1,2}-\d{1,2}(?: (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?")
US_DATE_PATTERN = _padded(r"(\d{1,2})/(\d{1,2})/(\d{4})")

# Years outside this range are treated as typing errors.
MIN_YEAR = 1900
MAX_YEAR = 2100

QUANTITY_MISSING = "missing"
QUANTITY_NUMBER = "number"
QUANTITY_INVALID = "invalid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs (and nothing else)."""
    t = _col(text)
    # Trimming copies the text, and few cells are padded.
    padded = t.startswith(" ") | t.startswith("\t") | t.endswith(" ") | t.endswith("\t")
    return F.when(padded, F.trim(t, F.lit(_PADDING))).otherwise(t)


def _is_decimal(cell: Column) -> Column:
    """Cells to cast: all that match DECIMAL_PATTERN, and others only if the cast gives null for them.

    Most cells are plain numbers, which a look at their ends settles for a fraction of what the pattern
    costs. Besides decimal numbers, the cast takes padding of other kinds, words and type suffixes, which
    show at an end of the text, and hexadecimal numbers, which hold an x.
    """
    ends = (cell >= "+") & F.right(cell, F.lit(1)).between(".", "9")
    plain = ends & ~(cell.contains("x") | cell.contains("X") | cell.contains(","))
    return plain | cell.rlike(DECIMAL_PATTERN)


def quantity_status(raw: Column | str, value: Column | str | None = None) -> Column:
    """Classify a quantity cell as 'missing', 'number' or 'invalid'.

    Null, empty and the usual missing-value tokens (case-sensitive) are missing; a decimal number,
    possibly with an exponent, is a number; anything else (decimal comma, junk, words) is invalid.
    ``value`` is the cell's ``quantity_value``, where there is one already.
    """
    cell = _col(raw)
    # Most cells are numbers, so that is asked first.
    return (
        F.when((quantity_value(cell) if value is None else _col(value)).isNotNull(), F.lit(QUANTITY_NUMBER))
        .when(cell.isNull() | cell.rlike(MISSING_PATTERN), F.lit(QUANTITY_MISSING))
        .otherwise(F.lit(QUANTITY_INVALID))
    )


def quantity_value(raw: Column | str) -> Column:
    """The double value of a quantity cell, or null when it is missing or invalid."""
    cell = _col(raw)
    return F.when(_is_decimal(cell), cell.try_cast("double"))


def sales_date(raw: Column | str) -> Column:
    """Parse a sales-date text into a DATE, or null.

    The text, trimmed of spaces and tabs, must wholly match yyyy-M-d (optionally followed by one
    space and a time H:mm:ss) or M/d/yyyy. The date must exist on the calendar and its year must
    lie in [MIN_YEAR, MAX_YEAR]. Anything else, blank or null gives null.
    """
    cell = _col(raw)
    iso = F.when(cell.rlike(ISO_DATE_PATTERN), cell).when(
        cell.rlike(US_DATE_PATTERN), F.regexp_replace(cell, US_DATE_PATTERN, "$3-$1-$2")
    )
    day = iso.try_cast("date")
    return F.when(day.between(date(MIN_YEAR, 1, 1), date(MAX_YEAR, 12, 31)), day)
