"""Text helpers: comparable labels and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def comparable_label(text: Column) -> Column:
    """Trim surrounding white space, collapse inner white-space runs to one space, lower-case.

    Null or empty labels become 'unknown', so 'NORTE', ' norte' and 'Norte' group together.
    """
    cleaned = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(cleaned)


def region_label(region: Column) -> Column:
    """A point of sale's region made comparable: trimmed of surrounding white space, lower-cased."""
    cleaned = F.lower(F.regexp_replace(region, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(cleaned)


def thousands(n: Column) -> Column:
    """An integer with a comma every three digits (16,848)."""
    return F.format_number(n.cast("long"), 0)


def shortest_decimal(x: Column) -> Column:
    """A double in its shortest decimal form keeping at least one digit after the point (98.67, 100.0)."""
    return x.cast("double").cast("string")
