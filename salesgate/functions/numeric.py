"""Numeric helpers for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Round to 2 decimals, half away from zero, and show -0.0 as 0.0.

    Spark's ``round`` rounds the decimal form of the double half up (away from zero); adding 0.0
    turns a negative zero into a positive one.
    """
    return F.round(value, 2) + F.lit(0.0)


def percentage(part: Column, whole: Column) -> Column:
    """part x 100 / whole, null when whole is null or 0 (never an ANSI division error)."""
    return F.try_divide(part * F.lit(100.0), whole.cast("double"))


def finite_or_null(value: Column) -> Column:
    """Null for NaN and for plus or minus infinity, the value otherwise."""
    return F.when(
        ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value
    )


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev; null when the deviation is null or 0, or the result is not finite."""
    raw = F.when(stddev.isNotNull() & (stddev != 0), F.try_divide(value - mean, stddev))
    return finite_or_null(raw)
