"""Calendar gaps between consecutive days that have data.

Days are de-duplicated before the window, so the window sees one row per (key, day): bounded by
the calendar span, not by the number of sales rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_observed_dates(rows: DataFrame, date_col: str = "fecha", keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (keys, day): the next day with data and the distance in days.

    A null day sorts first, so it is nobody's next day; it is dropped after the window. Dropping
    it before would let the optimizer push the null check (and with it the date parsing) down to
    the scan, parsing every date twice.
    """
    days = rows.select(*keys, F.col(date_col).alias("fecha")).distinct()
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("fecha"))
    nxt = days.withColumn("next_fecha", F.lead("fecha", 1).over(w)).where(F.col("fecha").isNotNull())
    return nxt.withColumn("days_difference", F.datediff("next_fecha", "fecha").cast("int"))


def date_gaps(rows: DataFrame, date_col: str = "fecha", keys: Sequence[str] = ()) -> DataFrame:
    """Gaps of at least one missing day between consecutive days with data, per key."""
    pairs = next_observed_dates(rows, date_col, keys)
    return pairs.where(F.col("days_difference") > 1).select(
        *keys,
        F.col("fecha").alias("gap_starts_after"),
        F.col("next_fecha").alias("gap_ends_on"),
        (F.col("days_difference") - 1).cast("int").alias("missing_days_count"),
    )
