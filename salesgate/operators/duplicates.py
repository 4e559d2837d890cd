"""Duplicate extract lines: lines equal in every column except the file they came in.

In each group of identical lines the first is the one with the earliest ``received_at``, then the
smallest ``upload_id``; every other line, exact repeats inside one file included, is a duplicate.
Groups are found with aggregations, never a window: partial aggregation collapses a hot group
(thousands of identical lines) map-side, where a window would sort the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.operators.reshape import quote
from salesgate.sources.workspace import store_once

# Columns that say where a line came from rather than what it says.
ORIGIN_COLUMNS = ("upload_id", "received_at", "line_id")


def line_key_columns(wide: DataFrame, origin: Sequence[str] = ORIGIN_COLUMNS) -> list[str]:
    """The columns that decide whether two lines are identical."""
    return [c for c in wide.columns if c not in origin]


def duplicate_summary_by_pos(wide: DataFrame) -> DataFrame:
    """Per point of sale: groups of identical lines, lines beyond the first, and those from another file.

    Two aggregation levels and no join: lines per (line, upload), then per line the first upload
    (min of (received_at, upload_id, lines)) and the group size. Nulls group with nulls.
    """
    keys = line_key_columns(wide)
    per_upload = wide.groupBy(*[quote(k) for k in keys], "upload_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n")
    )
    groups = per_upload.groupBy(*[quote(k) for k in keys]).agg(
        F.sum("n").alias("lines"),
        F.min(F.struct("received_at", "upload_id", "n")).alias("first"),
    )
    dup = groups.where(F.col("lines") >= 2)
    return dup.groupBy("pos_id").agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum(F.col("lines") - 1).cast("long").alias("duplicate_lines"),
        F.sum(F.col("lines") - F.col("first.n")).cast("long").alias("cross_file_lines"),
    )


def flag_duplicate_lines(wide: DataFrame, flag: str = "is_duplicate") -> DataFrame:
    """Add a boolean ``flag``: true for every line of a group except its first.

    ``wide`` must carry the stable ``line_id`` assigned at the scan (see ``with_line_id``); the
    first line of a group is the minimum of (received_at, upload_id, line_id). Only groups of two or
    more lines are joined back, with null-safe equality on the key. They are stored first: adaptive
    execution splits a hot group's lines only when no aggregation feeds the join.
    """
    keys = line_key_columns(wide)
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    repeated = wide.groupBy(*[F.col(quote(k)).alias(renamed[k]) for k in keys]).agg(
        F.min(F.struct("received_at", "upload_id", "line_id")).alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    repeated = store_once(repeated.where(F.col("_lines") > 1).drop("_lines"), "repeated_lines")
    cond = [F.col(quote(k)).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = wide.join(repeated, cond, "left")
    later = F.coalesce(F.col("line_id") != F.col("_first.line_id"), F.lit(False))
    return joined.withColumn(flag, later).drop("_first", *renamed.values())
