"""Quantity and date parsing, and the rounding helper."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesgate.functions.numeric import round2
from salesgate.functions.parsing import quantity_status, quantity_value, sales_date


def test_quantity_status_and_value(spark):
    # Made-up cell texts, junk included on purpose.
    cases = [
        ("12", "number", 12.0),
        (" 4.5\t", "number", 4.5),
        ("-3", "number", -3.0),
        ("+.5e1", "number", 5.0),
        ("5.", "number", 5.0),
        ("-0", "number", -0.0),
        ("", "missing", None),
        ("   ", "missing", None),
        (None, "missing", None),
        ("NA", "missing", None),
        ("NaN", "missing", None),
        ("#N/A N/A", "missing", None),
        ("-1.#IND", "missing", None),
        ("na", "invalid", None),
        ("12,5", "invalid", None),
        ("#REF!", "invalid", None),
        ("--", "invalid", None),
        ("1.2.3", "invalid", None),
        ("5\n", "invalid", None),
        ("\n5", "invalid", None),
        ("0x1p3", "invalid", None),
        ("1d", "invalid", None),
        ("Infinity", "invalid", None),
        ("x" * 5000, "invalid", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select(quantity_status(F.col("raw")).alias("s"), quantity_value(F.col("raw")).alias("v")).collect()
    for (raw, status, value), row in zip(cases, got):
        assert row["s"] == status, raw
        assert row["v"] == value, raw


def test_sales_dates(spark):
    cases = [
        ("2023-01-02", dt.date(2023, 1, 2)),
        ("2023-1-2", dt.date(2023, 1, 2)),
        ("1/2/2023", dt.date(2023, 1, 2)),
        (" 2023-01-02\t", dt.date(2023, 1, 2)),
        ("2024-07-24 00:00:00", dt.date(2024, 7, 24)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2023-02-30", None),
        ("2023-13-01", None),
        ("00/00/0000", None),
        ("31.12.2022", None),
        ("invalid_date", None),
        ("", None),
        (None, None),
        ("1899-12-31", None),
        ("2101-01-01", None),
        ("2023-01-02  00:00:00", None),
        ("2023-01-02T00:00:00", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = [r[0] for r in df.select(sales_date(F.col("raw"))).collect()]
    assert got == [c[1] for c in cases]


def test_round2_half_away_and_no_negative_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.001,), (2.675,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got[0] == 0.13
    assert got[1] == 0.0 and str(got[1]) == "0.0"
    assert got[3] == -2.5
    assert got[4] is None


def test_a_plain_cell_is_parsed_without_trimmed_copies(spark, capsys):
    df = spark.createDataFrame([("3.5", "2024-06-03")], "quantity string, day string")
    df.select(quantity_status("quantity"), quantity_value("quantity"), sales_date("day")).explain()
    assert "trim(" not in capsys.readouterr().out
