"""Small wide-extract frames built inside the tests.

All lines, dates and quantities here are made up for the tests, including the faulty ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

IDS = [
    T.StructField("upload_id", T.LongType()),
    T.StructField("pos_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("datum", T.StringType()),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.IntegerType()),
    T.StructField("sale_hour", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
]

RECEIVED = dt.datetime(2023, 2, 1, 8, 0, 0)


def wide_frame(spark, measures: list[str], rows: list[dict]):
    """Rows give 'datum' and measure cells (as text); other identifiers get fixed defaults."""
    schema = T.StructType(IDS + [T.StructField(m, T.StringType()) for m in measures])
    data = []
    for i, r in enumerate(rows):
        data.append(
            (
                r.get("upload_id", 1),
                r.get("pos_id", 10),
                r.get("received_at", RECEIVED),
                r.get("datum"),
                r.get("sale_year", 2023),
                r.get("sale_month", 1),
                r.get("sale_hour", 12),
                r.get("weekday_name", "Monday"),
                *[None if r.get(m) is None else str(r.get(m)) for m in measures],
            )
        )
    return spark.createDataFrame(data, schema)


def faulty_fortnight(spark):
    """15 lines x 3 measures, made up: every rule rejects something.

    zz9 is off the catalog (15 rows); n05b has one negative and one unreadable quantity; r03 has one
    extreme quantity; the last two lines have no real date (4 catalog rows). 23 of 45 rows are clean.
    """
    rows = [{"datum": f"2024-06-{day:02d}", "n05b": 8, "r03": 20, "zz9": 2} for day in range(3, 16)]
    rows += [{"datum": "2024-06-31", "n05b": 8, "r03": 20, "zz9": 2}] * 2
    rows[3]["n05b"] = -2
    rows[7]["n05b"] = "abc"
    rows[5]["r03"] = 9000
    return wide_frame(spark, ["n05b", "r03", "zz9"], rows)
