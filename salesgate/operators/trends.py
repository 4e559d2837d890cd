"""Monthly trend analytics over clean rows: totals, market share and month-over-month growth.

Rows are aggregated first, so the windows only ever see one row per (month, code) group: a
calendar-bounded number of rows, whatever the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgate.functions.numeric import percentage, round2

QTY = "cantidad_vendida"


def monthly_totals(clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum of non-null quantity per supplied (anio, mes, codigo_atc); null groups are kept."""
    keys = [*extra_keys, "anio", "mes", "codigo_atc"]
    return clean.groupBy(*keys).agg(F.sum(QTY).alias("total_sales"))


def with_market_share(monthly: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add the month's market total and each code's share of it (not rounded)."""
    month = Window.partitionBy(*extra_keys, "anio", "mes")
    total = F.sum("total_sales").over(month)
    return monthly.withColumn("total_monthly_market_sales", total).withColumn(
        "market_share_percentage",
        F.when(
            F.col("total_monthly_market_sales") != 0,
            percentage(F.col("total_sales"), F.col("total_monthly_market_sales")),
        ),
    )


def with_previous_month(monthly: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add the previous observed month's total per code and the growth against it (not rounded).

    Growth is 0.0 without a previous row, null when the previous total is 0 or the current total
    is null, else (total - previous) x 100 / previous. A month without rows is skipped, so the
    previous row may lie more than a month back.
    """
    by_code = Window.partitionBy(*extra_keys, "codigo_atc").orderBy(
        F.asc_nulls_first("anio"), F.asc_nulls_first("mes")
    )
    prev = F.lag("total_sales", 1).over(by_code)
    out = monthly.withColumn("previous_month_sales", prev)
    growth = (
        F.when(F.col("previous_month_sales").isNull(), F.lit(0.0))
        .when(F.col("previous_month_sales") == 0, F.lit(None).cast("double"))
        .otherwise(
            percentage(F.col("total_sales") - F.col("previous_month_sales"), F.col("previous_month_sales"))
        )
    )
    return out.withColumn("mom_growth_percentage", growth)


def trend_report(monthly: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Volume, share, previous observed month and growth per code and month, rounded for display."""
    shared = with_market_share(monthly, extra_keys)
    grown = with_previous_month(shared, extra_keys)
    return grown.select(
        *extra_keys,
        "anio",
        "mes",
        "codigo_atc",
        round2(F.col("total_sales")).alias("sales_volume"),
        round2(F.col("market_share_percentage")).alias("market_share_percentage"),
        round2(F.col("previous_month_sales")).alias("prev_month_sales_volume"),
        round2(F.col("mom_growth_percentage")).alias("mom_growth_percentage"),
    ).orderBy(*extra_keys, "anio", "mes", F.desc("sales_volume"), "codigo_atc")


def top_codes_per_month(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling codes of each supplied month (ties by code), from non-null totals."""
    w = Window.partitionBy("anio", "mes").orderBy(F.desc("total_sales"), F.asc("codigo_atc"))
    ranked = monthly.where(F.col("total_sales").isNotNull()).withColumn("sales_rank", F.row_number().over(w))
    return ranked.where(F.col("sales_rank") <= k).select(
        "anio", "mes", F.col("sales_rank").cast("int"), "codigo_atc", "total_sales"
    )
