"""Sales analytics over the clean rows: monthly trends, daily totals, gaps and activity.

Every query starts from the clean rows of the quality stage (the rows the load job stores),
aggregates them as early as possible and only then joins dimensions or runs windows, so shuffles
carry partial aggregates rather than sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgate.functions.text import region_label
from salesgate.operators import gaps, trends
from salesgate.plans.quality import clean_rows
from salesgate.sources.tables import atc_catalog, points_of_sale

QTY = "cantidad_vendida"


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total clean quantity per supplied year, month and category code."""
    return trends.monthly_totals(clean_rows(spark, tables_dir))


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's share of its month's whole-market clean quantity."""
    shared = trends.with_market_share(monthly_totals(spark, tables_dir))
    return shared.select(
        "anio", "mes", "codigo_atc", "total_sales", "total_monthly_market_sales", "market_share_percentage"
    )


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each code against its previous observed month."""
    grown = trends.with_previous_month(monthly_totals(spark, tables_dir))
    return grown.select(
        "anio", "mes", "codigo_atc", "total_sales", "previous_month_sales", "mom_growth_percentage"
    )


def monthly_share_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend report: volume, share, previous month and growth, rounded and ordered for display."""
    return trends.trend_report(monthly_totals(spark, tables_dir))


def monthly_share_growth_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend report computed within each sales region.

    Clean rows are first summed per (pos_id, month, code), so the join with the point-of-sale
    list carries one row per point of sale and month instead of every sales row.
    """
    per_pos = trends.monthly_totals(clean_rows(spark, tables_dir), extra_keys=["pos_id"])
    pos = points_of_sale(spark, tables_dir).select("pos_id", region_label(F.col("region")).alias("region"))
    with_region = per_pos.join(pos, "pos_id", "left").withColumn(
        "region", F.coalesce(F.col("region"), F.lit("unknown"))
    )
    regional = with_region.groupBy("region", "anio", "mes", "codigo_atc").agg(
        F.sum("total_sales").alias("total_sales")
    )
    return trends.trend_report(regional, extra_keys=["region"])


def top_codes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling codes of each supplied month."""
    return trends.top_codes_per_month(monthly_totals(spark, tables_dir), 3)


def next_observed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day with clean sales, the next such day and the distance in days."""
    return gaps.next_observed_dates(clean_rows(spark, tables_dir))


def missing_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar gaps between consecutive days with clean sales anywhere, longest first."""
    return gaps.date_gaps(clean_rows(spark, tables_dir)).orderBy(
        F.desc("missing_days_count"), F.asc("gap_starts_after")
    )


def missing_days_per_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-day audit within each point of sale over its own clean rows."""
    return gaps.date_gaps(clean_rows(spark, tables_dir), keys=["pos_id"])


def daily_code_totals_of(clean: DataFrame) -> DataFrame:
    """Clean quantity, rows and distinct points of sale per (fecha, code).

    Two aggregation levels instead of a distinct count: per (fecha, code, pos) first, then per
    (fecha, code), so no row is expanded and partial aggregation applies at both levels.
    """
    per_pos = clean.groupBy("fecha", "codigo_atc", "pos_id").agg(
        F.sum(QTY).alias("q"), F.count(F.lit(1)).alias("n")
    )
    return per_pos.groupBy("fecha", "codigo_atc").agg(
        F.sum("q").alias("total_quantity"),
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("pos_count"),
    )


def daily_code_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean quantity per sales day and code, with contributing lines and points of sale."""
    return daily_code_totals_of(clean_rows(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily clean quantity per code and weekday computed from the sales date."""
    daily = daily_code_totals(spark, tables_dir).where(F.col("total_quantity").isNotNull())
    return daily.groupBy("codigo_atc", F.date_format("fecha", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("day_count"), F.avg("total_quantity").alias("avg_daily_quantity")
    )


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day clean quantity per code for every calendar day of its history.

    One aggregation per code gathers its days with data into a map (one entry per calendar day,
    so bounded by the calendar, not by the sales rows); the code's calendar from its first to its
    last day is generated with ``sequence`` and looked up in that map, so days without rows are
    filled in without a second pass over the sales. The window then holds one row per (code, day).
    """
    daily = daily_code_totals(spark, tables_dir)
    per_code = daily.groupBy("codigo_atc").agg(
        F.min("fecha").alias("first"),
        F.max("fecha").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("fecha", "total_quantity"))).alias("days"),
    )
    filled = per_code.select(
        "codigo_atc", "days", F.explode(F.sequence("first", "last")).alias("fecha")
    ).select(
        "codigo_atc",
        "fecha",
        F.map_contains_key("days", F.col("fecha")).alias("has_row"),
        F.element_at("days", F.col("fecha")).alias("total_quantity"),
    )
    day_no = F.datediff(F.col("fecha"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("codigo_atc").orderBy(day_no).rangeBetween(-6, 0)
    return filled.select(
        "codigo_atc",
        "fecha",
        F.coalesce(F.sum("total_quantity").over(w), F.lit(0.0)).alias("quantity_7d"),
        F.count(F.when(F.col("has_row"), F.lit(1))).over(w).cast("int").alias("days_with_data"),
    )


def _month(col: str = "fecha"):
    return F.trunc(F.col(col), "month").cast("date")


def active_pos_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points of sale and clean rows per calendar month of the sales date (exact)."""
    per_pos = clean_rows(spark, tables_dir).groupBy(_month().alias("month"), "pos_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_pos.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_pos"), F.sum("n").cast("long").alias("clean_rows")
    )


def approx_active_pos_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct points of sale per month (HyperLogLog++, about 1% error), exact row count."""
    clean = clean_rows(spark, tables_dir)
    return clean.groupBy(_month().alias("month")).agg(
        F.approx_count_distinct("pos_id", rsd=0.01).cast("long").alias("active_pos_estimate"),
        F.count(F.lit(1)).alias("clean_rows"),
    )


def approx_code_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of clean quantity per code.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregation is partial and
    one pass; accuracy 10,000 bounds the rank error by n / 10,000, and every answer is a value of
    the group.
    """
    clean = clean_rows(spark, tables_dir).where(F.col(QTY).isNotNull())
    q = F.percentile_approx(QTY, [0.01, 0.5, 0.99], 10000)
    return (
        clean.groupBy("codigo_atc")
        .agg(F.count(F.lit(1)).alias("value_count"), q.alias("q"))
        .select(
            "codigo_atc", "value_count",
            F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"),
        )
    )


def monthly_totals_by_drug_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clean quantity per drug group, with the catalog as the code lookup.

    Monthly totals per code are computed first; the catalog join then sees one row per month and
    code.
    """
    monthly = trends.monthly_totals(clean_rows(spark, tables_dir))
    catalog = atc_catalog(spark, tables_dir).select(F.col("atc_code").alias("codigo_atc"), "drug_group")
    joined = monthly.join(catalog, "codigo_atc", "left")
    return joined.groupBy("anio", "mes", "drug_group").agg(
        F.sum("total_sales").alias("total_sales"),
        F.countDistinct("codigo_atc").alias("codes"),
    )


def franchise_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clean quantity per franchise and code, with points of sale and rows."""
    per_pos = clean_rows(spark, tables_dir).groupBy("pos_id", _month().alias("month"), "codigo_atc").agg(
        F.sum(QTY).alias("q"), F.count(F.lit(1)).alias("n")
    )
    pos = points_of_sale(spark, tables_dir).select("pos_id", "franchise")
    joined = per_pos.join(pos, "pos_id", "left")
    return joined.groupBy("franchise", "month", "codigo_atc").agg(
        F.sum("q").alias("total_quantity"),
        F.count(F.lit(1)).alias("pos_count"),
        F.sum("n").cast("long").alias("row_count"),
    )
