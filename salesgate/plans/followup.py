"""Follow-up on the sales table: mix changes, restated totals, lost volume and stock cover.

Rows are summed to the grain of a point of sale, category and day or month before anything is
joined or ordered, so hot points of sale cost no more than others after the first aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgate.constants import APPROVED_CODES, REASON_CATALOG, ZSCORE_THRESHOLD
from salesgate.functions.numeric import zscore
from salesgate.operators import rules
from salesgate.plans.jobs import current_lines
from salesgate.plans.quality import clean_rows
from salesgate.sources.tables import wide_sales
from salesgate.sources.workspace import checkpoint_root, store_once

QTY = "cantidad_vendida"
REASON = "rejection_reason"

BASELINE_MONTHS = 12
WEEK = 7
COVER_YEAR = 364


def code_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each point of sale's category mix moved from that of its previous twelve months.

    A mix is each code's share of the summed quantity. The drift is half the sum of the absolute
    share differences: 0 for equal mixes, 1 for mixes without a common code, null when either side
    sold nothing. Months without rows are not replaced by older ones.
    """
    sums = [F.sum(F.when(F.col("codigo_atc") == code, F.col(QTY))).alias(f"q{i}") for i, code in enumerate(APPROVED_CODES)]
    month = F.trunc("fecha", "month").alias("month")
    monthly = clean_rows(spark, tables_dir).groupBy("pos_id", month).agg(F.sum(QTY).alias("total_quantity"), *sums)
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("pos_id").orderBy(number).rangeBetween(-BASELINE_MONTHS, -1)
    names = [f"q{i}" for i in range(len(APPROVED_CODES))]
    both = monthly.select(
        "*",
        F.count(F.lit(1)).over(before).cast("int").alias("baseline_months"),
        F.sum("total_quantity").over(before).alias("baseline_quantity"),
        *[F.sum(q).over(before).alias(f"b_{q}") for q in names],
    )

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.coalesce(F.col(part), F.lit(0.0)), F.col(whole))

    moved = reduce(add, [F.abs(share(q, "total_quantity") - share(f"b_{q}", "baseline_quantity")) for q in names])
    return both.select("pos_id", "month", "total_quantity", "baseline_months", (moved / 2).alias("drift"))


def restated_monthly_totals(spark: SparkSession, tables_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Monthly totals as published from the lines received before ``cutoff``, against today's.

    Both runs share the row rules and differ in their outlier statistics only, so one scan gives the
    statistics of both and a second one judges every row twice.
    """
    survivors = rules.survivors_of_row_rules(wide_sales(spark, tables_dir)).withColumn(
        "early", F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    early_quantity = F.when(F.col("early"), F.col(QTY))
    statistics = survivors.groupBy("codigo_atc").agg(
        F.avg(QTY).alias("mean_now"), F.stddev_samp(QTY).alias("deviation_now"),
        F.avg(early_quantity).alias("mean_then"), F.stddev_samp(early_quantity).alias("deviation_then"),
    )

    def kept(run: str) -> Column:
        z = zscore(F.col(QTY), F.col(f"mean_{run}"), F.col(f"deviation_{run}"))
        return ~rules.outlier_flag(z, ZSCORE_THRESHOLD)

    # One row per catalog code: safe to broadcast.
    judged = survivors.join(F.broadcast(statistics), "codigo_atc").select(
        "anio", "mes", "codigo_atc", QTY, "early", kept("now").alias("now"), (F.col("early") & kept("then")).alias("then")
    )
    early, now, then = F.col("early"), F.col("now"), F.col("then")
    totals = judged.groupBy("anio", "mes", "codigo_atc").agg(
        F.sum(F.when(then, F.col(QTY))).alias("published_total"),
        F.sum(F.when(now, F.col(QTY))).alias("current_total"),
        F.count_if(then).alias("published_rows"),
        F.count_if(now).alias("current_rows"),
        F.count_if(now & ~early).alias("late_rows"),
        F.count_if(now & early & ~then).alias("reinstated_rows"),
        F.count_if(then & ~now).alias("withdrawn_rows"),
    )
    return totals.where(F.col("published_rows") > 0)


def rejected_volume_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volume missing from the table because catalog rows were rejected and never corrected.

    Each lost row counts as the mean clean quantity of its point of sale and code, or of the code in
    the whole network where that point of sale has none.
    """
    tagged = rules.quarantine(current_lines(spark, tables_dir))
    clean = F.col(REASON).isNull()
    cells = (
        tagged.where(clean | (F.col(REASON) != REASON_CATALOG))
        .groupBy("anio", "mes", "codigo_atc", "pos_id")
        .agg(
            F.count_if(~clean).alias("lost"),
            F.sum(F.when(clean, F.col(QTY))).alias("quantity"),
            F.count(F.when(clean, F.col(QTY))).alias("values"),
        )
        .checkpoint()
    )
    mean = F.try_divide(F.sum("quantity"), F.sum("values"))
    own = cells.groupBy("pos_id", "codigo_atc").agg(mean.alias("own_mean"))
    network = cells.groupBy("codigo_atc").agg(mean.alias("network_mean"))
    # One row per catalog code: safe to broadcast.
    valued = cells.join(own, ["pos_id", "codigo_atc"]).join(F.broadcast(network), "codigo_atc")
    estimate = F.when(F.col("lost") > 0, F.col("lost") * F.coalesce("own_mean", "network_mean"))
    out = valued.groupBy("anio", "mes", "codigo_atc").agg(
        F.sum("lost").alias("lost_rows"),
        F.sum(estimate).alias("estimated_quantity"),
        F.sum("quantity").alias("clean_quantity"),
    )
    return out.where(F.col("lost_rows") > 0)


def weekly_stock_cover_by_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point of sale and category, the stock that covers a week's demand in 19 of 20 cases.

    The cases are all periods of seven consecutive days within the point of sale's history that end
    in its last year. Each day's quantity is added to the periods it belongs to; periods without
    sales count as 0. A point of sale with less than a week of history has no row.
    """
    clean = rules.quarantine(current_lines(spark, tables_dir)).where(F.col(REASON).isNull())
    daily = store_once(clean.groupBy("pos_id", "codigo_atc", "fecha").agg(F.sum(QTY).alias("quantity")), "daily_quantities")
    span = daily.groupBy("pos_id").agg(F.min("fecha").alias("first"), F.max("fecha").alias("last"))
    span = span.select(
        "pos_id", "last", F.greatest(F.date_add("first", WEEK - 1), F.date_sub("last", COVER_YEAR)).alias("first_end")
    ).where(F.col("first_end") <= F.col("last"))
    begin, end = F.greatest("fecha", "first_end"), F.least(F.date_add("fecha", WEEK - 1), F.col("last"))
    counted = F.when(begin <= end, F.sequence(begin, end))
    # Days of no counted period keep one row without a period, so that their category isn't lost.
    weeks = (
        daily.join(span, "pos_id")
        .withColumn("window_count", F.datediff("last", "first_end") + 1)
        .select("pos_id", "codigo_atc", "window_count", "quantity", F.explode_outer(counted).alias("week_end"))
        .groupBy("pos_id", "codigo_atc", "window_count", "week_end")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))
    )
    # At most one value for each day of a year.
    sold = weeks.groupBy("pos_id", "codigo_atc", "window_count").agg(
        F.array_sort(F.collect_list(F.when(F.col("week_end").isNotNull(), F.col("quantity")))).alias("sold")
    )
    # The periods without sales come first in order of size.
    rank = F.ceil(F.col("window_count") * 19 / 20).cast("int") - (F.col("window_count") - F.size("sold"))
    return sold.select(
        "pos_id", "codigo_atc", "window_count",
        F.when(rank > 0, F.get("sold", rank - 1)).otherwise(0.0).alias("cover_quantity"),
        F.coalesce(F.array_max("sold"), F.lit(0.0)).alias("max_quantity"),
    )
