"""Operational reports: file and point-of-sale checks, rejection breakdowns and rule follow-up.

Sales lines are aggregated to the grain of the dimension (upload, point of sale, month) before
they are joined to uploads or points of sale, so joins carry partial counts, not lines. Joins
to dimensions carry no broadcast hint: the dimensions grow with the network, and adaptive
execution broadcasts them only after measuring them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgate.constants import APPROVED_CODES, RULE_REASONS, WIDE_IDENTIFIERS
from salesgate.functions.numeric import round2
from salesgate.functions.parsing import strip_padding
from salesgate.functions.text import comparable_label, region_label
from salesgate.operators import reports, rules
from salesgate.operators.duplicates import duplicate_summary_by_pos
from salesgate.operators.reshape import measure_columns, quote, with_sales_date
from salesgate.plans.quality import tagged_rows
from salesgate.sources.tables import atc_catalog, points_of_sale, rejection_reviews, uploads, wide_sales

REASON = "rejection_reason"


def _checks(named_counts: list[tuple[str, Column]], count_name: str) -> list[Column]:
    """Array of (check_name, count) structs, exploded into one row per check."""
    return [
        F.struct(F.lit(name).alias("check_name"), c.cast("long").alias(count_name))
        for name, c in named_counts
    ]


def range_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose supplied year, month or hour is missing or out of range (nothing is rejected)."""
    wide = wide_sales(spark, tables_dir)
    agg = wide.agg(
        F.count_if(F.col("sale_year").isNull()).alias("year_null"),
        F.count_if(F.col("sale_month").isNull()).alias("month_null"),
        F.count_if(~F.col("sale_month").between(1, 12)).alias("month_out_of_range"),
        F.count_if(F.col("sale_hour").isNull()).alias("hour_null"),
        F.count_if(~F.col("sale_hour").between(0, 23)).alias("hour_out_of_range"),
    )
    names = ["year_null", "month_null", "month_out_of_range", "hour_null", "hour_out_of_range"]
    return agg.select(
        F.explode(F.array(*_checks([(n, F.col(n)) for n in names], "failing_lines"))).alias("c")
    ).select("c.check_name", "c.failing_lines")


def _lines_per_upload_and_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_sales(spark, tables_dir).groupBy("upload_id", "pos_id").agg(F.count(F.lit(1)).alias("n"))


def referential_integrity_report(
    lines: DataFrame, upload_list: DataFrame, pos_list: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Counts of lines, files and reviews that do not refer to each other consistently.

    ``lines`` holds line counts per (upload_id, pos_id); every check works on that pre-aggregate.
    """
    up = upload_list.select("upload_id", F.col("pos_id").alias("upload_pos_id"))
    known = lines.join(up, "upload_id", "left")
    pos_ids = pos_list.select("pos_id").distinct().withColumn("pos_known", F.lit(True))
    with_pos = known.join(pos_ids, "pos_id", "left")
    line_counts = with_pos.agg(
        F.coalesce(F.sum(F.when(F.col("upload_pos_id").isNull(), F.col("n"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("pos_known").isNull(), F.col("n"))), F.lit(0)).alias("b"),
        F.coalesce(
            F.sum(
                F.when(
                    F.col("upload_pos_id").isNotNull() & ~F.col("pos_id").eqNullSafe(F.col("upload_pos_id")),
                    F.col("n"),
                )
            ),
            F.lit(0),
        ).alias("c"),
    )
    line_uploads = lines.select("upload_id").distinct()
    empty_uploads = upload_list.join(line_uploads, "upload_id", "left_anti")
    orphan_reviews = reviews.join(upload_list.select("upload_id"), "upload_id", "left_anti")

    def check(name: str, frame: DataFrame, value: Column) -> DataFrame:
        return frame.select(F.lit(name).alias("check_name"), value.cast("long").alias("failing_rows"))

    return (
        check("line_unknown_upload", line_counts, F.col("a"))
        .unionByName(check("line_unknown_pos", line_counts, F.col("b")))
        .unionByName(check("line_pos_differs_from_upload", line_counts, F.col("c")))
        .unionByName(check("upload_without_lines", empty_uploads.agg(F.count(F.lit(1)).alias("d")), F.col("d")))
        .unionByName(check("review_unknown_upload", orphan_reviews.agg(F.count(F.lit(1)).alias("e")), F.col("e")))
    )


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, files, points of sale and reviews that refer to something missing or inconsistent."""
    return referential_integrity_report(
        _lines_per_upload_and_pos(spark, tables_dir),
        uploads(spark, tables_dir),
        points_of_sale(spark, tables_dir),
        rejection_reviews(spark, tables_dir),
    )


def upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's declared line count against the lines actually received."""
    received = wide_sales(spark, tables_dir).groupBy("upload_id").agg(F.count(F.lit(1)).alias("received_lines"))
    joined = uploads(spark, tables_dir).join(received, "upload_id", "left")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(got == F.col("declared_rows"), "match")
        .when(got < F.col("declared_rows"), "short")
        .otherwise("excess")
    )
    return joined.select("upload_id", "pos_id", "declared_rows", got.alias("received_lines"), status.alias("status"))


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files received more than three days after the latest sales date they contain."""
    dated = with_sales_date(wide_sales(spark, tables_dir))
    # max() skips unparsed dates; uploads with none are dropped after the aggregation.
    latest = dated.groupBy("upload_id").agg(F.max("fecha").alias("last_sales_date")).where(
        F.col("last_sales_date").isNotNull()
    )
    joined = uploads(spark, tables_dir).join(latest, "upload_id", "inner")
    lateness = F.datediff(F.to_date("received_at"), F.col("last_sales_date")).cast("int")
    return joined.select(
        "upload_id", "pos_id", "received_at", "last_sales_date", lateness.alias("lateness_days"), "is_resend"
    ).where(F.col("lateness_days") > 3)


def lines_after_pos_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated after their point of sale closed or before it opened."""
    dated = with_sales_date(wide_sales(spark, tables_dir))
    # Lines without a parsed date fail both period conditions below, so they need no filter.
    per_day = dated.groupBy("pos_id", "fecha").agg(F.count(F.lit(1)).alias("n"))
    pos = points_of_sale(spark, tables_dir).select("pos_id", "opened_on", "closed_on")
    joined = per_day.join(pos, "pos_id", "inner")
    after = F.col("closed_on").isNotNull() & (F.col("fecha") > F.col("closed_on"))
    before = F.col("fecha") < F.col("opened_on")
    out = joined.groupBy("pos_id").agg(
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("lines_after_close"),
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("long").alias("lines_before_open"),
        F.max(F.when(after, F.col("fecha"))).alias("last_fecha_after_close"),
    )
    return out.where((F.col("lines_after_close") > 0) | (F.col("lines_before_open") > 0))


def pos_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point of sale: last delivery, latest sales date and its lag behind the network's latest."""
    dated = with_sales_date(wide_sales(spark, tables_dir))
    per_pos = dated.groupBy("pos_id").agg(
        F.max("received_at").alias("last_received_at"), F.max("fecha").alias("last_sales_date")
    )
    network_latest = dated.agg(F.max("fecha")).scalar()
    pos = points_of_sale(spark, tables_dir).select("pos_id")
    joined = pos.join(per_pos, "pos_id", "left")
    return joined.select(
        "pos_id",
        "last_received_at",
        "last_sales_date",
        F.datediff(network_latest, F.col("last_sales_date")).cast("int").alias("days_since_last_sale"),
    )


def rejection_rate_by_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point of sale: long rows, rejections by rule and the rejection rate."""
    per_pos = tagged_rows(spark, tables_dir).groupBy("pos_id").agg(
        F.count(F.lit(1)).alias("long_rows"), *reports.reason_counts(RULE_REASONS)
    )
    count_cols = [reports.REASON_COUNT_COLUMNS[r] for r in RULE_REASONS]
    rejected = sum((F.col(c) for c in count_cols[1:]), F.col(count_cols[0]))
    return per_pos.select(
        "pos_id",
        "long_rows",
        *count_cols,
        rejected.cast("long").alias("rejected_rows"),
        round2(F.try_divide(rejected * F.lit(100.0), F.col("long_rows").cast("double"))).alias(
            "rejection_rate_percentage"
        ),
    )


def rejections_by_received_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per month of receipt, by rule."""
    month = F.trunc(F.col("received_at").cast("date"), "month").cast("date")
    out = tagged_rows(spark, tables_dir).groupBy(month.alias("received_month")).agg(
        F.count(F.lit(1)).alias("long_rows"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected_rows"),
        *reports.reason_counts(RULE_REASONS),
    )
    return out


def rejections_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per comparable region name and reason."""
    rejected = tagged_rows(spark, tables_dir).where(F.col(REASON).isNotNull())
    per_pos = rejected.groupBy("pos_id", REASON).agg(F.count(F.lit(1)).alias("n"))
    pos = points_of_sale(spark, tables_dir).select("pos_id", region_label(F.col("region")).alias("region"))
    joined = per_pos.join(pos, "pos_id", "left").withColumn(
        "region", F.coalesce(F.col("region"), F.lit("unknown"))
    )
    return joined.groupBy("region", REASON).agg(F.sum("n").cast("long").alias("rejected_rows"))


def rejections_by_software(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection rate per point-of-sale software version (names made comparable)."""
    per_upload = tagged_rows(spark, tables_dir).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(REASON).isNotNull()).alias("r")
    )
    up = uploads(spark, tables_dir).select("upload_id", comparable_label(F.col("sender_software")).alias("software"))
    joined = per_upload.join(up, "upload_id", "left").withColumn(
        "software", F.coalesce(F.col("software"), F.lit("unknown"))
    )
    out = joined.groupBy("software").agg(
        F.sum("n").cast("long").alias("long_rows"), F.sum("r").cast("long").alias("rejected_rows")
    )
    return out.withColumn(
        "rejection_rate_percentage",
        round2(F.try_divide(F.col("rejected_rows") * F.lit(100.0), F.col("long_rows").cast("double"))),
    )


def catalog_compliance_by_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales recorded by each point of sale in categories outside the approved catalog."""
    long = rules.long_rows(wide_sales(spark, tables_dir))
    off = long.where(rules.catalog_failure(F.col("codigo_atc"), APPROVED_CODES)).where(
        F.col("cantidad_vendida") > 0
    )
    return off.groupBy("pos_id", "codigo_atc").agg(
        F.count(F.lit(1)).alias("sold_cells"),
        F.sum("cantidad_vendida").alias("total_quantity"),
        F.min("fecha_raw").alias("first_fecha_raw"),
    )


def rule_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point of sale: groups of identical lines, repeated lines and those from another file."""
    return duplicate_summary_by_pos(wide_sales(spark, tables_dir))


def resend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that changed between a point of sale's first and latest file for the same day and hour.

    Only keys (pos_id, trimmed datum, sale_hour) present in two or more files, each holding one
    distinct line for the key, qualify. The lines of a key are brought together once, each as a single copy;
    the first and last ones are then picked with ``min_by`` and ``max_by``, without a window or a self-join.
    """
    wide = wide_sales(spark, tables_dir)
    measures = measure_columns(wide, WIDE_IDENTIFIERS)
    keyed = wide.withColumn("_datum", strip_padding(F.col("datum"))).repartition("pos_id", "_datum", "sale_hour")
    cells = F.struct(*[F.col(quote(m)).alias(f"c{i}") for i, m in enumerate(measures)])
    # A file holds one distinct line for a key when its smallest and largest lines are equal.
    line = F.struct(*[F.col(quote(c)) for c in wide.columns])
    per_upload = keyed.groupBy("pos_id", "_datum", "sale_hour", "upload_id").agg(
        (F.min(line) == F.max(line)).alias("one_line"),
        F.min("received_at").alias("received_at"),
        F.min(cells).alias("cells"),
    )
    order = F.struct("received_at", "upload_id")
    per_key = per_upload.groupBy("pos_id", "_datum", "sale_hour").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.min("one_line").alias("one_line"),
        F.min_by(F.struct("upload_id", "cells"), order).alias("first"),
        F.max_by(F.struct("upload_id", "cells"), order).alias("last"),
    )
    qualifying = per_key.where((F.col("n_uploads") >= 2) & F.col("one_line"))
    pairs = F.array(
        *[
            F.struct(
                F.lit(m.upper()).alias("codigo_atc"),
                F.col(f"first.cells.c{i}").alias("first_value"),
                F.col(f"last.cells.c{i}").alias("last_value"),
            )
            for i, m in enumerate(measures)
        ]
    )
    exploded = qualifying.select(
        "pos_id",
        F.col("_datum").alias("datum"),
        F.col("sale_hour").alias("hour"),
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("last.upload_id").alias("last_upload_id"),
        F.explode(pairs).alias("p"),
    )
    changed = ~strip_padding(F.col("p.first_value")).eqNullSafe(strip_padding(F.col("p.last_value")))
    return exploded.where(changed).select(
        "pos_id", "datum", "hour", "p.codigo_atc", "first_upload_id", "last_upload_id",
        "p.first_value", "p.last_value",
    )


def review_outcomes_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigators' verdicts against the rule that tagged each reviewed value.

    All lines count for the outlier statistics, but only those of reviewed uploads are tagged. Their
    rows are reduced to distinct (cell identity, outcome) pairs first, so a hot cell crosses the
    shuffle once per map task.
    """
    wide = wide_sales(spark, tables_dir)
    reviewed = wide.join(rejection_reviews(spark, tables_dir).select("upload_id"), "upload_id", "left_semi")
    keys = ["upload_id", "pos_id", "fecha_raw", "codigo_atc", "cantidad_raw"]
    outcomes = (
        rules.quarantine(reviewed, stats=rules.code_statistics(wide))
        .select(*keys, F.coalesce(F.col(REASON), F.lit("clean")).alias("outcome"))
        .distinct()
    )
    rev = rejection_reviews(spark, tables_dir).select(
        "review_id", "verdict", "upload_id", "pos_id",
        F.col("datum").alias("r_fecha_raw"), F.col("atc_code").alias("r_codigo_atc"),
        F.col("reported_value").alias("r_cantidad_raw"),
    ).withColumnRenamed("upload_id", "r_upload_id").withColumnRenamed("pos_id", "r_pos_id")
    cond = [F.col(f"r_{k}").eqNullSafe(F.col(k)) for k in keys]
    matched = rev.join(outcomes, cond, "left")
    per_review = matched.select(
        "review_id", "verdict", F.coalesce(F.col("outcome"), F.lit("unmatched")).alias("outcome")
    ).distinct()
    return per_review.groupBy("outcome", "verdict").agg(F.count(F.lit(1)).alias("reviews"))


def approx_top_rejecting_pos(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k points of sale with the most rejected rows (ties by smaller pos_id).

    Counts are exact: the aggregation is combined map-side, so the shuffle carries at most one
    partial count per point of sale and task, and the top-k is taken per partition before the
    final merge.
    """
    rejected = tagged_rows(spark, tables_dir).where(F.col(REASON).isNotNull())
    counts = rejected.groupBy("pos_id").agg(F.count(F.lit(1)).alias("estimated_rejections"))
    return counts.orderBy(F.desc("estimated_rejections"), F.asc("pos_id")).limit(k)


def rejection_review_sample(
    spark: SparkSession, tables_dir: str, per_reason: int = 200, seed: int = 20240101
) -> DataFrame:
    """A uniform random sample of min(per_reason, n) rejected rows per reason, without replacement.

    Every row occurrence draws a seeded random key; the smallest keys of each reason win. The
    row-number limit is applied per task before the shuffle as well as after it, so a reason
    holding most rejected rows still moves only per_reason rows per task.
    """
    tagged = rules.quarantine(wide_sales(spark, tables_dir, line_ids=True), keep=["line_id"])
    rows = reports.rejection_extract(tagged.withColumn("_draw", _occurrence_draw(seed)))
    w = Window.partitionBy(REASON).orderBy("_draw", "line_id", "codigo_atc")
    picked = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_reason)
    return picked.select("pos_id", "upload_id", "fecha_raw", "codigo_atc", "cantidad_raw", REASON)


def _occurrence_draw(seed: int) -> Column:
    """A seeded pseudo-random key per long-row occurrence (line id and measure), stable across runs."""
    return F.xxhash64(F.lit(seed), F.col("line_id"), F.col("codigo_atc"))


def listing_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales recorded for catalog codes on days outside their listing window, a compliance risk.

    Long rows with a parsed date and a quantity above zero are matched to the master catalog on
    the code; a row violates when its date is before ``listed_on`` or after ``delisted_on``.
    The rows are first summed per (code, sales date), so the catalog join sees one row per code
    and day. One row per code with a violation: lines, total quantity and the first and last
    violating days.
    """
    long = rules.long_rows(wide_sales(spark, tables_dir))
    # Rows without a parsed date fail both window comparisons below, so they need no filter here.
    sold = long.where(F.col("cantidad_vendida") > 0)
    per_day = sold.groupBy("codigo_atc", "fecha").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cantidad_vendida").alias("q")
    )
    catalog = atc_catalog(spark, tables_dir).select(
        F.col("atc_code").alias("codigo_atc"), "drug_group", "approved", "listed_on", "delisted_on"
    )
    joined = per_day.join(catalog, "codigo_atc", "inner")
    outside = (F.col("fecha") < F.col("listed_on")) | (
        F.col("delisted_on").isNotNull() & (F.col("fecha") > F.col("delisted_on"))
    )
    return (
        joined.where(outside)
        .groupBy("codigo_atc", "drug_group", "approved")
        .agg(
            F.sum("n").cast("long").alias("lines"),
            F.sum("q").alias("total_quantity"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )
