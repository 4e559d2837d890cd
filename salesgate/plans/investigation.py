"""Follow-up of data-quality problems: open cases, silent regions and the choice of outlier limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgate.constants import APPROVED_CODES, AUDIT_ENDINGS, REASON_CATALOG
from salesgate.functions.parsing import strip_padding
from salesgate.functions.text import region_label
from salesgate.operators import rules
from salesgate.plans.quality import clean_rows, tagged_rows
from salesgate.sources.tables import points_of_sale, rejection_reviews, wide_sales
from salesgate.sources.workspace import store_once

REASON = "rejection_reason"

THRESHOLDS = (2, 3, 4, 5, 6, 8, 10)


def rejection_cases(tagged: DataFrame, codes: Sequence[str] = APPROVED_CODES) -> DataFrame:
    """One case per point of sale, day, hour and category that ever had a rejected value, and its outcome.

    Files are versions of such a value. A case is corrected when the file after the last one with a
    rejected value has none. The rows of all ``codes`` are first reduced to one per file, day and hour, and
    only days and hours with a rejected value go on, so little is moved between tasks.
    """
    key = ["pos_id", "datum", "hora"]
    reasons = F.array(*map(F.lit, AUDIT_ENDINGS))
    clean = len(AUDIT_ENDINGS) + 1
    # The place of the row's reason in rule order, behind all of them for clean rows.
    rank = F.coalesce(F.array_position(reasons, F.col(REASON)).cast("int"), F.lit(clean))
    files = tagged.withColumns({"datum": strip_padding("fecha_raw"), "rank": rank}).groupBy(*key, "received_at", "upload_id").agg(
        *[F.min(F.when(F.col("codigo_atc") == code, F.col("rank"))).alias(f"rank_{i}") for i, code in enumerate(codes)]
    )
    first = F.array_min(F.array(*[F.col(f"rank_{i}") for i in range(len(codes))]))
    suspect = files.withColumn("first", F.min(first).over(Window.partitionBy(*key))).where(F.col("first") < clean)
    value = F.explode(F.array(*[F.struct(F.lit(code).alias("codigo_atc"), F.col(f"rank_{i}").alias("rank")) for i, code in enumerate(codes)]))
    versions = suspect.select(*key, "received_at", "upload_id", value.alias("value")).select("*", "value.*").where(F.col("rank").isNotNull())
    key = [*key, "codigo_atc"]
    following = F.lead("received_at").over(Window.partitionBy(*key).orderBy("received_at", "upload_id"))
    rejected = versions.withColumn("next_at", following).where(F.col("rank") < clean)
    cases = rejected.groupBy(*key).agg(
        F.max(F.struct("received_at", "upload_id", "rank", "next_at")).alias("last"),
        F.count(F.lit(1)).alias("rejected_versions"),
        F.min("received_at").alias("first_rejected_at"),
    )
    corrected = F.col("last.next_at")
    return cases.select(
        *key,
        F.when(corrected.isNull(), "open").otherwise("corrected").alias("status"),
        F.get(reasons, F.col("last.rank") - 1).alias("last_reason"),
        "rejected_versions",
        "first_rejected_at",
        corrected.alias("corrected_at"),
        F.datediff(corrected, "first_rejected_at").alias("days_to_correction"),
    )


def rejection_case_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected value of a catalog category, until a later file corrects it."""
    tagged = tagged_rows(spark, tables_dir)
    return rejection_cases(tagged.where(F.col(REASON).isNull() | (F.col(REASON) != REASON_CATALOG)))


def silent_days(clean: DataFrame, points: DataFrame) -> DataFrame:
    """Per region and day, the points of sale that operate and those of them without clean rows.

    A point of sale operates from its first to its last day with clean rows. The number operating on a day
    is the running sum of first days less last ones, so no row per point of sale and missing day is made.
    """
    named = points.groupBy("pos_id").agg(F.min(region_label(F.col("region"))).alias("region"))
    # Read twice below; finding the clean rows again would take as long as everything else together.
    days = store_once(clean.where(F.col("fecha").isNotNull()).select("pos_id", "fecha").distinct(), "reporting_days")
    days = days.join(named, "pos_id", "left").withColumn("region", F.coalesce("region", F.lit("unknown")))
    spans = days.groupBy("region", "pos_id").agg(F.min("fecha").alias("first"), F.max("fecha").alias("last"))
    change = F.explode(F.array(F.struct(F.col("first").alias("fecha"), F.lit(1).alias("n")), F.struct(F.date_add("last", 1).alias("fecha"), F.lit(-1).alias("n"))))
    changes = spans.select("region", change.alias("c")).groupBy("region", "c.fecha").agg(F.sum("c.n").alias("change"))
    calendar = spans.groupBy("region").agg(F.explode(F.sequence(F.min("first"), F.max("last"))).alias("fecha"))
    reporting = days.groupBy("region", "fecha").agg(F.count(F.lit(1)).alias("reporting"))
    by_day = Window.partitionBy("region").orderBy("fecha")
    counted = (
        calendar.join(changes, ["region", "fecha"], "left")
        .join(reporting, ["region", "fecha"], "left")
        .withColumn("expected_pos", F.sum(F.coalesce("change", F.lit(0))).over(by_day))
        .withColumn("silent_pos", F.col("expected_pos") - F.coalesce("reporting", F.lit(0)))
    )
    return counted.where("silent_pos > 0").select(
        "region", "fecha", "expected_pos", "silent_pos", (F.col("silent_pos") * 100.0 / F.col("expected_pos")).cast("double").alias("silent_percentage")
    )


def regional_outage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and day, how many of the operating points of sale have no clean sales."""
    return silent_days(clean_rows(spark, tables_dir), points_of_sale(spark, tables_dir))


def threshold_outcomes(
    scored: DataFrame, reviews: DataFrame, thresholds: Sequence[int] = THRESHOLDS, reviewed: DataFrame | None = None
) -> DataFrame:
    """Per category and threshold, the rows it would reject, and how many reviewed errors and real orders.

    ``scored`` has rows with their z_score. One pass counts all thresholds. A review counts once, however
    many rows hold its value; those that fit no scored row are left out. ``reviewed`` are the scored rows of
    the reviewed uploads, for callers that can get them without scoring all rows again.
    """
    above = lambda t: F.abs("z_score") > t
    rows = scored.groupBy("codigo_atc").agg(*[F.count_if(above(t)).alias(f"rows_{t}") for t in thresholds])
    cell = {"upload_id": "upload_id", "pos_id": "pos_id", "fecha_raw": "datum", "codigo_atc": "atc_code", "cantidad_raw": "reported_value"}
    judged = reviews.where(F.col("verdict").isin("keying_error", "genuine_demand")).select("review_id", "verdict", *cell.values()).distinct()
    cells = (scored if reviewed is None else reviewed).where(F.col("z_score").isNotNull()).join(judged.select("upload_id"), "upload_id", "left_semi")
    cells = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in cell]).agg(F.first("z_score").alias("z_score"))
    fits = [F.col(f"_{c}").eqNullSafe(F.col(r)) for c, r in cell.items()]
    error = F.col("verdict") == "keying_error"
    counts = judged.join(cells, fits).groupBy(F.col("atc_code").alias("codigo_atc")).agg(
        F.count_if(error).alias("errors"), F.count_if(~error).alias("genuine"),
        *[F.count_if(error & above(t)).alias(f"errors_{t}") for t in thresholds],
        *[F.count_if(~error & above(t)).alias(f"genuine_{t}") for t in thresholds],
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    outcomes = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"rows_{t}").alias("rejected_rows"),
            number(f"errors_{t}").alias("errors_caught"),
            (number("errors") - number(f"errors_{t}")).alias("errors_missed"),
            number(f"genuine_{t}").alias("genuine_rejected"),
            (number("genuine") - number(f"genuine_{t}")).alias("genuine_kept"),
        )
        for t in thresholds
    ]
    return rows.join(counts, "codigo_atc", "left").select("codigo_atc", F.explode(F.array(*outcomes)).alias("o")).select("codigo_atc", "o.*")


def outlier_threshold_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each outlier threshold would catch and wrongly reject, by investigators' verdicts."""
    wide, reviews = wide_sales(spark, tables_dir), rejection_reviews(spark, tables_dir)
    stats = store_once(rules.code_statistics(wide), "code_statistics")

    def scored(lines: DataFrame) -> DataFrame:
        return rules.with_group_zscore(rules.survivors_of_row_rules(lines), F.lit(True), stats=stats)

    reviewed = wide.join(reviews.select("upload_id"), "upload_id", "left_semi")
    return threshold_outcomes(scored(wide), reviews, reviewed=scored(reviewed))
