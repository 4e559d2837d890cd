"""Work with investigators: loads that follow their verdicts, and rejected rows sent to franchises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgate.constants import CLEAN_COLUMNS, REASON_OUTLIER, REASON_WITHDRAWN, TAGGED_COLUMNS
from salesgate.operators import rules
from salesgate.plans.jobs import QaJobConfig, load_tagged
from salesgate.plans.quality import stored_rejections
from salesgate.sources import files
from salesgate.sources.tables import points_of_sale, rejection_reviews, wide_sales
from salesgate.sources.workspace import new_run_dir, store_once

REASON = "rejection_reason"

#: What a review says about a long row, as (column of the row, column of the review).
REVIEWED_CELL = [
    ("upload_id", "upload_id"),
    ("pos_id", "pos_id"),
    ("fecha_raw", "datum"),
    ("codigo_atc", "atc_code"),
    ("cantidad_raw", "reported_value"),
]


def deciding_reviews(reviews: DataFrame) -> DataFrame:
    """One review per reviewed cell: the latest, then the one with the largest id, unclear ones aside."""
    cell = [F.col(theirs).alias(f"r_{ours}") for ours, theirs in REVIEWED_CELL]
    return reviews.where(F.col("verdict") != "unclear").groupBy(*cell).agg(
        F.max_by(F.struct("review_id", "verdict"), F.struct("reviewed_at", "review_id")).alias("decision")
    )


def _judged(rows: DataFrame) -> DataFrame:
    """Let the review in ``decision`` (null without one) change the outcome of its row."""
    verdict = F.col("decision.verdict")
    reinstated = (F.col(REASON) == REASON_OUTLIER) & (verdict == "genuine_demand")
    withdrawn = F.col(REASON).isNull() & (verdict == "keying_error")
    judged = rows.withColumn("review_id", F.when(reinstated, F.col("decision.review_id")))
    outcome = F.when(withdrawn, F.lit(REASON_WITHDRAWN)).when(F.col("review_id").isNull(), F.col(REASON))
    return judged.withColumn(REASON, outcome).select(*TAGGED_COLUMNS, "review_id")


def apply_reviews(tagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reinstate outliers judged genuine demand and withdraw clean rows judged keying errors.

    ``review_id`` names the review that reinstated a row. All other rows keep their outcome, and the
    outlier statistics stay as they were.
    """
    # Stored first, so that adaptive execution sees the real size and can split hot uploads.
    decisions = store_once(deciding_reviews(reviews), "decisions")
    same_cell = [F.col(ours).eqNullSafe(F.col(f"r_{ours}")) for ours, _ in REVIEWED_CELL]
    return _judged(tagged.join(decisions, same_cell, "left"))


def quarantine_reviewed(wide: DataFrame, reviews: DataFrame) -> DataFrame:
    """Tag extract lines and apply the reviews, as ``apply_reviews`` does to rows that are tagged already.

    The reviews of a line's cells are joined to the line before it becomes many rows.
    """
    line = REVIEWED_CELL[:3]
    per_line = deciding_reviews(reviews).groupBy(*[f"r_{ours}" for ours, _ in line]).agg(
        F.collect_list(F.struct("r_codigo_atc", "r_cantidad_raw", "decision")).alias("decisions")
    )
    # Stored first, so that adaptive execution sees the real size and can split hot uploads.
    per_line = store_once(per_line, "decisions")
    same_line = [F.col(theirs).eqNullSafe(F.col(f"r_{ours}")) for ours, theirs in line]
    lines = wide.join(per_line, same_line, "left").select(*wide.columns, "decisions")
    tagged = rules.quarantine(store_once(lines, "reviewed_lines"), keep=["decisions"])
    fits = F.filter(
        "decisions",
        lambda d: d["r_codigo_atc"].eqNullSafe(F.col("codigo_atc")) & d["r_cantidad_raw"].eqNullSafe(F.col("cantidad_raw")),
    )
    return _judged(tagged.withColumn("decision", F.when(F.col("decisions").isNotNull(), F.get(fits, F.lit(0))["decision"])))


def reviewed_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the daily sales table with the investigators' verdicts applied; return the stored rows."""
    run = new_run_dir(spark, "reviewed_load")
    config = QaJobConfig(input_path="", table_root=f"{run}/tables", reports_dir=f"{run}/reports")
    judged = quarantine_reviewed(wide_sales(spark, tables_dir), rejection_reviews(spark, tables_dir))
    outcome = load_tagged(spark, judged, config, extra=["review_id"])
    return spark.read.parquet(outcome.table.location).select(*CLEAN_COLUMNS, "review_id")


def write_franchise_packs(rejections: DataFrame, points: DataFrame, path: str) -> DataFrame:
    """Write one folder of rejected rows per franchise and return the index of the packs as written.

    Rows of unknown points of sale form a pack of their own. All packs of an earlier run are
    replaced, also those of franchises that have no rejected rows now.
    """
    owner = points.select("pos_id", F.concat(F.lit("of "), "franchise").alias("pack"))
    packed = rejections.join(owner, "pos_id", "left").withColumn("pack", F.coalesce("pack", F.lit("unknown")))
    # Few files per pack, and several for a pack that is large.
    files.write_packs(packed.hint("rebalance", "pack"), path, "pack")
    franchise = F.when(F.col("pack") != "unknown", F.substring("pack", 4, 1_000_000)).alias("franchise")
    return files.read_packs(rejections.sparkSession, path, "pack").groupBy(franchise).agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.countDistinct("pos_id").alias("pos_count"),
        F.countDistinct("upload_id").alias("upload_count"),
    )


def franchise_rejection_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the stored rejection report into one pack per franchise and list the packs."""
    report = stored_rejections(spark, tables_dir)
    return write_franchise_packs(report, points_of_sale(spark, tables_dir), f"{new_run_dir(spark, 'packs')}/packs")
