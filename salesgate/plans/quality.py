"""Quality-stage queries over a warehouse folder: reshape, parse, the five rules and their reports.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs from that folder and
returns a DataFrame. Reference SQL for the same results is in ``quality_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgate.constants import (
    CLEAN_COLUMNS,
    REASON_CATALOG,
    REASON_DATE,
    REASON_NEGATIVE,
    REASON_OUTLIER,
    REASON_QUANTITY,
    TAGGED_COLUMNS,
)
from salesgate.operators import reports, rules
from salesgate.operators import reshape as reshape_ops
from salesgate.operators.duplicates import flag_duplicate_lines
from salesgate.sources import files
from salesgate.sources.tables import wide_sales
from salesgate.sources.workspace import new_run_dir, store_once

REASON = "rejection_reason"


def tagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged frame of every long row of pos_sales_wide."""
    return rules.quarantine(wide_sales(spark, tables_dir))


def clean_rows_of(tagged: DataFrame) -> DataFrame:
    """Rows with a null reason, in the columns of the daily sales table."""
    return tagged.where(F.col(REASON).isNull()).select(*CLEAN_COLUMNS)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows that the load job stores (no side effects)."""
    return clean_rows_of(tagged_rows(spark, tables_dir))


def unpivot_wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One long row per extract line and measure column, nothing parsed or dropped."""
    return reshape_ops.unpivot_wide_to_long(wide_sales(spark, tables_dir))


def parse_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each long row's quantity as a number, a missing value or an invalid mark."""
    long = rules.long_rows(wide_sales(spark, tables_dir))
    return long.select(
        "upload_id", "pos_id", "fecha_raw", "codigo_atc", "cantidad_raw", "cantidad_vendida",
        "quantity_status",
    )


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extract line's sales date parsed into a date, or null."""
    wide = reshape_ops.with_sales_date(wide_sales(spark, tables_dir))
    return wide.select("upload_id", "pos_id", "datum", "fecha")


def _rule_rows(spark: SparkSession, tables_dir: str, reason: str) -> DataFrame:
    return tagged_rows(spark, tables_dir).where(F.col(REASON) == F.lit(reason))


def rule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows whose code is not in the master catalog (the first rule: it sees every row)."""
    tagged = rules.tag_row_rules(rules.long_rows(wide_sales(spark, tables_dir)))
    return tagged.where(F.col(REASON) == F.lit(REASON_CATALOG)).select(
        "upload_id", "pos_id", "received_at", "fecha_raw", "anio", "mes", "hora", "dia_semana",
        "codigo_atc", "cantidad_raw", REASON,
    )


def rule_invalid_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose quantity text is neither a number nor a missing-value token."""
    tagged = rules.tag_row_rules(rules.long_rows(wide_sales(spark, tables_dir)))
    return tagged.where(F.col(REASON) == F.lit(REASON_QUANTITY)).select(
        "upload_id", "pos_id", "fecha_raw", "codigo_atc", "cantidad_raw", REASON
    )


def rule_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with a valid but negative quantity."""
    tagged = rules.tag_row_rules(rules.long_rows(wide_sales(spark, tables_dir)))
    return tagged.where(F.col(REASON) == F.lit(REASON_NEGATIVE)).select(
        "upload_id", "pos_id", "fecha_raw", "codigo_atc", "cantidad_vendida", REASON
    )


def rule_invalid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing the earlier rules whose sales date cannot be parsed."""
    tagged = rules.tag_row_rules(rules.long_rows(wide_sales(spark, tables_dir)))
    return tagged.where(F.col(REASON) == F.lit(REASON_DATE)).select(
        "upload_id", "pos_id", "fecha_raw", "codigo_atc", "cantidad_vendida", REASON
    )


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of quantity per code over the rows surviving the row rules."""
    survivors = rules.survivors_of_row_rules(wide_sales(spark, tables_dir))
    return rules.group_statistics(survivors, ["codigo_atc"])


def group_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each surviving row with its z-score against its code's whole history."""
    survivors = rules.survivors_of_row_rules(wide_sales(spark, tables_dir))
    scored = rules.with_group_zscore(survivors, F.lit(True), ["codigo_atc"], bounded_groups=True)
    return scored.select("upload_id", "pos_id", "fecha", "codigo_atc", "cantidad_vendida", "z_score")


def rule_zscore_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving rows more than three standard deviations from their code's mean (one pass)."""
    return _rule_rows(spark, tables_dir, REASON_OUTLIER).select(
        "upload_id", "pos_id", "fecha", "codigo_atc", "cantidad_vendida", REASON
    )


def quarantine_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long row tagged with the first rule it fails, or a null reason."""
    return tagged_rows(spark, tables_dir)


def quarantine_with_duplicate_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule chain with the duplicate check first: repeated lines are rejected before anything else."""
    flagged = flag_duplicate_lines(wide_sales(spark, tables_dir, line_ids=True), "is_duplicate")
    # The outlier rule reads the lines twice (statistics, then tagging); storing the flagged lines
    # keeps the duplicate search (an aggregation and a join over every line) from
    # running twice.
    flagged = store_once(flagged.drop("line_id"), "flagged_lines")
    return rules.quarantine(flagged, duplicate_flag="is_duplicate").select(*TAGGED_COLUMNS)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary record, written as a JSON object and read back: rows in, kept, rejected, audit log."""
    path = f"{new_run_dir(spark, 'run_summary')}/summary"
    files.write_summary(reports.run_summary(tagged_rows(spark, tables_dir)), path)
    return files.read_summary(spark, path)


def audit_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's audit log, one row per sentence."""
    return reports.audit_log_entries(run_summary(spark, tables_dir))


def stored_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejection report and read it back, as those who work with it do."""
    path = f"{new_run_dir(spark, 'rejections')}/rejections"
    files.write_rejections(reports.rejection_extract(tagged_rows(spark, tables_dir)), path)
    return files.read_rejections(spark, path)


def rejection_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected long row with its reason and raw texts, from the written report."""
    return stored_rejections(spark, tables_dir)


def rejections_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored report per reason, most frequent first."""
    return reports.rejections_by_reason(stored_rejections(spark, tables_dir))


def rejections_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored report per category code, smallest first."""
    return reports.rejections_by_code(stored_rejections(spark, tables_dir))
