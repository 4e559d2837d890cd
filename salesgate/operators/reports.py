"""Reports over the tagged frame: run summary, audit log, KPIs and rejection breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.constants import (
    AUDIT_ENDINGS,
    REASON_CATALOG,
    REASON_DATE,
    REASON_DUPLICATE,
    REASON_NEGATIVE,
    REASON_OUTLIER,
    REASON_QUANTITY,
    RULE_REASONS,
)
from salesgate.functions.numeric import round2
from salesgate.functions.text import shortest_decimal, thousands

REASON = "rejection_reason"

# Per-rule count columns of the breakdown reports, in rule order.
REASON_COUNT_COLUMNS = {
    REASON_CATALOG: "catalog_rejections",
    REASON_QUANTITY: "quantity_rejections",
    REASON_NEGATIVE: "negative_rejections",
    REASON_DATE: "date_rejections",
    REASON_OUTLIER: "outlier_rejections",
}


def reason_counts(reasons: Sequence[str] = RULE_REASONS) -> list:
    """One count_if aggregate per rule label, named after REASON_COUNT_COLUMNS."""
    return [
        F.count_if(F.col(REASON) == F.lit(r)).alias(REASON_COUNT_COLUMNS.get(r, r)) for r in reasons
    ]


def run_summary(tagged: DataFrame, reasons: Sequence[str] = RULE_REASONS) -> DataFrame:
    """Exactly one row: rows in, kept, rejected, retention % and the ordered audit log.

    One global aggregation; every task sends one partial row, so nothing grows with the data.
    """
    counts = [F.count_if(F.col(REASON) == F.lit(r)).alias(f"_n{i}") for i, r in enumerate(reasons)]
    agg = tagged.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col(REASON).isNull()).alias("final_rows"),
        *counts,
    )
    sentences = [
        F.when(
            F.col(f"_n{i}") > 0,
            F.concat(F.lit("Removed "), F.col(f"_n{i}").cast("string"), F.lit(" records " + AUDIT_ENDINGS[r])),
        )
        for i, r in enumerate(reasons)
    ]
    return agg.select(
        F.col("initial_rows").cast("long").alias("initial_rows"),
        F.col("final_rows").cast("long").alias("final_rows"),
        (F.col("initial_rows") - F.col("final_rows")).cast("long").alias("total_rejected"),
        F.coalesce(
            round2(F.try_divide(F.col("final_rows") * F.lit(100.0), F.col("initial_rows").cast("double"))),
            F.lit(0.0),
        ).alias("retention_percentage"),
        F.array_compact(F.array(*sentences)).alias("audit_log"),
    )


def audit_log_entries(summary: DataFrame) -> DataFrame:
    """One row per audit-log sentence with its 0-based position; an empty log gives no rows."""
    return summary.select(F.posexplode("audit_log").alias("position", "entry")).select(
        F.col("position").cast("int"), F.col("entry")
    )


def kpi_report(summary: DataFrame) -> DataFrame:
    """The four headline figures as display text, read from the summary as written."""
    return summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("Raw Records Received").alias("metric"), thousands(F.col("initial_rows")).alias("value")),
                F.struct(F.lit("Clean Records Accepted").alias("metric"), thousands(F.col("final_rows")).alias("value")),
                F.struct(F.lit("Records Rejected").alias("metric"), thousands(F.col("total_rejected")).alias("value")),
                F.struct(
                    F.lit("Retention Rate").alias("metric"),
                    F.concat(shortest_decimal(F.col("retention_percentage")), F.lit("%")).alias("value"),
                ),
            )
        ).alias("kpi")
    ).select("kpi.metric", "kpi.value")


def rejection_extract(tagged: DataFrame) -> DataFrame:
    """Every rejected row with its reason and the raw texts that caused it.

    ``fecha`` is text: the raw date for the standard rules that run before the date rule, null for the
    date rule itself and the parsed ISO date, where there is one, for all others.
    """
    fecha = (
        F.when(F.col(REASON) == F.lit(REASON_DATE), F.lit(None).cast("string"))
        .when(F.col(REASON).isin(REASON_DUPLICATE, REASON_CATALOG, REASON_QUANTITY, REASON_NEGATIVE), F.col("fecha_raw"))
        .otherwise(F.coalesce(F.date_format("fecha", "yyyy-MM-dd"), "fecha_raw"))
    )
    extra = [c for c in ("line_id", "_draw") if c in tagged.columns]
    return tagged.where(F.col(REASON).isNotNull()).select(
        fecha.alias("fecha"),
        "anio", "mes", "hora", "dia_semana", "codigo_atc", "cantidad_vendida", REASON,
        "fecha_raw", "cantidad_raw", "pos_id", "upload_id", *extra,
    )


def rejections_by_reason(rejections: DataFrame) -> DataFrame:
    """Rejected rows per reason, most frequent first."""
    return (
        rejections.groupBy(REASON)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(REASON))
    )


def rejections_by_code(rejections: DataFrame) -> DataFrame:
    """Rejected rows per category code (off-catalog codes included), smallest first."""
    return (
        rejections.groupBy("codigo_atc")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.asc("Count"), F.asc("codigo_atc"))
    )

