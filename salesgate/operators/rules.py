"""The ordered quality rules and the tagged frame they produce.

Every long row gets the label of the first rule it fails, or null when it is clean, so each row
lands in exactly one of the clean table and the rejection report. The four row rules (catalog,
invalid quantity, negative, invalid date) are one projection. The outlier rule aggregates the rows
that passed them per category, joins the statistics back and tags what is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgate.constants import (
    APPROVED_CODES,
    REASON_CATALOG,
    REASON_DATE,
    REASON_DUPLICATE,
    REASON_NEGATIVE,
    REASON_OUTLIER,
    REASON_QUANTITY,
    TAGGED_COLUMNS,
    WIDE_IDENTIFIERS,
    ZSCORE_THRESHOLD,
)
from salesgate.functions.numeric import zscore
from salesgate.functions.parsing import (
    QUANTITY_INVALID,
    quantity_status,
    quantity_value,
)
from salesgate.operators.reshape import measure_columns, quote, unpivot_wide_to_long, with_sales_date

QTY = "cantidad_vendida"


def long_rows(wide: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Long rows with the parsed date (``fecha``) and quantity (``cantidad_vendida``, ``quantity_status``).

    The date is parsed once per wide line, before the unpivot multiplies the rows.
    """
    dated = with_sales_date(wide)
    long = unpivot_wide_to_long(dated, WIDE_IDENTIFIERS, carry=["fecha", *carry])
    return long.withColumn(QTY, quantity_value("cantidad_raw")).withColumn("quantity_status", quantity_status("cantidad_raw", QTY))


def catalog_failure(code: Column, catalog: Sequence[str] = APPROVED_CODES) -> Column:
    """True when the code is not exactly one of the catalog codes; a null code fails."""
    return ~F.coalesce(code.isin(*catalog), F.lit(False))


def row_rule_reason(catalog: Sequence[str] = APPROVED_CODES) -> Column:
    """Label of the first failing row rule, or null: catalog, invalid quantity, negative, date."""
    return (
        F.when(catalog_failure(F.col("codigo_atc"), catalog), F.lit(REASON_CATALOG))
        .when(F.col("quantity_status") == QUANTITY_INVALID, F.lit(REASON_QUANTITY))
        .when(F.col(QTY) < 0, F.lit(REASON_NEGATIVE))
        .when(F.col("fecha").isNull(), F.lit(REASON_DATE))
    )


def tag_row_rules(
    long: DataFrame,
    catalog: Sequence[str] = APPROVED_CODES,
    earlier: Column | None = None,
) -> DataFrame:
    """Add ``rejection_reason`` from the four row rules; ``earlier`` is an optional rule run before them."""
    reason = row_rule_reason(catalog)
    if earlier is not None:
        reason = F.coalesce(earlier, reason)
    return long.withColumn("rejection_reason", reason)


def group_statistics(rows: DataFrame, keys: Sequence[str], value: str | Column = QTY) -> DataFrame:
    """Per group: count of non-null values, their mean and sample standard deviation.

    Nulls are skipped; the mean is null with no value and the deviation null below two values.
    Partial aggregation runs map-side, so a hot group costs no more shuffle than a cold one.
    """
    return rows.groupBy(*keys).agg(
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean_quantity"),
        F.stddev_samp(value).alias("stddev_quantity"),
    )


def code_statistics(wide: DataFrame, catalog: Sequence[str] = APPROVED_CODES, counted: Column | None = None) -> DataFrame:
    """``group_statistics`` per catalog code of the lines' long rows that pass the row rules.

    Only the catalog's cells are parsed, and no column but the date goes along. ``counted`` leaves out the
    lines for which it isn't true.
    """
    day = F.col("fecha") if counted is None else F.when(counted, F.col("fecha"))
    cells = [F.col(quote(m)) for m in measure_columns(wide) if m.upper() in catalog]
    dated = with_sales_date(wide).select(day.alias("fecha"), *cells)
    sold = unpivot_wide_to_long(dated, ["fecha"]).withColumn(QTY, quantity_value("cantidad_raw"))
    # A filter would parse dates and cells again to decide.
    return group_statistics(sold, ["codigo_atc"], F.when(F.col("fecha").isNotNull() & (F.col(QTY) >= 0), F.col(QTY)))


def with_group_zscore(
    rows: DataFrame,
    eligible: Column,
    keys: Sequence[str] = ("codigo_atc",),
    bounded_groups: bool = True,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Attach ``z_score`` against the statistics of the eligible rows of each group.

    The statistics are aggregated and joined back instead of computed with a window: a window
    partitioned by a handful of codes would put all rows into a handful of tasks. When the number
    of groups is bounded by the catalog (``bounded_groups``) the statistics are broadcast; otherwise
    the join is left to adaptive execution, which broadcasts only after measuring the real size and
    splits skewed partitions otherwise. Rows that are not eligible get a null z-score.
    """
    keys = list(keys)
    if stats is None:
        # A filter would parse every cell again to decide, and once more for its value.
        stats = group_statistics(rows, keys, F.when(eligible, F.col(QTY)))
    stats = stats.select(*keys, "mean_quantity", "stddev_quantity")
    side = F.broadcast(stats) if bounded_groups else stats
    joined = rows.join(side, keys, "left")
    z = F.when(eligible, zscore(F.col(QTY), F.col("mean_quantity"), F.col("stddev_quantity")))
    return joined.withColumn("z_score", z).drop("mean_quantity", "stddev_quantity")


def outlier_flag(z: Column, threshold: float = ZSCORE_THRESHOLD) -> Column:
    """|z| strictly above the threshold; a null z is never an outlier."""
    return F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False))


def tag_outliers(
    tagged: DataFrame,
    threshold: float = ZSCORE_THRESHOLD,
    keep_zscore: bool = False,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Apply the single-pass z-score rule to the rows that no earlier rule tagged.

    ``stats`` are the statistics of these rows per code, where they are known already.
    """
    untagged = F.col("rejection_reason").isNull()
    scored = with_group_zscore(tagged, untagged, ("codigo_atc",), bounded_groups=True, stats=stats)
    reason = F.coalesce(
        F.col("rejection_reason"),
        F.when(outlier_flag(F.col("z_score"), threshold), F.lit(REASON_OUTLIER)),
    )
    out = scored.withColumn("rejection_reason", reason)
    return out if keep_zscore else out.drop("z_score")


def survivors_of_row_rules(wide: DataFrame, catalog: Sequence[str] = APPROVED_CODES) -> DataFrame:
    """Long rows that pass the four row rules (the population of the outlier statistics)."""
    off_catalog = [quote(m) for m in measure_columns(wide) if m.upper() not in catalog]
    return tag_row_rules(long_rows(wide.select([c for c in map(quote, wide.columns) if c not in off_catalog])), catalog).where(
        F.col("rejection_reason").isNull()
    )


def quarantine(
    wide: DataFrame,
    catalog: Sequence[str] = APPROVED_CODES,
    threshold: float = ZSCORE_THRESHOLD,
    duplicate_flag: str | None = None,
    keep: Sequence[str] = (),
    stats: DataFrame | None = None,
) -> DataFrame:
    """The tagged frame: every long row with the first rule it fails, or a null reason.

    With ``duplicate_flag`` naming a boolean column of ``wide``, lines flagged there are rejected as
    duplicates before any other rule sees them (so the outlier statistics leave them out).
    ``keep`` names further line columns (such as a line id) to carry to the output. ``stats`` are the
    ``code_statistics`` to judge by, if not those of ``wide``.
    """
    carry = ([duplicate_flag] if duplicate_flag else []) + list(keep)
    long = long_rows(wide, carry=carry)
    earlier = (
        F.when(F.col(duplicate_flag), F.lit(REASON_DUPLICATE)) if duplicate_flag else None
    )
    if stats is None:
        counted = ~F.coalesce(F.col(duplicate_flag), F.lit(False)) if duplicate_flag else None
        stats = code_statistics(wide.drop(*keep), catalog, counted)
    tagged = tag_outliers(tag_row_rules(long, catalog, earlier), threshold, stats=stats)
    return tagged.select(*TAGGED_COLUMNS, *keep)
