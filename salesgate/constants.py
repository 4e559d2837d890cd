"""Names, codes, labels and tokens shared by the whole library."""

from __future__ import annotations

# Identifier columns of a wide extract line; every other column is a measure (one per category code).
WIDE_IDENTIFIERS = [
    "upload_id",
    "pos_id",
    "received_at",
    "datum",
    "sale_year",
    "sale_month",
    "sale_hour",
    "weekday_name",
]

# Standard long names of the identifiers, applied by the unpivot.
LONG_NAMES = {
    "datum": "fecha_raw",
    "sale_year": "anio",
    "sale_month": "mes",
    "sale_hour": "hora",
    "weekday_name": "dia_semana",
}

# The master catalog: the eight approved category (ATC) codes, matched exactly and case-sensitively.
APPROVED_CODES = ["M01AB", "M01AE", "N02BA", "N02BE", "N05B", "N05C", "R03", "R06"]

# Rejection labels, in the order the rules run.
REASON_DUPLICATE = "Duplicate Record"
REASON_CATALOG = "Invalid ATC Code"
REASON_QUANTITY = "Invalid Quantity"
REASON_NEGATIVE = "Negative Sales"
REASON_DATE = "Invalid Date Format"
REASON_OUTLIER = "Statistical Outlier (Z-Score > 3)"
# Given to clean rows that an investigator found to be keying errors; no rule assigns it.
REASON_WITHDRAWN = "Withdrawn After Review"
RULE_REASONS = [REASON_CATALOG, REASON_QUANTITY, REASON_NEGATIVE, REASON_DATE, REASON_OUTLIER]

# Endings of the audit-log sentences "Removed <n> records ...", one per rule, in rule order.
AUDIT_ENDINGS = {
    REASON_DUPLICATE: "that repeat an earlier identical line.",
    REASON_CATALOG: "with invalid ATC codes.",
    REASON_QUANTITY: "with invalid quantity.",
    REASON_NEGATIVE: "with negative sales (possible system error).",
    REASON_DATE: "with invalid date format.",
    REASON_OUTLIER: "identified as statistical outliers.",
    REASON_WITHDRAWN: "withdrawn after review.",
}

# Quantity texts read as a missing value (the usual spreadsheet and dataframe missing-value tokens).
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan",
    "-NaN", "-nan", "None", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# Outlier threshold: a row is an outlier when |z| is strictly above it.
ZSCORE_THRESHOLD = 3.0

# Columns of the stored daily sales table (clean rows).
CLEAN_COLUMNS = [
    "pos_id", "upload_id", "fecha", "anio", "mes", "hora", "dia_semana", "codigo_atc",
    "cantidad_vendida",
]

# Columns of the tagged long rows.
TAGGED_COLUMNS = [
    "upload_id", "pos_id", "received_at", "fecha_raw", "fecha", "anio", "mes", "hora",
    "dia_semana", "codigo_atc", "cantidad_raw", "cantidad_vendida", "rejection_reason",
]

DEFAULT_TABLE = "daily_sales"
