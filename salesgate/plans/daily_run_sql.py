"""Reference SQL (DuckDB dialect) for the log of the configured daily job."""

from __future__ import annotations

from salesgate.plans.analytics_sql import MISSING_DAY_AUDIT_SQL
from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

_REASONS = ("Invalid ATC Code", "Invalid Quantity", "Negative Sales", "Invalid Date Format", "Statistical Outlier (Z-Score > 3)")
_PASSED = ", ".join(
    f"count(*) FILTER (WHERE rejection_reason IS NULL OR rejection_reason NOT IN ({', '.join(repr(r) for r in _REASONS[: k + 1])})) AS p{k + 1}"
    for k in range(5)
)

CONFIGURED_DAILY_RUN_SQL = TAGGED_ROWS_CTES + f"""
, passed AS (SELECT (SELECT count(*) FROM pos_sales_wide) AS lines, count(*) AS p0, {_PASSED} FROM tagged)
, reports AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT anio, mes, codigo_atc FROM clean)) AS trends,
        (SELECT count(*) FROM ({MISSING_DAY_AUDIT_SQL})) AS gaps
)
, phases AS (
    SELECT unnest([
        {{'position': 1, 'phase': 'extract', 'rows_in': lines, 'rows_out': lines}},
        {{'position': 2, 'phase': 'unpivot', 'rows_in': lines, 'rows_out': p0}},
        {{'position': 3, 'phase': 'catalog', 'rows_in': p0, 'rows_out': p1}},
        {{'position': 4, 'phase': 'quantity', 'rows_in': p1, 'rows_out': p2}},
        {{'position': 5, 'phase': 'negative', 'rows_in': p2, 'rows_out': p3}},
        {{'position': 6, 'phase': 'date', 'rows_in': p3, 'rows_out': p4}},
        {{'position': 7, 'phase': 'outlier', 'rows_in': p4, 'rows_out': p5}},
        {{'position': 8, 'phase': 'stage', 'rows_in': p5, 'rows_out': p5}},
        {{'position': 9, 'phase': 'load', 'rows_in': p5, 'rows_out': p5}},
        {{'position': 10, 'phase': 'trends', 'rows_in': p5, 'rows_out': trends}},
        {{'position': 11, 'phase': 'gaps', 'rows_in': p5, 'rows_out': gaps}}
    ], recursive := true) FROM passed, reports
)
SELECT position, phase, CASE WHEN position BETWEEN 3 AND 7 AND rows_out < rows_in THEN 'WARNING' ELSE 'INFO' END AS level,
    rows_in, rows_out
FROM phases
"""
