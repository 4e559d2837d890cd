"""Reference SQL (DuckDB dialect) for the rows the jobs in ``salesgate.plans.jobs`` store or report."""

from __future__ import annotations

from salesgate.plans.quality_sql import CLEAN_ROWS_SQL, RUN_SUMMARY_COUNTS_SQL, tagged_rows_ctes

QA_LOAD_JOB_SQL = CLEAN_ROWS_SQL

QUALITY_STAGE_TO_STAGING_SQL = CLEAN_ROWS_SQL

INCREMENTAL_UPLOAD_LOAD_SQL = CLEAN_ROWS_SQL

STAGING_TO_TABLE_LOAD_SQL = (
    "SELECT 'daily_sales' AS table_name, initial_rows - total_rejected AS source_rows, "
    "final_rows AS stored_rows FROM (" + RUN_SUMMARY_COUNTS_SQL + ")"
)

QA_KPI_REPORT_SQL = (
    """
SELECT * FROM (
    SELECT 'Raw Records Received' AS metric, format('{:,}', initial_rows) AS value FROM s
    UNION ALL SELECT 'Clean Records Accepted', format('{:,}', final_rows) FROM s
    UNION ALL SELECT 'Records Rejected', format('{:,}', total_rejected) FROM s
    UNION ALL SELECT 'Retention Rate', CAST(retention_percentage AS VARCHAR) || '%' FROM s
)
""".replace("FROM s", "FROM (" + RUN_SUMMARY_COUNTS_SQL + ")")
)

# Lines of the latest upload per (pos_id, trimmed datum, sale_hour), nulls equal, then the rules.
CURRENT_ROWS_CTES = (
    """
WITH keyed_lines AS (
    SELECT *, trim(datum, ' ' || chr(9)) AS datum_key FROM pos_sales_wide
), latest_lines AS (
    SELECT * EXCLUDE (datum_key, latest) FROM (
        SELECT *, max((received_at, upload_id)) OVER (PARTITION BY pos_id, datum_key, sale_hour) AS latest
        FROM keyed_lines
    ) WHERE (received_at, upload_id) = latest
), """
    + tagged_rows_ctes("latest_lines").replace("WITH dated AS", "dated AS", 1)
)

CURRENT_VERSION_LOAD_SQL = CURRENT_ROWS_CTES + """
SELECT pos_id, upload_id, fecha, anio, mes, hora, dia_semana, codigo_atc, cantidad_vendida FROM clean
"""
