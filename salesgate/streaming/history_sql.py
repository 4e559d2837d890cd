"""Reference SQL (DuckDB dialect) for the monitors in ``salesgate.streaming.history``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

STREAM_KNOWN_LINES_BY_FILE_SQL = """
WITH lines AS (
    SELECT upload_id, pos_id, received_at, row(*COLUMNS(* EXCLUDE (upload_id, received_at))) AS line FROM pos_sales_wide
), placed AS (
    SELECT upload_id, pos_id,
        row_number() OVER (PARTITION BY line ORDER BY received_at, upload_id) AS place,
        first_value(upload_id) OVER (PARTITION BY line ORDER BY received_at, upload_id) AS first_upload
    FROM lines
)
SELECT upload_id, pos_id, count(*) AS file_lines, count(*) FILTER (WHERE place = 1) AS new_lines,
    count(*) FILTER (WHERE first_upload <> upload_id) AS known_lines,
    count(*) FILTER (WHERE first_upload = upload_id AND place > 1) AS repeated_lines
FROM placed GROUP BY upload_id, pos_id
"""

STREAM_OUTLIER_ALERTS_SQL = TAGGED_ROWS_CTES + """
, received AS (
    SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS baseline_month FROM row_tagged
    WHERE row_reason IS NULL AND cantidad_vendida IS NOT NULL
), baselines AS (
    SELECT m.baseline_month, r.codigo_atc, avg(r.cantidad_vendida) AS mean, nullif(stddev_samp(r.cantidad_vendida), 0) AS deviation
    FROM (SELECT DISTINCT baseline_month FROM received) m JOIN received r ON r.baseline_month < m.baseline_month
    GROUP BY ALL
)
SELECT upload_id, pos_id, received_at, fecha, codigo_atc, cantidad_vendida,
    (cantidad_vendida - mean) / deviation AS z_score, baseline_month
FROM received JOIN baselines USING (baseline_month, codigo_atc)
WHERE abs((cantidad_vendida - mean) / deviation) > 3
"""
