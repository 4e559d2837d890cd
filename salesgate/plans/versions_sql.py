"""Reference SQL (DuckDB dialect) for the history of sales versions."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

SALES_VERSION_HISTORY_SQL = TAGGED_ROWS_CTES + """
, versions AS (
    SELECT DISTINCT pos_id, trim(datum, ' ' || chr(9)) AS day_text, sale_hour, received_at, upload_id FROM pos_sales_wide
), periods AS (
    SELECT *, lead(received_at) OVER (PARTITION BY pos_id, day_text, sale_hour ORDER BY received_at, upload_id) AS valid_to FROM versions
)
SELECT r.pos_id, r.upload_id, r.fecha, r.hora, r.codigo_atc, r.cantidad_vendida, r.received_at AS valid_from, p.valid_to
FROM row_tagged r JOIN periods p ON p.upload_id = r.upload_id AND p.received_at = r.received_at
    AND p.pos_id IS NOT DISTINCT FROM r.pos_id AND p.sale_hour IS NOT DISTINCT FROM r.hora
    AND p.day_text IS NOT DISTINCT FROM trim(r.fecha_raw, ' ' || chr(9))
WHERE r.row_reason IS NULL
"""
