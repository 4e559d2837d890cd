"""Reference SQL (DuckDB dialect) for the queries in ``salesgate.plans.reviews``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

REVIEWED_SALES_LOAD_SQL = TAGGED_ROWS_CTES + """
, deciding AS (
    SELECT * FROM rejection_reviews WHERE verdict <> 'unclear'
    QUALIFY row_number() OVER (PARTITION BY upload_id, pos_id, datum, atc_code, reported_value
        ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
)
SELECT t.pos_id, t.upload_id, t.fecha, t.anio, t.mes, t.hora, t.dia_semana, t.codigo_atc, t.cantidad_vendida,
    CASE WHEN t.rejection_reason IS NOT NULL THEN r.review_id END AS review_id
FROM tagged t LEFT JOIN deciding r
    ON r.upload_id = t.upload_id AND r.pos_id = t.pos_id AND r.datum IS NOT DISTINCT FROM t.fecha_raw
    AND r.atc_code IS NOT DISTINCT FROM t.codigo_atc AND r.reported_value IS NOT DISTINCT FROM t.cantidad_raw
WHERE (t.rejection_reason IS NULL AND r.verdict IS DISTINCT FROM 'keying_error')
    OR (t.rejection_reason = 'Statistical Outlier (Z-Score > 3)' AND r.verdict = 'genuine_demand')
"""

FRANCHISE_REJECTION_PACKS_SQL = TAGGED_ROWS_CTES + """
SELECT p.franchise, count(*) AS rejected_rows, count(DISTINCT t.pos_id) AS pos_count,
    count(DISTINCT t.upload_id) AS upload_count
FROM tagged t LEFT JOIN points_of_sale p USING (pos_id)
WHERE t.rejection_reason IS NOT NULL GROUP BY ALL
"""
