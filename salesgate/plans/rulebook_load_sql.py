"""Reference SQL (DuckDB dialect) for the load under a rule list and catalog kept as data."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

RULEBOOK_LOAD_SQL = TAGGED_ROWS_CTES + """
, ruled AS (
    SELECT p.*,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM atc_catalog c WHERE c.approved AND c.atc_code = p.codigo_atc) THEN 'Invalid ATC Code'
            WHEN quantity_status = 'invalid' THEN 'Invalid Quantity'
            WHEN cantidad_vendida < 0 THEN 'Negative Sales'
            WHEN fecha IS NULL THEN 'Invalid Date Format'
            WHEN NOT EXISTS (SELECT 1 FROM atc_catalog c WHERE c.approved AND c.atc_code = p.codigo_atc
                AND p.fecha >= c.listed_on AND (c.delisted_on IS NULL OR p.fecha <= c.delisted_on)) THEN 'ATC Code Not Listed'
            WHEN mes < 1 OR mes > 12 THEN 'Invalid Month'
        END AS rule_reason
    FROM long_parsed p
), rule_stats AS (
    SELECT codigo_atc, avg(cantidad_vendida) AS mean, nullif(stddev_samp(cantidad_vendida), 0) AS deviation
    FROM ruled WHERE rule_reason IS NULL GROUP BY codigo_atc
)
SELECT upload_id, pos_id, received_at, fecha_raw, fecha, anio, mes, hora, dia_semana, codigo_atc, cantidad_raw, cantidad_vendida,
    CASE WHEN rule_reason IS NOT NULL THEN rule_reason
        WHEN abs((cantidad_vendida - mean) / deviation) > 3 THEN 'Statistical Outlier (Z-Score > 3)' END AS rejection_reason
FROM ruled LEFT JOIN rule_stats USING (codigo_atc)
"""
