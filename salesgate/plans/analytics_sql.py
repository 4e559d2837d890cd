"""Reference SQL (DuckDB dialect) for the sales analytics in ``salesgate.plans.analytics``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

_MONTHLY = """, monthly AS (
    SELECT anio, mes, codigo_atc, sum(cantidad_vendida) AS total_sales FROM clean GROUP BY ALL
), shared AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY anio, mes) AS total_monthly_market_sales,
        lag(total_sales) OVER (PARTITION BY codigo_atc ORDER BY anio ASC NULLS FIRST, mes ASC NULLS FIRST)
            AS previous_month_sales,
        row_number() OVER (PARTITION BY codigo_atc ORDER BY anio ASC NULLS FIRST, mes ASC NULLS FIRST) AS rn
    FROM monthly
), measured AS (
    SELECT *,
        total_sales * 100.0 / NULLIF(total_monthly_market_sales, 0) AS market_share_percentage,
        CASE WHEN previous_month_sales IS NULL THEN 0.0
            ELSE (total_sales - previous_month_sales) * 100.0 / NULLIF(previous_month_sales, 0)
        END AS mom_growth_percentage
    FROM shared
)
"""

MONTHLY_TOTALS_SQL = TAGGED_ROWS_CTES + _MONTHLY + """
SELECT anio, mes, codigo_atc, total_sales FROM monthly
"""

MARKET_SHARE_SQL = TAGGED_ROWS_CTES + _MONTHLY + """
SELECT anio, mes, codigo_atc, total_sales, total_monthly_market_sales, market_share_percentage FROM measured
"""

MOM_GROWTH_SQL = TAGGED_ROWS_CTES + _MONTHLY + """
SELECT anio, mes, codigo_atc, total_sales, previous_month_sales, mom_growth_percentage FROM measured
"""

MONTHLY_SHARE_GROWTH_SQL = TAGGED_ROWS_CTES + _MONTHLY + """
SELECT anio, mes, codigo_atc,
    CAST(round(CAST(CAST((total_sales) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS sales_volume,
    CAST(round(CAST(CAST((market_share_percentage) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS market_share_percentage,
    CAST(round(CAST(CAST((previous_month_sales) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS prev_month_sales_volume,
    CAST(round(CAST(CAST((mom_growth_percentage) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS mom_growth_percentage
FROM measured
ORDER BY anio NULLS FIRST, mes NULLS FIRST, sales_volume DESC NULLS LAST, codigo_atc
"""

TOP_CODES_PER_MONTH_SQL = TAGGED_ROWS_CTES + _MONTHLY + """
SELECT anio, mes, CAST(sales_rank AS INT) AS sales_rank, codigo_atc, total_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY anio, mes ORDER BY total_sales DESC, codigo_atc) AS sales_rank
    FROM monthly WHERE total_sales IS NOT NULL
) WHERE sales_rank <= 3
"""

_DAYS = """, days AS (
    SELECT DISTINCT fecha FROM clean
), pairs AS (
    SELECT fecha, lead(fecha) OVER (ORDER BY fecha) AS next_fecha FROM days
)
"""

NEXT_OBSERVED_DATE_SQL = TAGGED_ROWS_CTES + _DAYS + """
SELECT fecha, next_fecha, CAST(next_fecha - fecha AS INT) AS days_difference FROM pairs
"""

MISSING_DAY_AUDIT_SQL = TAGGED_ROWS_CTES + _DAYS + """
SELECT fecha AS gap_starts_after, next_fecha AS gap_ends_on, CAST(next_fecha - fecha - 1 AS INT) AS missing_days_count
FROM pairs WHERE next_fecha - fecha > 1
ORDER BY missing_days_count DESC, gap_starts_after
"""

MISSING_DAYS_PER_POS_SQL = TAGGED_ROWS_CTES + """
, pos_days AS (SELECT DISTINCT pos_id, fecha FROM clean)
, pos_pairs AS (SELECT pos_id, fecha, lead(fecha) OVER (PARTITION BY pos_id ORDER BY fecha) AS next_fecha FROM pos_days)
SELECT pos_id, fecha AS gap_starts_after, next_fecha AS gap_ends_on,
    CAST(next_fecha - fecha - 1 AS INT) AS missing_days_count
FROM pos_pairs WHERE next_fecha - fecha > 1
"""

_DAILY = """, daily AS (
    SELECT fecha, codigo_atc, sum(cantidad_vendida) AS total_quantity, count(*) AS row_count,
        count(DISTINCT pos_id) AS pos_count
    FROM clean GROUP BY ALL
)
"""

DAILY_CODE_TOTALS_SQL = TAGGED_ROWS_CTES + _DAILY + """
SELECT fecha, codigo_atc, total_quantity, row_count, pos_count FROM daily
"""

WEEKDAY_PROFILE_SQL = TAGGED_ROWS_CTES + _DAILY + """
SELECT codigo_atc, dayname(fecha) AS weekday, count(*) AS day_count, avg(total_quantity) AS avg_daily_quantity
FROM daily WHERE total_quantity IS NOT NULL GROUP BY ALL
"""

ROLLING_7DAY_SALES_SQL = TAGGED_ROWS_CTES + _DAILY + """
, spans AS (SELECT codigo_atc, min(fecha) AS f, max(fecha) AS l FROM daily GROUP BY ALL)
, cal AS (
    SELECT codigo_atc, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS fecha FROM spans
)
SELECT c.codigo_atc, c.fecha,
    coalesce((SELECT sum(d.total_quantity) FROM daily d WHERE d.codigo_atc = c.codigo_atc
        AND d.fecha BETWEEN c.fecha - 6 AND c.fecha), 0.0) AS quantity_7d,
    CAST((SELECT count(*) FROM daily d WHERE d.codigo_atc = c.codigo_atc
        AND d.fecha BETWEEN c.fecha - 6 AND c.fecha) AS INT) AS days_with_data
FROM cal c
"""

ACTIVE_POS_PER_MONTH_SQL = TAGGED_ROWS_CTES + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, count(DISTINCT pos_id) AS active_pos,
    count(*) AS clean_rows
FROM clean GROUP BY ALL
"""

MONTHLY_TOTALS_BY_DRUG_GROUP_SQL = TAGGED_ROWS_CTES + """
SELECT anio, mes, k.drug_group, sum(cantidad_vendida) AS total_sales, count(DISTINCT codigo_atc) AS codes
FROM clean c LEFT JOIN atc_catalog k ON c.codigo_atc = k.atc_code
GROUP BY ALL
"""

FRANCHISE_MONTHLY_VOLUME_SQL = TAGGED_ROWS_CTES + """
SELECT p.franchise, CAST(date_trunc('month', c.fecha) AS DATE) AS month, c.codigo_atc,
    sum(c.cantidad_vendida) AS total_quantity, count(DISTINCT c.pos_id) AS pos_count, count(*) AS row_count
FROM clean c LEFT JOIN points_of_sale p USING (pos_id)
GROUP BY ALL
"""

_REGION = """, regional_rows AS (
    SELECT coalesce(nullif(lower(regexp_replace(p.region, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS region,
        c.anio, c.mes, c.codigo_atc, c.cantidad_vendida
    FROM clean c LEFT JOIN points_of_sale p USING (pos_id)
), rmonthly AS (
    SELECT region, anio, mes, codigo_atc, sum(cantidad_vendida) AS total_sales FROM regional_rows GROUP BY ALL
), rmeasured AS (
    SELECT *,
        total_sales * 100.0 / NULLIF(sum(total_sales) OVER (PARTITION BY region, anio, mes), 0) AS share,
        lag(total_sales) OVER (PARTITION BY region, codigo_atc ORDER BY anio ASC NULLS FIRST, mes ASC NULLS FIRST) AS prev
    FROM rmonthly
)
"""

MONTHLY_SHARE_GROWTH_BY_REGION_SQL = TAGGED_ROWS_CTES + _REGION + """
SELECT region, anio, mes, codigo_atc,
    CAST(round(CAST(CAST((total_sales) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS sales_volume,
    CAST(round(CAST(CAST((share) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS market_share_percentage,
    CAST(round(CAST(CAST((prev) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS prev_month_sales_volume,
    CASE WHEN prev IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(((total_sales - prev) * 100.0 / NULLIF(prev, 0)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 END
        AS mom_growth_percentage
FROM rmeasured
ORDER BY region, anio NULLS FIRST, mes NULLS FIRST, sales_volume DESC NULLS LAST, codigo_atc
"""
