"""Reference SQL (DuckDB dialect) for the queries in ``salesgate.plans.followup``."""

from __future__ import annotations

from salesgate.plans.jobs_sql import CURRENT_ROWS_CTES
from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

CODE_MIX_DRIFT_SQL = TAGGED_ROWS_CTES + """
, sold AS (
    SELECT pos_id, CAST(date_trunc('month', fecha) AS DATE) AS month, codigo_atc, sum(cantidad_vendida) AS q
    FROM clean GROUP BY ALL
), months AS (
    SELECT pos_id, month, sum(q) AS total_quantity FROM sold GROUP BY ALL
), earlier AS (
    SELECT m.pos_id, m.month, b.month AS base_month, b.total_quantity AS base_total
    FROM months m JOIN months b ON b.pos_id = m.pos_id AND b.month < m.month AND b.month >= m.month - INTERVAL 12 MONTH
), base AS (
    SELECT pos_id, month, count(*) AS baseline_months, sum(base_total) AS base_total FROM earlier GROUP BY ALL
), base_code AS (
    SELECT e.pos_id, e.month, s.codigo_atc, sum(s.q) AS q
    FROM earlier e JOIN sold s ON s.pos_id = e.pos_id AND s.month = e.base_month GROUP BY ALL
), codes AS (
    SELECT pos_id, month, codigo_atc FROM sold UNION SELECT pos_id, month, codigo_atc FROM base_code
)
SELECT m.pos_id, m.month, m.total_quantity, CAST(coalesce(any_value(b.baseline_months), 0) AS INT) AS baseline_months,
    CASE WHEN m.total_quantity <> 0 AND any_value(b.base_total) <> 0 THEN
        sum(abs(coalesce(s.q, 0) / m.total_quantity - coalesce(bc.q, 0) / b.base_total)) / 2 END AS drift
FROM months m
LEFT JOIN base b USING (pos_id, month)
JOIN codes c USING (pos_id, month)
LEFT JOIN sold s ON s.pos_id = m.pos_id AND s.month = m.month AND s.codigo_atc = c.codigo_atc
LEFT JOIN base_code bc ON bc.pos_id = m.pos_id AND bc.month = m.month AND bc.codigo_atc = c.codigo_atc
GROUP BY m.pos_id, m.month, m.total_quantity
"""

RESTATED_MONTHLY_TOTALS_SQL = TAGGED_ROWS_CTES + """
, past_stats AS (
    SELECT codigo_atc, avg(cantidad_vendida) AS m, stddev_samp(cantidad_vendida) AS s
    FROM row_tagged WHERE row_reason IS NULL AND received_at < TIMESTAMP '2025-01-01' GROUP BY ALL
), judged AS (
    SELECT t.*, received_at < TIMESTAMP '2025-01-01' AS early, rejection_reason IS NULL AS now_clean,
        row_reason IS NULL AND received_at < TIMESTAMP '2025-01-01'
            AND NOT coalesce(abs((cantidad_vendida - m) / nullif(s, 0)) > 3, false) AS then_clean
    FROM tagged t LEFT JOIN past_stats USING (codigo_atc)
)
SELECT anio, mes, codigo_atc,
    sum(cantidad_vendida) FILTER (WHERE then_clean) AS published_total,
    sum(cantidad_vendida) FILTER (WHERE now_clean) AS current_total,
    count(*) FILTER (WHERE then_clean) AS published_rows,
    count(*) FILTER (WHERE now_clean) AS current_rows,
    count(*) FILTER (WHERE now_clean AND NOT early) AS late_rows,
    count(*) FILTER (WHERE now_clean AND early AND NOT then_clean) AS reinstated_rows,
    count(*) FILTER (WHERE then_clean AND NOT now_clean) AS withdrawn_rows
FROM judged GROUP BY ALL HAVING count(*) FILTER (WHERE then_clean) > 0
"""

REJECTED_VOLUME_ESTIMATE_SQL = CURRENT_ROWS_CTES + """
, own AS (
    SELECT pos_id, codigo_atc, avg(cantidad_vendida) AS own_mean FROM clean GROUP BY ALL
), network AS (
    SELECT codigo_atc, avg(cantidad_vendida) AS network_mean FROM clean GROUP BY ALL
)
SELECT anio, mes, codigo_atc,
    count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS lost_rows,
    sum(coalesce(own_mean, network_mean)) FILTER (WHERE rejection_reason IS NOT NULL) AS estimated_quantity,
    sum(cantidad_vendida) FILTER (WHERE rejection_reason IS NULL) AS clean_quantity
FROM tagged LEFT JOIN own USING (pos_id, codigo_atc) LEFT JOIN network USING (codigo_atc)
WHERE rejection_reason IS DISTINCT FROM 'Invalid ATC Code'
GROUP BY ALL HAVING count(*) FILTER (WHERE rejection_reason IS NOT NULL) > 0
"""

WEEKLY_STOCK_COVER_BY_POS_SQL = CURRENT_ROWS_CTES + """
, span AS (
    SELECT pos_id, min(fecha) AS first_day, max(fecha) AS last_day FROM clean GROUP BY ALL
), week_ends AS (
    SELECT pos_id, CAST(unnest(generate_series(greatest(first_day + 6, last_day - 364), last_day, INTERVAL 1 DAY)) AS DATE) AS d
    FROM span
), daily AS (
    SELECT pos_id, codigo_atc, fecha, sum(cantidad_vendida) AS q FROM clean GROUP BY ALL
), weeks AS (
    SELECT p.pos_id, p.codigo_atc, w.d, coalesce(sum(s.q), 0.0) AS q
    FROM (SELECT DISTINCT pos_id, codigo_atc FROM clean) p
    JOIN week_ends w USING (pos_id)
    LEFT JOIN daily s ON s.pos_id = p.pos_id AND s.codigo_atc = p.codigo_atc AND s.fecha BETWEEN w.d - 6 AND w.d
    GROUP BY ALL
)
SELECT pos_id, codigo_atc, CAST(count(*) AS INT) AS window_count,
    quantile_disc(q, 0.95) AS cover_quantity, max(q) AS max_quantity
FROM weeks GROUP BY ALL
"""
