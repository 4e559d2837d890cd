"""Reference SQL (DuckDB dialect) for ``salesgate.plans.operations`` and ``salesgate.plans.outliers``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES, tagged_rows_ctes

RANGE_CHECK_REPORT_SQL = """
SELECT * FROM (VALUES
    ('year_null', (SELECT count(*) FROM pos_sales_wide WHERE sale_year IS NULL)),
    ('month_null', (SELECT count(*) FROM pos_sales_wide WHERE sale_month IS NULL)),
    ('month_out_of_range', (SELECT count(*) FROM pos_sales_wide WHERE sale_month NOT BETWEEN 1 AND 12)),
    ('hour_null', (SELECT count(*) FROM pos_sales_wide WHERE sale_hour IS NULL)),
    ('hour_out_of_range', (SELECT count(*) FROM pos_sales_wide WHERE sale_hour NOT BETWEEN 0 AND 23))
) t(check_name, failing_lines)
"""

REFERENTIAL_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES
    ('line_unknown_upload', (SELECT count(*) FROM pos_sales_wide l
        WHERE NOT EXISTS (SELECT 1 FROM uploads u WHERE u.upload_id = l.upload_id))),
    ('line_unknown_pos', (SELECT count(*) FROM pos_sales_wide l
        WHERE NOT EXISTS (SELECT 1 FROM points_of_sale p WHERE p.pos_id = l.pos_id))),
    ('line_pos_differs_from_upload', (SELECT count(*) FROM pos_sales_wide l JOIN uploads u USING (upload_id)
        WHERE l.pos_id IS DISTINCT FROM u.pos_id)),
    ('upload_without_lines', (SELECT count(*) FROM uploads u
        WHERE NOT EXISTS (SELECT 1 FROM pos_sales_wide l WHERE l.upload_id = u.upload_id))),
    ('review_unknown_upload', (SELECT count(*) FROM rejection_reviews r
        WHERE NOT EXISTS (SELECT 1 FROM uploads u WHERE u.upload_id = r.upload_id)))
) t(check_name, failing_rows)
"""

UPLOAD_RECONCILIATION_SQL = """
SELECT u.upload_id, u.pos_id, u.declared_rows, coalesce(l.n, 0) AS received_lines,
    CASE WHEN u.declared_rows IS NULL THEN 'undeclared'
        WHEN coalesce(l.n, 0) = u.declared_rows THEN 'match'
        WHEN coalesce(l.n, 0) < u.declared_rows THEN 'short' ELSE 'excess' END AS status
FROM uploads u LEFT JOIN (SELECT upload_id, count(*) AS n FROM pos_sales_wide GROUP BY ALL) l USING (upload_id)
"""

LATE_UPLOAD_REPORT_SQL = TAGGED_ROWS_CTES + """
, latest AS (SELECT upload_id, max(fecha) AS last_sales_date FROM wide_dated WHERE fecha IS NOT NULL GROUP BY ALL)
SELECT u.upload_id, u.pos_id, u.received_at, l.last_sales_date,
    CAST(CAST(u.received_at AS DATE) - l.last_sales_date AS INT) AS lateness_days, u.is_resend
FROM uploads u JOIN latest l USING (upload_id)
WHERE CAST(u.received_at AS DATE) - l.last_sales_date > 3
"""

LINES_AFTER_POS_CLOSED_SQL = TAGGED_ROWS_CTES + """
, flagged AS (
    SELECT w.pos_id, w.fecha,
        p.closed_on IS NOT NULL AND w.fecha > p.closed_on AS after_close,
        w.fecha < p.opened_on AS before_open
    FROM wide_dated w JOIN points_of_sale p USING (pos_id) WHERE w.fecha IS NOT NULL
)
SELECT pos_id, count(*) FILTER (WHERE after_close) AS lines_after_close,
    count(*) FILTER (WHERE before_open) AS lines_before_open,
    max(fecha) FILTER (WHERE after_close) AS last_fecha_after_close
FROM flagged GROUP BY ALL
HAVING count(*) FILTER (WHERE after_close OR before_open) > 0
"""

POS_FEED_FRESHNESS_SQL = TAGGED_ROWS_CTES + """
, per_pos AS (SELECT pos_id, max(received_at) AS last_received_at, max(fecha) AS last_sales_date
    FROM wide_dated GROUP BY ALL)
SELECT p.pos_id, q.last_received_at, q.last_sales_date,
    CAST((SELECT max(fecha) FROM wide_dated) - q.last_sales_date AS INT) AS days_since_last_sale
FROM points_of_sale p LEFT JOIN per_pos q USING (pos_id)
"""

REJECTION_RATE_BY_POS_SQL = TAGGED_ROWS_CTES + """
SELECT pos_id, count(*) AS long_rows,
    count(*) FILTER (WHERE rejection_reason = 'Invalid ATC Code') AS catalog_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Invalid Quantity') AS quantity_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Negative Sales') AS negative_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Invalid Date Format') AS date_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Statistical Outlier (Z-Score > 3)') AS outlier_rejections,
    count(rejection_reason) AS rejected_rows,
    CAST(round(CAST(CAST((count(rejection_reason) * 100.0 / count(*)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS rejection_rate_percentage
FROM tagged GROUP BY ALL
"""

REJECTIONS_BY_RECEIVED_MONTH_SQL = TAGGED_ROWS_CTES + """
SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS long_rows,
    count(rejection_reason) AS rejected_rows,
    count(*) FILTER (WHERE rejection_reason = 'Invalid ATC Code') AS catalog_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Invalid Quantity') AS quantity_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Negative Sales') AS negative_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Invalid Date Format') AS date_rejections,
    count(*) FILTER (WHERE rejection_reason = 'Statistical Outlier (Z-Score > 3)') AS outlier_rejections
FROM tagged GROUP BY ALL
"""

REJECTIONS_BY_REGION_SQL = TAGGED_ROWS_CTES + """
SELECT coalesce(nullif(lower(regexp_replace(p.region, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS region,
    t.rejection_reason, count(*) AS rejected_rows
FROM tagged t LEFT JOIN points_of_sale p USING (pos_id)
WHERE t.rejection_reason IS NOT NULL GROUP BY ALL
"""

REJECTIONS_BY_SOFTWARE_SQL = TAGGED_ROWS_CTES + """
, s AS (
    SELECT coalesce(nullif(lower(trim(regexp_replace(u.sender_software, '\\s+', ' ', 'g'))), ''), 'unknown') AS software,
        t.rejection_reason
    FROM tagged t LEFT JOIN uploads u USING (upload_id)
)
SELECT software, count(*) AS long_rows, count(rejection_reason) AS rejected_rows,
    CAST(round(CAST(CAST((count(rejection_reason) * 100.0 / count(*)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 AS rejection_rate_percentage
FROM s GROUP BY ALL
"""

CATALOG_COMPLIANCE_BY_POS_SQL = TAGGED_ROWS_CTES + """
SELECT pos_id, codigo_atc, count(*) AS sold_cells, sum(cantidad_vendida) AS total_quantity,
    min(fecha_raw) AS first_fecha_raw
FROM tagged WHERE rejection_reason = 'Invalid ATC Code' AND cantidad_vendida > 0
GROUP BY ALL
"""

# Lines ranked within their group of identical lines (all columns but upload_id and received_at).
DUPLICATE_LINES_CTES = """
WITH keyed AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (upload_id, received_at))) AS line_key FROM pos_sales_wide
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY line_key ORDER BY received_at, upload_id) AS line_rank,
        first_value(upload_id) OVER (PARTITION BY line_key ORDER BY received_at, upload_id) AS first_upload,
        count(*) OVER (PARTITION BY line_key) AS group_lines
    FROM keyed
)
"""

RULE_DUPLICATES_SQL = DUPLICATE_LINES_CTES + """
SELECT pos_id,
    count(*) FILTER (WHERE line_rank = 1 AND group_lines >= 2) AS duplicate_groups,
    count(*) FILTER (WHERE line_rank > 1) AS duplicate_lines,
    count(*) FILTER (WHERE line_rank > 1 AND upload_id <> first_upload) AS cross_file_lines
FROM ranked GROUP BY ALL
HAVING count(*) FILTER (WHERE line_rank > 1) > 0
"""

# The tagged chain with every repeated line rejected first as a duplicate.
QUARANTINE_WITH_DUPLICATE_RULE_SQL = (
    DUPLICATE_LINES_CTES.rstrip()
    + """, flagged_lines AS (
    SELECT * EXCLUDE (line_key, line_rank, first_upload, group_lines), line_rank > 1 AS is_dup FROM ranked
), """
    + tagged_rows_ctes("flagged_lines", ", is_dup", "WHEN is_dup THEN 'Duplicate Record'").replace(
        "WITH dated AS", "dated AS", 1
    )
    + """
SELECT upload_id, pos_id, received_at, fecha_raw, fecha, anio, mes, hora, dia_semana, codigo_atc,
    cantidad_raw, cantidad_vendida, rejection_reason
FROM tagged
"""
)


REVIEW_OUTCOMES_BY_REASON_SQL = TAGGED_ROWS_CTES + """
, outcomes AS (
    SELECT DISTINCT upload_id, pos_id, fecha_raw, codigo_atc, cantidad_raw,
        coalesce(rejection_reason, 'clean') AS outcome
    FROM tagged
), per_review AS (
    SELECT DISTINCT r.review_id, r.verdict, coalesce(o.outcome, 'unmatched') AS outcome
    FROM rejection_reviews r LEFT JOIN outcomes o
        ON r.upload_id IS NOT DISTINCT FROM o.upload_id AND r.pos_id IS NOT DISTINCT FROM o.pos_id
        AND r.datum IS NOT DISTINCT FROM o.fecha_raw AND r.atc_code IS NOT DISTINCT FROM o.codigo_atc
        AND r.reported_value IS NOT DISTINCT FROM o.cantidad_raw
)
SELECT outcome, verdict, count(*) AS reviews FROM per_review GROUP BY ALL
"""

ZSCORE_OUTLIERS_PER_POS_SQL = TAGGED_ROWS_CTES + """
, survivors AS (SELECT * FROM row_tagged WHERE row_reason IS NULL)
, pstats AS (SELECT pos_id, codigo_atc, avg(cantidad_vendida) AS m, stddev_samp(cantidad_vendida) AS s
    FROM survivors GROUP BY ALL)
, pz AS (
    SELECT v.upload_id, v.pos_id, v.fecha, v.codigo_atc, v.cantidad_vendida,
        CASE WHEN s IS NOT NULL AND s <> 0 THEN (v.cantidad_vendida - m) / s END AS z_score
    FROM survivors v JOIN pstats USING (pos_id, codigo_atc)
)
SELECT * FROM pz WHERE abs(z_score) > 3
"""

OUTLIER_FROZEN_STATISTICS_SQL = TAGGED_ROWS_CTES + """
, survivors AS (SELECT * FROM row_tagged WHERE row_reason IS NULL)
, base AS (SELECT codigo_atc, avg(cantidad_vendida) AS m, stddev_samp(cantidad_vendida) AS s
    FROM survivors WHERE received_at < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL)
, fz AS (
    SELECT v.upload_id, v.pos_id, v.fecha, v.codigo_atc, v.cantidad_vendida,
        CASE WHEN b.s IS NOT NULL AND b.s <> 0 THEN (v.cantidad_vendida - b.m) / b.s END AS z_score
    FROM survivors v LEFT JOIN base b USING (codigo_atc)
    WHERE v.received_at >= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_outlier FROM fz
"""

LISTING_WINDOW_VIOLATIONS_SQL = TAGGED_ROWS_CTES + """
SELECT l.codigo_atc, k.drug_group, k.approved, count(*) AS lines, sum(l.cantidad_vendida) AS total_quantity,
    min(l.fecha) AS first_fecha, max(l.fecha) AS last_fecha
FROM long_parsed l JOIN atc_catalog k ON l.codigo_atc = k.atc_code
WHERE l.fecha IS NOT NULL AND l.cantidad_vendida > 0
    AND (l.fecha < k.listed_on OR (k.delisted_on IS NOT NULL AND l.fecha > k.delisted_on))
GROUP BY ALL
"""

_MEASURES = "COLUMNS(* EXCLUDE (upload_id, pos_id, received_at, datum, sale_year, sale_month, sale_hour, weekday_name, dkey))"

RESEND_CHANGES_SQL = (
    """
WITH k AS (
    SELECT DISTINCT *, trim(datum, ' ' || chr(9)) AS dkey FROM pos_sales_wide
), per_upload AS (
    SELECT pos_id, dkey, sale_hour, upload_id, count(*) AS n_lines, min(received_at) AS received_at
    FROM k GROUP BY ALL
), per_key AS (
    SELECT pos_id, dkey, sale_hour, count(*) AS n_uploads, max(n_lines) AS max_lines,
        arg_min(upload_id, (received_at, upload_id)) AS first_upload,
        arg_max(upload_id, (received_at, upload_id)) AS last_upload
    FROM per_upload GROUP BY ALL
), q AS (
    SELECT * FROM per_key WHERE n_uploads >= 2 AND max_lines = 1
), first_cells AS (
    SELECT * FROM (
        SELECT l.* FROM k l JOIN q ON l.pos_id = q.pos_id AND l.dkey IS NOT DISTINCT FROM q.dkey
            AND l.sale_hour IS NOT DISTINCT FROM q.sale_hour AND l.upload_id = q.first_upload
    ) UNPIVOT INCLUDE NULLS (cell FOR measure IN (MEASURES))
), last_cells AS (
    SELECT * FROM (
        SELECT l.* FROM k l JOIN q ON l.pos_id = q.pos_id AND l.dkey IS NOT DISTINCT FROM q.dkey
            AND l.sale_hour IS NOT DISTINCT FROM q.sale_hour AND l.upload_id = q.last_upload
    ) UNPIVOT INCLUDE NULLS (cell FOR measure IN (MEASURES))
)
SELECT f.pos_id, f.dkey AS datum, f.sale_hour AS hour, upper(f.measure) AS codigo_atc,
    f.upload_id AS first_upload_id, l.upload_id AS last_upload_id, f.cell AS first_value, l.cell AS last_value
FROM first_cells f JOIN last_cells l
    ON f.pos_id = l.pos_id AND f.dkey IS NOT DISTINCT FROM l.dkey AND f.sale_hour IS NOT DISTINCT FROM l.sale_hour
    AND f.measure = l.measure
WHERE trim(f.cell, ' ' || chr(9)) IS DISTINCT FROM trim(l.cell, ' ' || chr(9))
"""
).replace("MEASURES", _MEASURES)
