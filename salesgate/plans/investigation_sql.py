"""Reference SQL (DuckDB dialect) for the queries in ``salesgate.plans.investigation``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

REJECTION_CASE_FOLLOW_UP_SQL = TAGGED_ROWS_CTES + r"""
, judged AS (
    SELECT *, trim(fecha_raw, ' ' || chr(9)) AS day_text,
        list_position(['Invalid Quantity', 'Negative Sales', 'Invalid Date Format', 'Statistical Outlier (Z-Score > 3)'], rejection_reason) AS severity
    FROM tagged WHERE rejection_reason IS DISTINCT FROM 'Invalid ATC Code'
), versions AS (
    SELECT pos_id, day_text, hora, codigo_atc, received_at, upload_id,
        arg_min(rejection_reason, severity) FILTER (WHERE severity IS NOT NULL) AS reason
    FROM judged GROUP BY ALL
), cases AS (
    SELECT a.pos_id, a.day_text, a.hora, a.codigo_atc, a.reason, a.received_at, a.upload_id,
        (SELECT min(b.received_at) FROM versions b WHERE b.pos_id IS NOT DISTINCT FROM a.pos_id
            AND b.day_text IS NOT DISTINCT FROM a.day_text AND b.hora IS NOT DISTINCT FROM a.hora AND b.codigo_atc = a.codigo_atc
            AND (b.received_at > a.received_at OR b.received_at = a.received_at AND b.upload_id > a.upload_id)) AS next_at,
        row_number() OVER (PARTITION BY pos_id, day_text, hora, codigo_atc ORDER BY received_at DESC, upload_id DESC) AS place,
        min(received_at) OVER (PARTITION BY pos_id, day_text, hora, codigo_atc) AS first_at,
        count(*) OVER (PARTITION BY pos_id, day_text, hora, codigo_atc) AS n
    FROM versions a WHERE reason IS NOT NULL
)
SELECT pos_id, day_text AS datum, hora, codigo_atc, CASE WHEN next_at IS NULL THEN 'open' ELSE 'corrected' END AS status,
    reason AS last_reason, n AS rejected_versions, first_at AS first_rejected_at, next_at AS corrected_at,
    CAST(CAST(next_at AS DATE) - CAST(first_at AS DATE) AS INT) AS days_to_correction
FROM cases WHERE place = 1
"""

REGIONAL_OUTAGE_DAYS_SQL = TAGGED_ROWS_CTES + r"""
, pos_days AS (SELECT DISTINCT pos_id, fecha FROM clean)
, regions AS (
    SELECT pos_id, min(coalesce(nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), ''), 'unknown')) AS region
    FROM points_of_sale GROUP BY pos_id
)
, spans AS (
    SELECT pos_id, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM pos_days GROUP BY pos_id
), placed AS (
    SELECT coalesce(p.region, 'unknown') AS region, s.fecha, d.fecha IS NULL AS silent
    FROM spans s LEFT JOIN pos_days d ON d.pos_id IS NOT DISTINCT FROM s.pos_id AND d.fecha = s.fecha
        LEFT JOIN regions p ON p.pos_id = s.pos_id
)
SELECT region, fecha, count(*) AS expected_pos, count(*) FILTER (WHERE silent) AS silent_pos,
    count(*) FILTER (WHERE silent) * 100.0::DOUBLE / count(*) AS silent_percentage
FROM placed GROUP BY region, fecha HAVING count(*) FILTER (WHERE silent) > 0
"""

OUTLIER_THRESHOLD_REVIEW_SQL = TAGGED_ROWS_CTES + """
, survivors AS (SELECT * FROM scored WHERE row_reason IS NULL)
, limits AS (SELECT DISTINCT codigo_atc, unnest([2, 3, 4, 5, 6, 8, 10]) AS threshold FROM survivors)
, fitting AS (
    SELECT r.review_id, r.atc_code, r.verdict, any_value(abs(s.z_score)) AS z
    FROM rejection_reviews r JOIN survivors s ON s.upload_id = r.upload_id AND s.pos_id = r.pos_id AND s.codigo_atc = r.atc_code
        AND s.fecha_raw IS NOT DISTINCT FROM r.datum AND s.cantidad_raw IS NOT DISTINCT FROM r.reported_value
    WHERE s.z_score IS NOT NULL GROUP BY ALL
)
SELECT l.codigo_atc, l.threshold,
    (SELECT count(*) FROM survivors s WHERE s.codigo_atc = l.codigo_atc AND abs(s.z_score) > l.threshold) AS rejected_rows,
    count(*) FILTER (WHERE verdict = 'keying_error' AND z > threshold) AS errors_caught,
    count(*) FILTER (WHERE verdict = 'keying_error' AND z <= threshold) AS errors_missed,
    count(*) FILTER (WHERE verdict = 'genuine_demand' AND z > threshold) AS genuine_rejected,
    count(*) FILTER (WHERE verdict = 'genuine_demand' AND z <= threshold) AS genuine_kept
FROM limits l LEFT JOIN fitting f ON f.atc_code = l.codigo_atc GROUP BY l.codigo_atc, l.threshold
"""
