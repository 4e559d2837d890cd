"""Reference SQL (DuckDB dialect) for the quality-stage queries.

Displayed percentages are rounded the way Spark's ``round`` does it: the double's shortest
decimal form, as an exact decimal, half away from zero (``+ 0.0`` turns -0.0 into 0.0).

Each constant states, over views named after the warehouse tables, what the matching query in
``salesgate.plans.quality`` returns. The tests run them on DuckDB and compare.
"""

from __future__ import annotations


def tagged_rows_ctes(source: str = "pos_sales_wide", carry: str = "", first_rule: str = "") -> str:
    """CTEs ending in ``tagged`` and ``clean`` over the wide lines in relation ``source``.

    ``carry`` names extra line columns (comma-led, e.g. ", is_dup") kept out of the measures and
    carried to the long rows; ``first_rule`` is an optional leading ``WHEN ... THEN ...`` branch.
    """
    return (
        _TAGGED_ROWS_TEMPLATE.replace("{source}", source)
        .replace("{carry}", carry)
        .replace("{first_rule}", first_rule)
    )


_TAGGED_ROWS_TEMPLATE = r"""
WITH dated AS (
    SELECT *,
        trim(datum, ' ' || chr(9)) AS d_t
    FROM {source}
), dated2 AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(d_t, '(\d{4})-(\d{1,2})-(\d{1,2})( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN [CAST(regexp_extract(d_t, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INT),
                      CAST(regexp_extract(d_t, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INT),
                      CAST(regexp_extract(d_t, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INT)]
            WHEN regexp_full_match(d_t, '(\d{1,2})/(\d{1,2})/(\d{4})')
                THEN [CAST(regexp_extract(d_t, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INT),
                      CAST(regexp_extract(d_t, '(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INT),
                      CAST(regexp_extract(d_t, '(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INT)]
        END AS ymd
    FROM dated
), wide_dated AS (
    SELECT * EXCLUDE (d_t, ymd),
        CASE WHEN ymd[1] BETWEEN 1900 AND 2100
            THEN CAST(try_strptime(printf('%04d-%02d-%02d', ymd[1], ymd[2], ymd[3]), '%Y-%m-%d') AS DATE)
        END AS fecha
    FROM dated2
), unpivoted AS (
    SELECT * FROM wide_dated UNPIVOT INCLUDE NULLS (
        cantidad_raw FOR measure IN (COLUMNS(* EXCLUDE (upload_id, pos_id, received_at, datum, sale_year,
            sale_month, sale_hour, weekday_name, fecha{carry})))
    )
), long_all AS (
    SELECT upload_id, pos_id, received_at, datum AS fecha_raw, fecha, sale_year AS anio,
        sale_month AS mes, sale_hour AS hora, weekday_name AS dia_semana,
        upper(measure) AS codigo_atc, cantidad_raw{carry},
        trim(cantidad_raw, ' ' || chr(9)) AS q_t
    FROM unpivoted
), long_parsed AS (
    SELECT * EXCLUDE (q_t),
        CASE
            WHEN q_t IS NULL OR q_t = '' OR q_t IN ('NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>',
                'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
                THEN 'missing'
            WHEN regexp_full_match(q_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'number'
            ELSE 'invalid'
        END AS quantity_status,
        CASE WHEN regexp_full_match(q_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(q_t AS DOUBLE) END AS cantidad_vendida
    FROM long_all
), row_tagged AS (
    SELECT *,
        CASE {first_rule}
            WHEN codigo_atc IS NULL OR codigo_atc NOT IN ('M01AB', 'M01AE', 'N02BA', 'N02BE', 'N05B', 'N05C', 'R03', 'R06')
                THEN 'Invalid ATC Code'
            WHEN quantity_status = 'invalid' THEN 'Invalid Quantity'
            WHEN cantidad_vendida < 0 THEN 'Negative Sales'
            WHEN fecha IS NULL THEN 'Invalid Date Format'
        END AS row_reason
    FROM long_parsed
), code_stats AS (
    SELECT codigo_atc, count(cantidad_vendida) AS value_count, avg(cantidad_vendida) AS mean_quantity,
        stddev_samp(cantidad_vendida) AS stddev_quantity
    FROM row_tagged WHERE row_reason IS NULL GROUP BY codigo_atc
), scored AS (
    SELECT r.*,
        CASE WHEN r.row_reason IS NULL AND s.stddev_quantity IS NOT NULL AND s.stddev_quantity <> 0
            AND r.cantidad_vendida IS NOT NULL
            AND isfinite((r.cantidad_vendida - s.mean_quantity) / s.stddev_quantity)
            THEN (r.cantidad_vendida - s.mean_quantity) / s.stddev_quantity END AS z_score
    FROM row_tagged r LEFT JOIN code_stats s USING (codigo_atc)
), tagged AS (
    SELECT *,
        coalesce(row_reason, CASE WHEN abs(z_score) > 3 THEN 'Statistical Outlier (Z-Score > 3)' END)
            AS rejection_reason
    FROM scored
), clean AS (
    SELECT pos_id, upload_id, fecha, anio, mes, hora, dia_semana, codigo_atc, cantidad_vendida
    FROM tagged WHERE rejection_reason IS NULL
)
"""

# Shared CTEs: parsed long rows and the tagged frame (first failing rule or null).
TAGGED_ROWS_CTES = tagged_rows_ctes()

UNPIVOT_WIDE_TO_LONG_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, received_at, fecha_raw, anio, mes, hora, dia_semana, codigo_atc, cantidad_raw
FROM long_all
"""

PARSE_QUANTITIES_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha_raw, codigo_atc, cantidad_raw, cantidad_vendida, quantity_status
FROM long_parsed
"""

NORMALIZE_DATES_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, datum, fecha FROM wide_dated
"""

RULE_CATALOG_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, received_at, fecha_raw, anio, mes, hora, dia_semana, codigo_atc, cantidad_raw,
    rejection_reason
FROM tagged WHERE rejection_reason = 'Invalid ATC Code'
"""

RULE_INVALID_QUANTITY_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha_raw, codigo_atc, cantidad_raw, rejection_reason
FROM tagged WHERE rejection_reason = 'Invalid Quantity'
"""

RULE_NEGATIVE_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha_raw, codigo_atc, cantidad_vendida, rejection_reason
FROM tagged WHERE rejection_reason = 'Negative Sales'
"""

RULE_INVALID_DATE_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha_raw, codigo_atc, cantidad_vendida, rejection_reason
FROM tagged WHERE rejection_reason = 'Invalid Date Format'
"""

GROUP_STATISTICS_SQL = TAGGED_ROWS_CTES + """
SELECT codigo_atc, value_count, mean_quantity, stddev_quantity FROM code_stats
"""

GROUP_ZSCORE_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha, codigo_atc, cantidad_vendida, z_score
FROM scored WHERE row_reason IS NULL
"""

RULE_ZSCORE_OUTLIER_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, fecha, codigo_atc, cantidad_vendida, rejection_reason
FROM tagged WHERE rejection_reason = 'Statistical Outlier (Z-Score > 3)'
"""

QUARANTINE_TAGGED_SQL = TAGGED_ROWS_CTES + """
SELECT upload_id, pos_id, received_at, fecha_raw, fecha, anio, mes, hora, dia_semana, codigo_atc,
    cantidad_raw, cantidad_vendida, rejection_reason
FROM tagged
"""

CLEAN_ROWS_SQL = TAGGED_ROWS_CTES + """
SELECT * FROM clean
"""

REJECTION_EXTRACT_SQL = TAGGED_ROWS_CTES + """
SELECT
    CASE
        WHEN rejection_reason = 'Invalid Date Format' THEN NULL
        WHEN rejection_reason = 'Statistical Outlier (Z-Score > 3)' THEN strftime(fecha, '%Y-%m-%d')
        ELSE fecha_raw
    END AS fecha,
    anio, mes, hora, dia_semana, codigo_atc, cantidad_vendida, rejection_reason, fecha_raw, cantidad_raw,
    pos_id, upload_id
FROM tagged WHERE rejection_reason IS NOT NULL
"""

RUN_SUMMARY_COUNTS_SQL = TAGGED_ROWS_CTES + """
SELECT count(*) AS initial_rows,
    count(*) FILTER (WHERE rejection_reason IS NULL) AS final_rows,
    count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS total_rejected,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE
        CAST(round(CAST(CAST((100.0 * count(*) FILTER (WHERE rejection_reason IS NULL) / count(*)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 END
        AS retention_percentage
FROM tagged
"""

REJECTIONS_BY_REASON_SQL = TAGGED_ROWS_CTES + """
SELECT rejection_reason, count(*) AS count
FROM tagged WHERE rejection_reason IS NOT NULL
GROUP BY rejection_reason
ORDER BY count DESC, rejection_reason
"""

REJECTIONS_BY_CODE_SQL = TAGGED_ROWS_CTES + """
SELECT codigo_atc, count(*) AS "Count"
FROM tagged WHERE rejection_reason IS NOT NULL
GROUP BY codigo_atc
ORDER BY "Count", codigo_atc
"""

_REASON_COUNTS = TAGGED_ROWS_CTES + """
, counts AS (
    SELECT count(*) AS n_all, count(*) FILTER (WHERE rejection_reason IS NULL) AS n_clean,
        count(*) FILTER (WHERE rejection_reason = 'Invalid ATC Code') AS n1,
        count(*) FILTER (WHERE rejection_reason = 'Invalid Quantity') AS n2,
        count(*) FILTER (WHERE rejection_reason = 'Negative Sales') AS n3,
        count(*) FILTER (WHERE rejection_reason = 'Invalid Date Format') AS n4,
        count(*) FILTER (WHERE rejection_reason = 'Statistical Outlier (Z-Score > 3)') AS n5
    FROM tagged
), audit AS (
    SELECT list_filter([
        CASE WHEN n1 > 0 THEN 'Removed ' || n1 || ' records with invalid ATC codes.' END,
        CASE WHEN n2 > 0 THEN 'Removed ' || n2 || ' records with invalid quantity.' END,
        CASE WHEN n3 > 0 THEN 'Removed ' || n3 || ' records with negative sales (possible system error).' END,
        CASE WHEN n4 > 0 THEN 'Removed ' || n4 || ' records with invalid date format.' END,
        CASE WHEN n5 > 0 THEN 'Removed ' || n5 || ' records identified as statistical outliers.' END
    ], lambda x: x IS NOT NULL) AS audit_log, *
    FROM counts
)
"""

RUN_SUMMARY_SQL = _REASON_COUNTS + """
SELECT n_all AS initial_rows, n_clean AS final_rows, n_all - n_clean AS total_rejected,
    CASE WHEN n_all = 0 THEN 0.0 ELSE CAST(round(CAST(CAST((100.0 * n_clean / n_all) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) + 0.0 END AS retention_percentage,
    audit_log
FROM audit
"""

AUDIT_LOG_ENTRIES_SQL = _REASON_COUNTS + """
SELECT CAST(i - 1 AS INT) AS position, audit_log[i] AS entry
FROM audit, range(1, len(audit_log) + 1) t(i)
"""
