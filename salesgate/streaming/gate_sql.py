"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs in ``gate``."""

from __future__ import annotations

from salesgate.plans.quality_sql import TAGGED_ROWS_CTES

_GATED = TAGGED_ROWS_CTES + """
, gated AS (
    SELECT upload_id, pos_id, received_at, fecha_raw, fecha, anio, mes, hora, dia_semana, codigo_atc,
        cantidad_raw, cantidad_vendida, row_reason AS rejection_reason
    FROM row_tagged
)
"""

STREAM_QUALITY_GATE_SQL = _GATED + "SELECT * FROM gated"

STREAM_DAILY_CODE_TOTALS_SQL = _GATED + """
SELECT fecha, codigo_atc,
    sum(cantidad_vendida) FILTER (WHERE CAST(received_at AS DATE) - fecha <= 7) AS total_quantity,
    count(*) FILTER (WHERE CAST(received_at AS DATE) - fecha <= 7) AS on_time_rows,
    count(*) FILTER (WHERE CAST(received_at AS DATE) - fecha > 7) AS late_rows
FROM gated WHERE rejection_reason IS NULL GROUP BY ALL
"""

STREAM_REJECTIONS_HOURLY_SQL = _GATED + """
SELECT date_trunc('hour', received_at) AS window_start, rejection_reason, count(*) AS rejected_rows,
    count(DISTINCT pos_id) AS pos_count
FROM gated WHERE rejection_reason IS NOT NULL GROUP BY ALL
"""

STREAM_LATE_ROWS_BY_POS_SQL = _GATED + """
, delayed AS (
    SELECT *, CAST(received_at AS DATE) - fecha AS delay FROM gated WHERE rejection_reason IS NULL
)
SELECT pos_id, count(*) AS clean_rows, count(*) FILTER (WHERE delay > 7) AS late_rows,
    CAST(max(delay) FILTER (WHERE delay > 7) AS INT) AS max_delay_days,
    max(received_at) FILTER (WHERE delay > 7) AS last_late_received_at
FROM delayed GROUP BY ALL
"""

STREAM_POS_UPLOAD_SESSIONS_SQL = """
WITH t AS (
    SELECT pos_id, received_at, upload_id FROM pos_sales_wide
), d AS (
    SELECT pos_id, received_at,
        CASE WHEN lag(received_at) OVER (PARTITION BY pos_id ORDER BY received_at) IS NULL
            OR received_at - lag(received_at) OVER (PARTITION BY pos_id ORDER BY received_at) > INTERVAL 72 HOUR
            THEN 1 ELSE 0 END AS new
    FROM (SELECT DISTINCT pos_id, received_at FROM t)
), s AS (
    SELECT pos_id, received_at, sum(new) OVER (PARTITION BY pos_id ORDER BY received_at) AS session FROM d
)
SELECT t.pos_id, min(t.received_at) AS session_start, max(t.received_at) AS session_end,
    count(DISTINCT t.upload_id) AS uploads, count(*) AS lines
FROM t JOIN s USING (pos_id, received_at)
GROUP BY t.pos_id, s.session
"""

STREAM_LATEST_DAILY_TOTALS_SQL = _GATED + """
, per_upload AS (
    SELECT pos_id, fecha, codigo_atc, upload_id, received_at, sum(cantidad_vendida) AS total_quantity,
        count(*) AS row_count
    FROM gated WHERE rejection_reason IS NULL GROUP BY ALL
)
SELECT pos_id, fecha, codigo_atc, upload_id AS latest_upload_id, total_quantity, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY pos_id, fecha, codigo_atc
        ORDER BY received_at DESC, upload_id DESC) AS rn
    FROM per_upload
) WHERE rn = 1
"""
