"""DuckDB reference query for the job in `sessions`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    enriched_readings_sql,
    watermark,
)

STREAM_REPORTING_SESSIONS = f"""
    WITH decoded AS {DECODED_MESSAGES},
    paused AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY device_type ORDER BY event_time)
                  > INTERVAL 5 MINUTE AS after_pause
        FROM {enriched_readings_sql("decoded")}),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_type ORDER BY event_time)
                  AS pauses
        FROM paused)
    SELECT device_type, min(event_time) AS first_time, max(event_time) AS last_time, {AGGREGATE_EXPRS}
    FROM numbered
    GROUP BY device_type, pauses
    HAVING last_time + INTERVAL 5 MINUTE <= {watermark("decoded")}"""
