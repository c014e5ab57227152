"""DuckDB SQL equivalents of the jobs in `storage`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    LOADED_TYPES,
    window_aggregates_sql,
    normalized_readings_sql,
)

WINDOW_BACKFILL = f"SELECT window_start::DATE AS window_date, * FROM {window_aggregates_sql(DECODED_MESSAGES)}"

RESTATE_AFTER_TYPE_LOADS = f"""
    WITH decoded AS {DECODED_MESSAGES}
    SELECT window_start, device_type,
           CASE WHEN o.events_count IS NULL THEN 'insert'
                WHEN n.events_count IS NULL THEN 'delete'
                ELSE 'update' END AS change_kind,
           n.avg_temperature, n.median_humidity, n.events_count
    FROM {window_aggregates_sql("decoded")} o
    FULL JOIN {window_aggregates_sql("decoded", LOADED_TYPES)} n USING (window_start, device_type)
    WHERE o.events_count IS DISTINCT FROM n.events_count
       OR o.avg_temperature IS DISTINCT FROM n.avg_temperature
       OR o.median_humidity IS DISTINCT FROM n.median_humidity"""

ARCHIVE_COMPACTION = f"""
    WITH combined AS (
        SELECT device_type_id, event_time, temperature, humidity FROM sensor_readings
        UNION ALL
        SELECT device_type_id, event_time, temperature, humidity FROM {DECODED_MESSAGES}),
    kept AS (
        SELECT device_type_id, event_time, count(*) AS copies
        FROM combined
        WHERE device_type_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY 1, 2, if(abs(temperature) < 1e12, temperature, NULL),
                 if(abs(humidity) < 1e12, humidity, NULL))
    SELECT event_time::DATE AS event_date, device_type_id, sum(copies)::BIGINT AS rows_in,
           count(*) AS rows_kept, min(event_time) AS first_time, max(event_time) AS last_time
    FROM kept
    GROUP BY 1, 2"""

RETENTION_DOWNSAMPLE = f"""
    SELECT device_type_id, window_start, if(is_old, 60, 1) AS window_minutes, events_count,
           avg_temperature, min_temperature, max_temperature, median_humidity
    FROM (
        SELECT device_type_id, event_time < TIMESTAMP '2025-03-31' AS is_old,
               if(event_time < TIMESTAMP '2025-03-31', date_trunc('hour', event_time), minute_start)
                   AS window_start, {AGGREGATE_EXPRS},
               min(t)::BIGINT / 1e6 AS min_temperature, max(t)::BIGINT / 1e6 AS max_temperature
        FROM {normalized_readings_sql("sensor_readings")}
        WHERE device_type_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY 1, 2, 3)"""
