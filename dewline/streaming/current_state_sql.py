"""DuckDB reference queries for the jobs in `current_state`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    enriched_readings_sql,
)

STREAM_LATEST_READINGS = f"""
    SELECT device_type_id, device_type, event_time, temperature, humidity,
           count(*) OVER (PARTITION BY device_type_id) AS events_count
    FROM {enriched_readings_sql(DECODED_MESSAGES)}
    QUALIFY events_count = row_number() OVER (
        PARTITION BY device_type_id
        ORDER BY event_time, broker_time, topic_partition, topic_offset)"""

STREAM_WINDOW_UPSERT = f"""
    SELECT minute_start AS window_start, strftime(minute_start, '%H:%M') AS window_time,
           device_type, {AGGREGATE_EXPRS},
           count(DISTINCT broker_time::DATE) AS revisions, max(broker_time::DATE) AS last_delivery
    FROM {enriched_readings_sql(DECODED_MESSAGES)}
    GROUP BY minute_start, device_type"""
