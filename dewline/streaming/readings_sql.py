"""DuckDB reference queries for the jobs in `readings`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES

STREAM_RAW_SOURCE = "SELECT * FROM sensor_messages"

STREAM_ENRICH_READINGS = f"""
    SELECT event_time, temperature, humidity, type_name AS device_type
    FROM {DECODED_MESSAGES} JOIN device_types ON device_type_id = id"""

STREAM_INGEST_ARCHIVE = f"""
    SELECT topic_partition, topic_offset, broker_time, device_type_id, event_time, temperature,
           humidity, event_time::DATE AS event_date
    FROM {DECODED_MESSAGES}
    WHERE device_type_id IS NOT NULL AND event_time IS NOT NULL"""

STREAM_DEDUPE_MESSAGES = f"""
    SELECT DISTINCT device_type_id, event_time, temperature, humidity
    FROM ({STREAM_INGEST_ARCHIVE})"""
