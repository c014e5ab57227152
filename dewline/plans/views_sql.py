"""DuckDB SQL equivalent of the job in `views`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES, window_aggregates_sql

SQL_STAGE_VIEWS = f"""
    WITH decoded AS {DECODED_MESSAGES}
    SELECT 'decoded' AS stage, count(*) AS row_count, count(event_time) AS timed_readings
    FROM decoded
    UNION ALL
    SELECT 'types', count(*), NULL FROM device_types
    UNION ALL
    SELECT 'enriched', count(*), count(event_time)
    FROM decoded JOIN device_types ON device_type_id = id
    UNION ALL
    SELECT 'aggregates', count(*), coalesce(sum(events_count), 0)::BIGINT
    FROM {window_aggregates_sql("decoded")}"""
