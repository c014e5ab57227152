"""DuckDB reference query for the job in `type_refresh`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    TYPE_ENTRIES,
    normalized_readings_sql,
)

STREAM_TYPE_REFRESH = f"""
    WITH names AS (
        SELECT delivery_date, id, type_name
        FROM (SELECT DISTINCT broker_time::DATE AS delivery_date FROM sensor_messages)
        JOIN {TYPE_ENTRIES} ON coalesce(loaded_at, '-infinity') < delivery_date
        QUALIFY 1 = row_number() OVER (
            PARTITION BY delivery_date, id ORDER BY loaded_at DESC NULLS LAST, load_id DESC))
    SELECT delivery_date, type_name AS device_type, {AGGREGATE_EXPRS}
    FROM {normalized_readings_sql(DECODED_MESSAGES)} JOIN names ON device_type_id = id AND broker_time::DATE = delivery_date
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2"""
