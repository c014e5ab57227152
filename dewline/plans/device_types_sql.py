"""DuckDB reference queries for the jobs in `device_types`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    LOAD_STATUSES,
    LOADED_TYPES,
    TYPE_ENTRIES,
)

DEVICE_TYPES_UPSERT = f"SELECT * FROM {LOADED_TYPES}"

DIMENSION_LISTING = f"{DEVICE_TYPES_UPSERT} ORDER BY id"

DATABASE_DIMENSION_SYNC = f"""
    SELECT *, row_number() OVER (ORDER BY id) AS list_position FROM {LOADED_TYPES}"""

DIMENSION_SUMMARY = """
    SELECT count(*) AS type_count,
           coalesce(string_agg(id || ' ' || type_name, ', ' ORDER BY id), '') AS listing
    FROM device_types"""

DEVICE_TYPE_LOAD_AUDIT = f"""
    WITH entries AS (
        SELECT *, lag(type_name) OVER (
                      PARTITION BY id ORDER BY loaded_at NULLS FIRST, load_id) AS previous_name
        FROM {TYPE_ENTRIES})
    SELECT loaded_at, load_id, status, row_count,
           count(id) FILTER (previous_name IS NULL) AS inserted,
           count(id) FILTER (previous_name <> type_name) AS renamed,
           count(id) FILTER (previous_name = type_name) AS unchanged
    FROM {LOAD_STATUSES} LEFT JOIN entries USING (loaded_at, load_id)
    GROUP BY 1, 2, 3, 4"""

DEVICE_TYPE_HISTORY = f"""
    WITH in_force AS (
        FROM {TYPE_ENTRIES}
        QUALIFY row_number() OVER (PARTITION BY id, loaded_at ORDER BY load_id DESC) = 1),
    changes AS (
        FROM in_force
        QUALIFY type_name IS DISTINCT FROM
                lag(type_name) OVER (PARTITION BY id ORDER BY loaded_at NULLS FIRST))
    SELECT id, row_number() OVER in_time AS version_number, type_name, loaded_at AS valid_from,
           lead(loaded_at) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY id ORDER BY loaded_at NULLS FIRST)"""

ENRICH_AS_OF_ARRIVAL = f"""
    SELECT topic_partition, topic_offset, device_type_id, event_time, temperature, humidity,
           type_name AS device_type
    FROM {DECODED_MESSAGES} JOIN ({DEVICE_TYPE_HISTORY})
        ON device_type_id = id
       AND broker_time >= coalesce(valid_from, '-infinity')
       AND broker_time < coalesce(valid_to, 'infinity')"""

UNKNOWN_TYPE_REPORT = f"""
    SELECT device_type_id, count(*) AS messages, min(broker_time) AS first_seen,
           max(broker_time) AS last_seen,
           count(DISTINCT date_trunc('minute', event_time)) AS minutes_affected,
           any_value(type_name) AS pending_name
    FROM {DECODED_MESSAGES} LEFT JOIN {LOADED_TYPES} ON device_type_id = id
    WHERE device_type_id IS NOT NULL AND device_type_id NOT IN (SELECT id FROM device_types)
    GROUP BY 1"""
