"""DuckDB reference queries for the jobs in `messages`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES

_VALIDATED_MESSAGES = f"""(
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                   WHEN NOT is_object THEN 'not_object'
                   WHEN device_type_id IS NULL THEN 'bad_id'
                   WHEN event_time IS NULL THEN 'bad_time'
                   WHEN id IS NULL THEN 'unknown_type'
                   ELSE 'accepted' END AS reason
    FROM {DECODED_MESSAGES} LEFT JOIN device_types ON device_type_id = id)"""

DECODE_READINGS = f"""
    SELECT topic_partition, topic_offset, device_type_id, event_time, temperature, humidity
    FROM {DECODED_MESSAGES}"""

MESSAGE_QUARANTINE = f"""
    SELECT topic_partition, topic_offset, broker_time, payload, reason
    FROM {_VALIDATED_MESSAGES}
    WHERE reason <> 'accepted'"""

MESSAGE_QUALITY_HOURLY = f"""
    SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
           count(*) FILTER (reason IN ('empty', 'not_object')) AS unreadable,
           count(*) FILTER (reason = 'bad_id') AS bad_id,
           count(*) FILTER (reason = 'bad_time') AS bad_time,
           count(*) FILTER (reason = 'unknown_type') AS unknown_type,
           count(*) FILTER (reason = 'accepted') AS accepted,
           count(*) FILTER (reason = 'accepted' AND temperature IS NULL) AS missing_temperature,
           count(*) FILTER (reason = 'accepted' AND humidity IS NULL) AS missing_humidity,
           count(*) FILTER (
               reason = 'accepted'
               AND (temperature NOT BETWEEN 18 AND 28 OR humidity NOT BETWEEN 30 AND 70)
           ) AS out_of_range
    FROM {_VALIDATED_MESSAGES}
    GROUP BY 1"""

PAYLOAD_FIELD_CENSUS = f"""
    WITH objects AS MATERIALIZED (FROM {DECODED_MESSAGES} WHERE is_object),
    fields AS (
        SELECT broker_time, field.key AS field_name, lower(arg_min(field.type, field.id)) AS kind
        FROM objects, json_each(payload) field
        GROUP BY topic_partition, topic_offset, broker_time, field_name)
    SELECT field_name,
           CASE WHEN kind = 'varchar' THEN 'string'
                WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
                ELSE kind END AS json_kind,
           count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
           field_name IN ('device_type_id', 'event_time', 'temperature', 'humidity') AS declared
    FROM fields
    GROUP BY 1, 2"""
