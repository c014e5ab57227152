"""DuckDB SQL equivalents of the jobs in `alerts`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES, closed

STREAM_SILENCE_ALERTS = f"""
    WITH signs AS (
        SELECT device_type_id, broker_time FROM {DECODED_MESSAGES}
        UNION
        SELECT id, (SELECT min(broker_time) FROM sensor_messages) FROM device_types),
    pauses AS (
        SELECT device_type_id, broker_time AS silent_from,
               lead(broker_time) OVER (
                   PARTITION BY device_type_id ORDER BY broker_time) AS resumed_at,
               epoch_us(coalesce(resumed_at, (SELECT max(broker_time) FROM sensor_messages)))
               - epoch_us(broker_time) AS pause
        FROM signs)
    SELECT device_type_id, type_name AS device_type, silent_from, resumed_at,
           pause // 1000000 AS silent_seconds
    FROM pauses JOIN device_types ON device_type_id = id
    WHERE pause > 1800000000"""

STREAM_RANGE_ALERTS = f"""
    WITH decoded AS {DECODED_MESSAGES},
    windows AS {closed("decoded")},
    figures AS (
        SELECT device_type, window_start, 'temperature' AS measure, avg_temperature AS figure,
               18 AS low, 28 AS high
        FROM windows
        UNION ALL
        SELECT device_type, window_start, 'humidity', median_humidity, 30, 70 FROM windows),
    sided AS (
        SELECT *, CASE WHEN figure > high THEN 'high' WHEN figure < low THEN 'low' END AS side,
               lead(window_start) OVER series AS next_window,
               row_number() OVER series - row_number() OVER (
                   PARTITION BY device_type, measure, side ORDER BY window_start) AS run
        FROM figures
        WHERE figure IS NOT NULL
        WINDOW series AS (PARTITION BY device_type, measure ORDER BY window_start))
    SELECT device_type, measure, side, min(window_start) AS first_window,
           max(window_start) AS last_window, count(*) AS window_count,
           if(side = 'high', max(figure), min(figure)) AS peak,
           arg_max_null(next_window, window_start) AS cleared_at
    FROM sided
    WHERE side IS NOT NULL
    GROUP BY device_type, measure, side, run"""
