"""DuckDB SQL equivalent of the job in `anomalies`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES

STREAM_ANOMALY_SCORES = f"""
    WITH models AS (
        SELECT device_type_id, avg(temperature) AS t_mean, stddev_pop(temperature) AS t_spread,
               avg(humidity) AS h_mean, stddev_pop(humidity) AS h_spread,
               corr(temperature, humidity) AS r
        FROM sensor_readings
        WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
        GROUP BY 1
        HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1 AND count(DISTINCT humidity) > 1
           AND r * r <= 0.999),
    standardised AS (
        SELECT *, (temperature - t_mean) / t_spread AS x, (humidity - h_mean) / h_spread AS y
        FROM {DECODED_MESSAGES} LEFT JOIN models USING (device_type_id)
        WHERE device_type_id IN (SELECT id FROM device_types)
          AND temperature IS NOT NULL AND humidity IS NOT NULL)
    SELECT topic_partition, topic_offset, device_type_id, temperature, humidity,
           (x * x - 2 * r * x * y + y * y) / (1 - r * r) AS score, score > 13.82 AS anomalous
    FROM standardised"""
