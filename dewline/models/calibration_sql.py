"""DuckDB SQL equivalent of the job in `calibration`."""

from dewline.operators.definitions_sql import middle_sum, enriched_readings_sql

CALIBRATION_DRIFT = f"""
    WITH series AS (
        SELECT device_type_id, event_time::DATE AS day, hour(event_time) AS hour_of_day,
               {middle_sum("t")}::BIGINT AS level
        FROM {enriched_readings_sql("sensor_readings")}
        WHERE temperature BETWEEN -50 AND 60
        GROUP BY 1, 2, 3),
    slopes AS (
        SELECT a.device_type_id, (a.level - b.level) / 2e6 / (a.day - b.day) AS slope
        FROM series a LEFT JOIN series b
          ON a.device_type_id = b.device_type_id
         AND a.hour_of_day = b.hour_of_day AND a.day > b.day)
    SELECT device_type_id, count(slope) AS pair_count, count(*) FILTER (slope > 0) AS rising_pairs,
           count(*) FILTER (slope < 0) AS falling_pairs, median(slope) AS drift_per_day
    FROM slopes
    GROUP BY 1"""
