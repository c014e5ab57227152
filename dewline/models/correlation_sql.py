"""DuckDB SQL equivalent of the job in `correlation`."""

from dewline.operators.definitions_sql import middle_sum, enriched_readings_sql

TYPE_PAIR_CORRELATION = f"""
    WITH series AS (
        SELECT device_type_id AS id, date_trunc('hour', event_time) AS hour_start,
               {middle_sum("t")}::BIGINT / 2e6 AS level
        FROM {enriched_readings_sql("sensor_readings")}
        WHERE temperature BETWEEN -50 AND 60
        GROUP BY 1, 2)
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared_hours,
           CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
                THEN corr(a.level, b.level) END AS correlation
    FROM series a JOIN series b ON a.hour_start = b.hour_start AND a.id < b.id
    GROUP BY 1, 2
    HAVING count(*) >= 24"""
