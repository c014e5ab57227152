"""DuckDB SQL equivalents of the jobs in `totals`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    normalized_readings_sql,
    rounded_mean_sql,
)

READING_TOTALS = f"""
    SELECT count(*) AS total,
           coalesce(sum(t) / 1e6, 0) AS sum_temperature, coalesce(sum(h) / 1e6, 0) AS sum_humidity,
           coalesce(avg(t) / 1e6, 0) AS avg_temperature, coalesce(avg(h) / 1e6, 0) AS avg_humidity
    FROM {normalized_readings_sql("sensor_readings")}"""

TYPE_COUNTS = """
    SELECT id AS device_type_id, type_name AS device_type, count(r.device_type_id) AS events_count
    FROM device_types LEFT JOIN sensor_readings r ON r.device_type_id = id
    GROUP BY 1, 2"""

READING_SUMMARY_LINE = f"""
    SELECT *, printf(
               'за 0 секунд отправил %d событий, темп около %.1f, '
               || 'влажность около %.1f, по типам %s',
               total, avg_temperature, avg_humidity, by_type) AS line
    FROM (
        SELECT count(*) AS total,
               coalesce({rounded_mean_sql("sum(t)", "count(t)")}, 0) AS avg_temperature,
               coalesce({rounded_mean_sql("sum(h)", "count(h)")}, 0) AS avg_humidity,
               (SELECT coalesce(string_agg(
                           'id' || device_type_id || ' ' || events_count, ' '
                           ORDER BY device_type_id), '')
                FROM ({TYPE_COUNTS})) AS by_type
        FROM {normalized_readings_sql("sensor_readings")})"""

SUMMARY_EVERY_TEN_READINGS = f"""
    WITH running AS (
        SELECT device_type_id, count(*) OVER so_far AS total, count(*) OVER () AS final_total,
               (epoch_us(broker_time) - epoch_us(min(broker_time) OVER ())) // 1000000 AS elapsed,
               sum(t) OVER so_far AS t_sum, count(t) OVER so_far AS t_count,
               sum(h) OVER so_far AS h_sum, count(h) OVER so_far AS h_count
        FROM {normalized_readings_sql(DECODED_MESSAGES)}
        WHERE device_type_id IN (SELECT id FROM device_types)
        WINDOW so_far AS (ORDER BY broker_time, topic_partition, topic_offset)),
    reports AS (FROM running WHERE total % 10 = 0 OR total = final_total),
    per_type AS (
        SELECT device_type_id, total,
               row_number() OVER (PARTITION BY device_type_id ORDER BY total) AS n
        FROM running),
    listings AS (
        SELECT wanted.total,
               string_agg('id' || id || ' ' || coalesce(n, 0), ' ' ORDER BY id) AS by_type
        FROM (SELECT total, id FROM reports, device_types) wanted
        ASOF LEFT JOIN per_type ON id = device_type_id AND wanted.total >= per_type.total
        GROUP BY 1)
    SELECT total, elapsed AS elapsed_seconds,
           coalesce({rounded_mean_sql("t_sum", "t_count")}, 0) AS avg_temperature,
           coalesce({rounded_mean_sql("h_sum", "h_count")}, 0) AS avg_humidity, by_type
    FROM reports JOIN listings USING (total)"""
