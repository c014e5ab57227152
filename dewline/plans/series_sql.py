"""DuckDB SQL equivalents of the jobs in `series`."""

from dewline.operators.definitions_sql import (
    enriched_readings_sql,
    round_div_sql,
    rounded_mean_sql,
)
from dewline.plans.windows_sql import WINDOW_AGGREGATES


def _build_interpolation_sql(col_name: str) -> str:
    start = f"round({col_name} * 10)::HUGEINT"
    end = f"round(following.{col_name} * 10)::HUGEINT"
    tenths = round_div_sql(f"({start} * (distance - step) + {end} * step)", "distance")
    return f"{tenths}::BIGINT / 10::DOUBLE"


WINDOW_GAP_FILL = f"""
    WITH minutes AS (SELECT * EXCLUDE (window_time) FROM ({WINDOW_AGGREGATES})),
    pairs AS (
        SELECT *, lead(minutes) OVER in_time AS following,
               date_diff('minute', window_start, lead(window_start) OVER in_time) AS distance
        FROM minutes
        WINDOW in_time AS (PARTITION BY device_type ORDER BY window_start))
    SELECT *, false AS filled FROM minutes
    UNION ALL
    SELECT window_start + to_minutes(step), device_type,
           {_build_interpolation_sql("avg_temperature")}, {_build_interpolation_sql("median_humidity")}, 0, true
    FROM pairs JOIN range(1, 11) steps(step) ON step < distance AND distance <= 11"""

WINDOW_TREND = f"""
    WITH minutes AS (
        SELECT minute_start, device_type, count(*) AS n, sum(t) AS t_sum, count(t) AS t_count,
               {round_div_sql("sum(t)", "(count(t) * 100000)")}::BIGINT AS tenths
        FROM {enriched_readings_sql("sensor_readings")}
        GROUP BY 1, 2),
    hours AS (
        SELECT *, sum(n) OVER w AS hour_n, sum(t_sum) OVER w AS hour_sum,
               sum(t_count) OVER w AS hour_values
        FROM minutes
        WINDOW w AS (
            PARTITION BY device_type ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING))
    SELECT h.minute_start AS window_start, h.device_type, h.tenths / 10::DOUBLE AS avg_temperature,
           (h.tenths - m.tenths) / 10::DOUBLE AS minute_change,
           (h.tenths - d.tenths) / 10::DOUBLE AS day_change,
           hour_n::BIGINT AS hour_count,
           {rounded_mean_sql("hour_sum", "hour_values")} AS hour_avg_temperature
    FROM hours h
    LEFT JOIN minutes m
        ON m.device_type = h.device_type AND m.minute_start = h.minute_start - INTERVAL 1 MINUTE
    LEFT JOIN minutes d
        ON d.device_type = h.device_type AND d.minute_start = h.minute_start - INTERVAL 24 HOUR"""

HOTTEST_WINDOWS = f"""
    SELECT device_type, window_start::DATE AS window_date,
           row_number() OVER (
               PARTITION BY device_type, window_date ORDER BY avg_temperature DESC, window_start
           )::INT AS place,
           window_start, avg_temperature, median_humidity, events_count
    FROM ({WINDOW_AGGREGATES})
    WHERE avg_temperature IS NOT NULL
    QUALIFY place <= 3"""
