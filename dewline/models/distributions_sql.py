"""DuckDB SQL reference queries for the jobs in `distributions`."""

from dewline.operators.definitions_sql import (
    normalized_readings_sql,
    middle_sum,
    enriched_readings_sql,
)

ROBUST_OUTLIERS = f"""
    WITH taken AS (
        SELECT *, event_time::DATE AS event_date
        FROM {enriched_readings_sql("sensor_readings")} WHERE t IS NOT NULL),
    medians AS (
        SELECT device_type_id, event_date, {middle_sum("t")} AS median_x2 FROM taken GROUP BY 1, 2),
    distances AS (
        SELECT *, abs(2 * t - median_x2) AS distance_x2
        FROM taken JOIN medians USING (device_type_id, event_date)),
    mads AS (
        SELECT device_type_id, event_date, {middle_sum("distance_x2")} AS mad_x4
        FROM distances GROUP BY 1, 2)
    SELECT device_type_id, event_time, temperature, median_x2::BIGINT / 2e6 AS day_median,
           mad_x4::BIGINT / 4e6 AS day_mad
    FROM distances JOIN mads USING (device_type_id, event_date)
    WHERE mad_x4 > 0 AND 2 * distance_x2 > 5 * mad_x4"""

DAILY_DISTRIBUTION_DRIFT = f"""
    WITH sides AS (
        SELECT device_type_id, event_time::DATE + days_on AS event_date, days_on, h
        FROM {enriched_readings_sql("sensor_readings")}, unnest([0, 1]) shifts(days_on)
        WHERE h IS NOT NULL),
    curves AS (
        SELECT device_type_id, event_date,
               sum(1 - days_on) OVER both_days AS day_values,
               sum(days_on) OVER both_days AS previous_values,
               sum(1 - days_on) OVER at_or_below AS day_below,
               sum(days_on) OVER at_or_below AS previous_below
        FROM sides
        WINDOW both_days AS (PARTITION BY device_type_id, event_date),
               at_or_below AS (PARTITION BY device_type_id, event_date ORDER BY h))
    SELECT device_type_id, event_date, day_values::BIGINT AS day_values,
           previous_values::BIGINT AS previous_values,
           max(abs(day_below / day_values - previous_below / previous_values)) AS distance
    FROM curves
    WHERE day_values > 0 AND previous_values > 0
    GROUP BY 1, 2, 3, 4"""

APPROX_FREQUENT_VALUES = f"""
    SELECT device_type_id,
           row_number() OVER (PARTITION BY device_type_id ORDER BY count(*) DESC, t)::INT AS place,
           t::BIGINT / 1e6 AS temperature, count(*) AS estimated_count,
           sum(count(*)) OVER (PARTITION BY device_type_id)::BIGINT AS value_count
    FROM {normalized_readings_sql("sensor_readings")} JOIN device_types ON device_type_id = id
    WHERE t IS NOT NULL
    GROUP BY device_type_id, t
    QUALIFY place <= 5"""
