"""DuckDB SQL equivalents of the jobs in `windows`."""

from dewline.operators.definitions_sql import (
    AGGREGATE_EXPRS,
    window_aggregates_sql,
    enriched_readings_sql,
    percentile_sql,
)

ENRICH_READINGS = """
    SELECT event_time, temperature, humidity, type_name AS device_type
    FROM sensor_readings JOIN device_types ON device_type_id = id"""

WINDOW_AGGREGATES = f"SELECT * FROM {window_aggregates_sql('sensor_readings')}"

WINDOW_AGGREGATES_HOURLY = (
    f"SELECT * FROM {window_aggregates_sql('sensor_readings', unit='hour')}"
)

WINDOW_ROLLUP_LEVELS = f"""
    SELECT window_minutes,
           time_bucket(to_minutes(window_minutes), event_time, TIMESTAMP 'epoch') AS window_start,
           all_types, if(all_types, '*', device_type) AS device_type, {AGGREGATE_EXPRS}
    FROM {enriched_readings_sql("sensor_readings")},
         unnest([5, 60, 1440]) sizes(window_minutes), unnest([false, true]) scopes(all_types)
    GROUP BY 1, 2, 3, 4"""

TIME_OF_DAY_PROFILE = f"""
    SELECT device_type, hour_of_day, day_count, events_count, avg_temperature, median_humidity,
           low_temperature, high_temperature
    FROM (
        SELECT device_type, hour(event_time)::INT AS hour_of_day, {AGGREGATE_EXPRS},
               count(DISTINCT event_time::DATE) AS day_count,
               {percentile_sql("t", 10)}::BIGINT / 1e6 AS low_temperature,
               {percentile_sql("t", 90)}::BIGINT / 1e6 AS high_temperature
        FROM {enriched_readings_sql("sensor_readings")}
        GROUP BY 1, 2)"""
