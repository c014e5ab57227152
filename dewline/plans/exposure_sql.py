"""DuckDB reference query for the job in `exposure`."""

from dewline.operators.definitions_sql import enriched_readings_sql

DAILY_CLIMATE_EXPOSURE = f"""
    WITH vapour AS (
        SELECT *, CASE WHEN humidity > 0 AND humidity <= 100
                       THEN humidity / 100 * exp(17.62 * temperature / (243.12 + temperature))
                  END AS pressure
        FROM {enriched_readings_sql("sensor_readings")}
        WHERE temperature BETWEEN -50 AND 60),
    minutes AS (
        SELECT device_type_id, minute_start, avg(t) / 1e6 AS mean,
               avg(temperature - 243.12 * ln(pressure) / (17.62 - ln(pressure))) AS margin
        FROM vapour
        GROUP BY 1, 2)
    SELECT device_type_id, minute_start::DATE AS event_date, count(*) AS minutes_measured,
           count(*) FILTER (mean < 18) AS minutes_too_cold,
           count(*) FILTER (mean > 28) AS minutes_too_warm,
           10000 / -ln(avg(exp(-10000 / (mean + 273.15)))) - 273.15 AS mean_kinetic_temperature,
           min(margin) AS least_dew_margin
    FROM minutes
    GROUP BY 1, 2"""
