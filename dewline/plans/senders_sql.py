"""DuckDB SQL equivalents of the jobs in `senders`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    enriched_readings_sql,
    percentile_sql,
)

SENDER_CLOCK_REPORT = f"""
    SELECT device_type_id, device_type, count(*) AS readings,
           {percentile_sql("lag_ms", 50)} AS median_lag_ms, {percentile_sql("lag_ms", 99)} AS p99_lag_ms,
           count(*) FILTER (lag_ms < 0) AS ahead_readings,
           greatest(-min(lag_ms), 0) AS most_ahead_ms,
           count(*) FILTER (lag_ms > epoch_ms(INTERVAL 30 DAY)) AS reset_readings
    FROM (
        SELECT *, floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms
        FROM {enriched_readings_sql(DECODED_MESSAGES)})
    GROUP BY 1, 2"""

RETRY_HORIZON_SWEEP = f"""
    WITH RECURSIVE arrivals AS (
        SELECT dense_rank() OVER (ORDER BY device_type_id, event_time, temperature, humidity)
                   AS reading,
               epoch_us(broker_time) AS arrival,
               max(epoch_us(broker_time)) OVER (
                   ORDER BY date_trunc('second', broker_time)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS clock
        FROM {DECODED_MESSAGES}
        WHERE device_type_id IS NOT NULL AND event_time IS NOT NULL),
    horizons AS (SELECT unnest([1, 10, 60, 600, 3600, 21600, 86400, 172800]) AS horizon_seconds),
    passed AS (
        SELECT horizon_seconds, reading, min(arrival) AS since FROM horizons, arrivals GROUP BY 1, 2
        UNION ALL
        SELECT horizon_seconds, reading, min(arrival) FROM passed JOIN arrivals USING (reading)
        WHERE clock - since >= horizon_seconds * 2000000::BIGINT
        GROUP BY 1, 2)
    SELECT horizon_seconds, retries, missed_retries,
           coalesce(missed_retries / nullif(retries, 0), 0) AS missed_share
    FROM (SELECT horizon_seconds, count(reading) - count(DISTINCT reading) AS missed_retries
          FROM horizons LEFT JOIN passed USING (horizon_seconds) GROUP BY 1),
         (SELECT count(*) - count(DISTINCT reading) AS retries FROM arrivals)"""

TYPE_AVAILABILITY = f"""
    WITH minutes AS (
        SELECT DISTINCT device_type_id, event_time::DATE AS event_date, minute_start
        FROM {enriched_readings_sql("sensor_readings")}),
    outages AS (
        SELECT *, lead(minute_start, 1, event_date + INTERVAL 1 DAY) OVER in_time AS resumed_at
        FROM minutes
        WINDOW in_time AS (PARTITION BY device_type_id, event_date ORDER BY minute_start)),
    active AS (
        SELECT device_type_id, event_date, count(*) AS reported,
               greatest(max(date_diff('minute', minute_start, resumed_at)) - 1,
                        date_diff('minute', event_date::TIMESTAMP, min(minute_start))) AS outage
        FROM outages
        GROUP BY 1, 2),
    dates AS (
        SELECT seen, lead(seen) OVER (ORDER BY seen) - seen AS distance
        FROM (SELECT DISTINCT event_time::DATE AS seen FROM sensor_readings WHERE seen NOT NULL)),
    expected AS (
        SELECT id AS device_type_id,
               seen + unnest(range(if(distance <= 32, distance, 1)))::INTEGER AS event_date
        FROM device_types, dates)
    SELECT device_type_id, event_date, coalesce(reported, 0) AS minutes_reported,
           minutes_reported / 1440 AS availability, coalesce(outage, 1440) AS longest_outage_minutes
    FROM expected LEFT JOIN active USING (device_type_id, event_date)"""
