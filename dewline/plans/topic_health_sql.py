"""DuckDB SQL equivalents of the jobs in `topic_health`."""

from dewline.operators.definitions_sql import DECODED_MESSAGES, percentile_sql

PARTITION_LAG = f"""
    WITH timed AS (
        SELECT topic_partition, broker_time,
               floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms,
               (epoch_us(broker_time) - lag(epoch_us(broker_time)) OVER in_order) // 1000 AS idle_ms
        FROM {DECODED_MESSAGES}
        WINDOW in_order AS (PARTITION BY topic_partition ORDER BY broker_time, topic_offset))
    SELECT topic_partition, date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
           {percentile_sql("lag_ms", 50)} AS median_lag_ms, {percentile_sql("lag_ms", 95)} AS p95_lag_ms,
           max(idle_ms) AS longest_idle_ms
    FROM timed
    GROUP BY 1, 2"""

OFFSET_GAPS = """
    SELECT topic_partition, topic_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
           next_offset - topic_offset - 1 AS missing_count, broker_time AS time_before, time_after
    FROM (
        SELECT *, lead(topic_offset) OVER in_order AS next_offset,
               lead(broker_time) OVER in_order AS time_after
        FROM sensor_messages
        WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset))
    WHERE next_offset - topic_offset > 1"""

WINDOW_CLOSE_LATENCY = f"""
    WITH decoded AS {DECODED_MESSAGES},
    windows AS (
        SELECT date_trunc('minute', event_time) AS window_start, count(*) AS events_count
        FROM decoded JOIN device_types ON device_type_id = id
        WHERE event_time IS NOT NULL
        GROUP BY 1),
    passes AS (
        SELECT window_start, events_count, p.topic_partition,
               floor((epoch_us(min(broker_time)) - epoch_us(window_start)) / 1000)::BIGINT - 60000
                   AS wait
        FROM windows CROSS JOIN (SELECT DISTINCT topic_partition FROM sensor_messages) p
        LEFT JOIN decoded d ON d.topic_partition = p.topic_partition
                           AND event_time >= window_start + INTERVAL 62 SECOND
        GROUP BY 1, 2, 3)
    SELECT window_start, events_count, min(wait) AS first_wait_ms,
           if(count(wait) = count(*), max(wait), NULL) AS all_wait_ms,
           count(*) - count(wait) AS stalled_partitions,
           first(topic_partition ORDER BY wait DESC NULLS FIRST, topic_partition)
               AS slowest_partition
    FROM passes
    GROUP BY 1, 2"""
