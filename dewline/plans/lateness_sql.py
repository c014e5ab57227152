"""DuckDB reference queries for the jobs in `lateness`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    enriched_readings_sql,
)

_WITH_MAX_EVENT_TIME = f"""(
    SELECT *, max(event_time) OVER (
                  ORDER BY broker_time, topic_partition, topic_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM {DECODED_MESSAGES})"""

_ARRIVALS = f"""(
    SELECT *, coalesce(epoch_ms(newest_seen) - epoch_ms(minute_start) - 60000, -1) AS overdue_ms
    FROM {enriched_readings_sql(_WITH_MAX_EVENT_TIME)})"""

LATE_READINGS = f"""
    SELECT topic_partition, topic_offset, device_type, event_time,
           newest_seen - INTERVAL 2 SECOND AS watermark, overdue_ms - 2000 AS late_by_ms
    FROM {_ARRIVALS}
    WHERE overdue_ms >= 2000"""

WATERMARK_DELAY_SWEEP = f"""
    WITH delays AS (SELECT unnest([0, 2, 5, 10, 30, 60, 300, 3600]) AS delay_seconds),
    losses AS (
        SELECT delay_seconds, count(*) AS n,
               count(*) FILTER (overdue_ms >= delay_seconds * 1000) AS late
        FROM {_ARRIVALS}, delays
        GROUP BY delay_seconds, minute_start, device_type)
    SELECT delay_seconds, coalesce(sum(n), 0)::BIGINT AS readings,
           coalesce(sum(late), 0)::BIGINT AS late_count,
           coalesce(sum(late) / sum(n), 0) AS late_share,
           count(*) FILTER (late > 0) AS affected_groups, count(*) FILTER (late = n) AS lost_groups
    FROM delays LEFT JOIN losses USING (delay_seconds)
    GROUP BY 1"""

LIVE_BACKFILL_RECONCILE = f"""
    WITH arrivals AS {_ARRIVALS},
    f AS (SELECT minute_start, device_type, {AGGREGATE_EXPRS} FROM arrivals GROUP BY 1, 2),
    l AS (
        SELECT minute_start, device_type, {AGGREGATE_EXPRS}
        FROM arrivals WHERE overdue_ms < 2000 GROUP BY 1, 2)
    SELECT minute_start AS window_start, device_type,
           CASE WHEN l.events_count IS NULL THEN 'missing'
                WHEN l.avg_temperature IS DISTINCT FROM f.avg_temperature
                  OR l.median_humidity IS DISTINCT FROM f.median_humidity THEN 'changed'
                ELSE 'count_only' END AS status,
           coalesce(l.events_count, 0) AS live_count, f.events_count AS full_count,
           l.avg_temperature AS live_avg_temperature, f.avg_temperature AS full_avg_temperature,
           l.median_humidity AS live_median_humidity, f.median_humidity AS full_median_humidity
    FROM f LEFT JOIN l USING (minute_start, device_type)
    WHERE live_count < full_count"""
