"""DuckDB reference queries for the jobs in `window_runs`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    LOADED_TYPES,
    closed,
    watermark,
)
from dewline.plans.outputs_sql import REPORT_LINE_EXPR, PAYLOAD_EXPR

_RESTART_TIMESTAMP = "TIMESTAMP '2025-04-04 12:00:30'"


def _build_on_time_readings_sql(delivery_expr: str) -> str:
    """Build a subquery for readings whose window was not already closed by earlier deliveries."""
    return f"""(
        WITH delivered AS (SELECT *, {delivery_expr} AS delivery FROM {DECODED_MESSAGES}),
        marks AS (
            SELECT delivery, max(max(event_time)) OVER earlier - INTERVAL 2 SECOND AS mark
            FROM delivered
            GROUP BY delivery
            WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        FROM delivered JOIN marks USING (delivery)
        WHERE mark IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > mark)"""


SENSOR_WINDOW_JOB = f"""
    WITH decoded AS {DECODED_MESSAGES}
    SELECT *, {PAYLOAD_EXPR} AS payload, {REPORT_LINE_EXPR} AS line FROM {closed("decoded", LOADED_TYPES)}"""

PUBLISH_AND_AGGREGATE_JOB = f"SELECT * FROM {closed('sensor_readings', LOADED_TYPES)}"

STREAM_LATE_DATA = f"""
    WITH counted AS {_build_on_time_readings_sql("broker_time::DATE")} SELECT * FROM {closed("counted")}"""

STREAM_RESTART_RECOVERY = f"""
    WITH counted AS {_build_on_time_readings_sql(f"broker_time >= {_RESTART_TIMESTAMP}")},
    first_run AS (FROM counted WHERE broker_time < {_RESTART_TIMESTAMP})
    SELECT *, if(window_start + INTERVAL 1 MINUTE <= {watermark("first_run")}, 1, 2) AS run_number
    FROM {closed("counted")}"""

STREAM_START_AT_LATEST = f"""
    WITH arrived AS (FROM {DECODED_MESSAGES} WHERE broker_time >= TIMESTAMP '2025-04-03 12:00:30')
    SELECT * FROM {closed("arrived")}"""
