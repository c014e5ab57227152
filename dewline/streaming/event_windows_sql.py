"""DuckDB reference query for the job in `event_windows`."""

from dewline.operators.definitions_sql import (
    DECODED_MESSAGES,
    AGGREGATE_EXPRS,
    enriched_readings_sql,
    watermark,
)

STREAM_SLIDING_WINDOWS = f"""
    WITH decoded AS {DECODED_MESSAGES}
    SELECT minute_start - to_minutes(back) AS window_start,
           minute_start + to_minutes(5 - back) AS window_end, device_type, {AGGREGATE_EXPRS}
    FROM {enriched_readings_sql("decoded")}, range(5) steps(back)
    WHERE window_end <= {watermark("decoded")}
    GROUP BY 1, 2, 3"""
