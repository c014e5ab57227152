"""DuckDB reference queries for the jobs in `outputs`."""

from dewline.plans.windows_sql import WINDOW_AGGREGATES

PAYLOAD_EXPR = """
    '{"window_time":"' || window_time || '","device_type":' || to_json(device_type)
    || ',"avg_temperature":' || coalesce(printf('%.1f', avg_temperature), 'null')
    || ',"median_humidity":' || coalesce(printf('%.1f', median_humidity), 'null') || '}'"""

REPORT_LINE_EXPR = """
    printf('окно %s тип %s событий %d средняя темп %.1f медиана влажн %.1f',
           window_time, device_type, events_count, avg_temperature, median_humidity)"""

AGGREGATE_MESSAGES = f"""
    SELECT window_start, device_type, {PAYLOAD_EXPR} AS payload FROM ({WINDOW_AGGREGATES})"""

REPORT_LINES = f"SELECT window_start, device_type, {REPORT_LINE_EXPR} AS line FROM ({WINDOW_AGGREGATES})"
