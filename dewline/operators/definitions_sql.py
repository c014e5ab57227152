"""DuckDB SQL equivalents of the operators, used to build the jobs' reference queries.

The `*_sql` modules define each job's expected output in plain, single-node SQL. Only the tests run
them, comparing their results with the jobs' using views named after the input tables.
"""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_TIMESTAMP_PATTERN = (
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}'"
)


def micros(measure: str) -> str:
    """Return SQL converting a measure to integer millionths, or null if it is invalid."""
    as_decimal = f"TRY_CAST({measure}::VARCHAR AS DECIMAL(30, 17))"
    return f"CASE WHEN abs({measure}) < 1e12 THEN (round({as_decimal}, 6) * 1000000)::HUGEINT END"


def round_div_sql(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounding half away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def rounded_mean_sql(micro_sum: str, count: str) -> str:
    """Return SQL for the mean, rounded to one decimal place, from a sum in millionths."""
    return f"({round_div_sql(micro_sum, f'({count} * 100000)')}::BIGINT / 10::DOUBLE)"


def value_at_rank_sql(value: str, rank: str) -> str:
    """Return SQL for the group's value at the given 1-based rank."""
    return f"list_sort(list({value}), 'ASC', 'NULLS LAST')[{rank}]"


def middle_sum(value: str) -> str:
    """Return SQL for twice the group's median."""
    lower_rank = f"(count({value}) + 1) // 2"
    upper_rank = f"count({value}) // 2 + 1"
    return f"({value_at_rank_sql(value, lower_rank)} + {value_at_rank_sql(value, upper_rank)})"


def percentile_sql(value: str, percent: int) -> str:
    """Return SQL for the group's nearest-rank percentile."""
    return value_at_rank_sql(value, f"(count({value}) * {percent} + 99) // 100")


def normalized_readings_sql(readings: str) -> str:
    """Return SQL adding `minute_start`, and valid temperature `t` and humidity `h` in millionths."""
    return f"""(
        SELECT *, date_trunc('minute', event_time) AS minute_start,
               {micros("temperature")} AS t, {micros("humidity")} AS h
        FROM {readings})"""


def enriched_readings_sql(readings: str, device_types: str = "device_types") -> str:
    """Return SQL for normalized readings with an event time and known type, adding the type name."""
    return f"""(
        SELECT r.*, d.type_name AS device_type
        FROM {normalized_readings_sql(readings)} r JOIN {device_types} d ON r.device_type_id = d.id
        WHERE event_time IS NOT NULL)"""


def window_aggregates_sql(
    readings: str, device_types: str = "device_types", unit: str = "minute"
) -> str:
    """Return SQL aggregating readings by type name and tumbling window of one `unit`."""
    return f"""(
        SELECT date_trunc('{unit}', event_time) AS window_start,
               strftime(window_start, '%H:%M') AS window_time, device_type, {AGGREGATE_EXPRS}
        FROM {enriched_readings_sql(readings, device_types)}
        GROUP BY window_start, device_type)"""


def watermark(readings: str) -> str:
    """Return SQL for the watermark after all readings are processed."""
    return f"(SELECT max(event_time) - INTERVAL 2 SECOND FROM {readings})"


def closed(readings: str, device_types: str = "device_types") -> str:
    """Return SQL for the aggregates of minute windows closed by the readings' final watermark."""
    return f"""(
        FROM {window_aggregates_sql(readings, device_types)}
        WHERE window_start + INTERVAL 1 MINUTE <= {watermark(readings)})"""


def _parse_measure_sql(text: str) -> str:
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, {_NUMBER_PATTERN}) AND abs({number}) < 1e12, {number}, NULL)"


AGGREGATE_EXPRS = f"""
    {rounded_mean_sql("sum(t)", "count(t)")} AS avg_temperature,
    {rounded_mean_sql(middle_sum("h"), "2")} AS median_humidity,
    count(*) AS events_count"""

# DuckDB accepts trailing commas, NaN and Infinity, so reject them explicitly outside JSON strings.
DECODED_MESSAGES = rf"""(
    WITH unquoted AS (
        SELECT *, regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS outline
        FROM sensor_messages),
    objects AS (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(outline, '^\s*\{{')
                        AND NOT regexp_matches(outline, '(?i),\s*[\]}}]|nan|inf')
                       THEN payload END AS object
        FROM unquoted),
    texts AS (
        SELECT *, object ->> 'device_type_id' AS id_text, object ->> 'event_time' AS time_text,
               object ->> 'temperature' AS temperature_text, object ->> 'humidity' AS humidity_text
        FROM objects)
    SELECT topic_partition, topic_offset, broker_time, payload, object IS NOT NULL AS is_object,
           CASE WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(id_text) AS BIGINT) END AS device_type_id,
           CASE WHEN regexp_full_match(time_text, {_TIMESTAMP_PATTERN}) AND time_text NOT LIKE '0000%'
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time,
           {_parse_measure_sql("temperature_text")} AS temperature,
           {_parse_measure_sql("humidity_text")} AS humidity
    FROM texts)"""

LOAD_STATUSES = """(
    SELECT loaded_at, load_id,
           CASE WHEN count(id) < count(*) THEN 'null_id'
                WHEN count(type_name) < count(*) THEN 'null_name'
                WHEN count(DISTINCT id) < count(*) THEN 'repeated_id'
                ELSE 'accepted' END AS status,
           count(*) AS row_count
    FROM device_type_loads
    GROUP BY loaded_at, load_id)"""

TYPE_ENTRIES = f"""(
    SELECT id, type_name, loaded_at, load_id
    FROM device_type_loads JOIN {LOAD_STATUSES} USING (loaded_at, load_id)
    WHERE status = 'accepted'
    UNION ALL
    SELECT id, type_name, NULL, NULL FROM device_types)"""

LOADED_TYPES = f"""(
    SELECT id, type_name FROM {TYPE_ENTRIES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, load_id DESC))"""
