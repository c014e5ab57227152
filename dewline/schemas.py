"""Explicit schemas and column groups. The library never uses schema inference."""

MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, broker_time timestamp, payload string"
)
READING_SCHEMA = (
    "device_type_id bigint, event_time timestamp, temperature double, humidity double"
)
DEVICE_TYPE_SCHEMA = "id bigint, type_name string"
TYPE_LOAD_SCHEMA = "load_id bigint, loaded_at timestamp, id bigint, type_name string"

READING_PAYLOAD_SCHEMA = (
    "device_type_id bigint, event_time string, temperature double, humidity double"
)
AGGREGATE_PAYLOAD_SCHEMA = "window_time string, device_type string, avg_temperature double, median_humidity double"
AGGREGATE_SCHEMA = (
    f"window_start timestamp, {AGGREGATE_PAYLOAD_SCHEMA}, events_count bigint"
)

MEASURES = ("temperature", "humidity")
READING_FIELDS = ("device_type_id", "event_time", *MEASURES)
MESSAGE_KEY = ("topic_partition", "topic_offset")
ARRIVAL_ORDER = ("broker_time", *MESSAGE_KEY)
LOAD_KEY = ("loaded_at", "load_id")
WINDOW_KEY = ("window_start", "device_type")
METRIC_COLUMNS = ("avg_temperature", "median_humidity", "events_count")
AGGREGATE_COLUMNS = ("window_start", "window_time", "device_type", *METRIC_COLUMNS)
