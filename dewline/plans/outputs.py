"""Write readings and aggregates as messages and report lines, and consume published messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.clock import DAY, floor_time, add_micros
from dewline.functions.texts import (
    REPORT_LINE_TEMPLATE,
    WINDOW_LABEL_FORMAT,
    aggregate_payload,
    reading_payload,
    format_report_line,
)
from dewline.plans.windows import window_aggregates
from dewline.schemas import WINDOW_KEY
from dewline.sources.folders import materialize, new_work_path
from dewline.sources.lines import print_lines, write_lines
from dewline.sources.tables import Tables
from dewline.sources.topics import FolderTopic, Topic


def publish_readings(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish every archived reading as a JSON message, and return the topic's parsed contents."""
    topic = topic or FolderTopic(new_work_path(spark, "readings-topic"))
    readings_df = Tables(spark, data_dir).readings(spread=True)
    topic.publish(readings_df.select(reading_payload().alias("payload")))
    fields = F.from_json("payload", schemas.READING_PAYLOAD_SCHEMA)
    return topic.read(spark).select("payload", F.inline(F.array(fields)))


def aggregate_messages(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the archive's minute aggregates, and return each payload with its window and type."""
    topic = topic or FolderTopic(new_work_path(spark, "aggregates-topic"))
    payload = aggregate_payload().alias("payload")
    messages_df = materialize(
        window_aggregates(spark, data_dir).select(*WINDOW_KEY, payload)
    )
    topic.publish(messages_df.select("payload"))
    return messages_df


def report_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = REPORT_LINE_TEMPLATE,
    console: bool = False,
) -> DataFrame:
    """Write the archive's minute aggregates as lines, and return each with its window and type."""
    line = format_report_line(template).alias("line")
    lines_df = materialize(window_aggregates(spark, data_dir).select(*WINDOW_KEY, line))
    write_lines(lines_df, output_dir or new_work_path(spark, "report-lines"))
    if console:
        print_lines(lines_df.orderBy(*WINDOW_KEY))
    return lines_df


def consume_aggregates(messages_df: DataFrame) -> DataFrame:
    """Parse and deduplicate output topic messages into one typed row per window and type name.

    A message contains only its window's time of day, which resolves to the latest matching window
    starting at or before `broker_time`. Redelivered messages are counted in `copies`. If they
    differ, the most recently published one is kept.
    """
    fields = F.from_json("payload", schemas.AGGREGATE_PAYLOAD_SCHEMA)
    decoded_df = messages_df.select("broker_time", F.inline(F.array(fields)))
    time_of_day = F.unix_micros(
        F.try_to_timestamp("window_time", F.lit(WINDOW_LABEL_FORMAT))
    )
    window_start = add_micros(
        floor_time(add_micros("broker_time", -time_of_day), DAY), time_of_day
    )
    windowed_df = decoded_df.withColumn("window_start", window_start).dropna(
        subset=list(WINDOW_KEY)
    )
    latest_record = F.max(F.struct("broker_time", "avg_temperature", "median_humidity"))
    keys = ["window_start", "window_time", "device_type"]
    deduplicated_df = windowed_df.groupBy(*keys).agg(
        latest_record.alias("last"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(
        *keys, "last.avg_temperature", "last.median_humidity", "copies"
    )
