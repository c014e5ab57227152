"""Health metrics for the input topic: lag, idle partitions and missing offsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    add_micros,
)
from dewline.functions.measures import floor_div
from dewline.operators.decode import decode
from dewline.operators.lookup import Lookup, build_type_name_lookup
from dewline.operators.ordered import OrderedRows, pair_consecutive_rows, total
from dewline.operators.quantiles import build_histogram, compute_order_statistics
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

OFFSET_BLOCK_BITS = 18


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and p95 lag and the longest idle time per partition and hour.

    Both lag and idle time delay window closing: the watermark must wait for the slowest partition.
    """
    tables = Tables(spark, data_dir)
    keys = ["topic_partition", "hour_start"]
    hour_start = floor_time("broker_time", HOUR).alias("hour_start")
    lag_ms = floor_div(elapsed_micros("event_time", "broker_time"), MILLISECOND)
    histogram = build_histogram(
        decode(tables.messages()), ["topic_partition", hour_start], lag_ms
    )
    lag_stats = compute_order_statistics(
        materialize(histogram), keys, percents=(50, 95)
    )

    # With no pause between distinct timestamps, multiple messages must share one, so idle time is 0.
    longest_idle = F.coalesce("longest_pause_ms", F.when(F.col("weight") > 1, 0))
    return lag_stats.join(
        _compute_longest_pauses(tables.messages(spread=False)), keys, "left"
    ).select(
        *keys,
        F.col("weight").alias("messages"),
        F.col("p50").alias("median_lag_ms"),
        F.col("p95").alias("p95_lag_ms"),
        longest_idle.alias("longest_idle_ms"),
    )


def _compute_longest_pauses(messages: DataFrame) -> DataFrame:
    arrival_times = messages.select("topic_partition", "broker_time").distinct()
    minute_start = floor_time("broker_time", MINUTE)
    pauses = pair_consecutive_rows(
        arrival_times, ["topic_partition"], "broker_time", block=minute_start
    )
    longest_pause = F.max(elapsed_micros("broker_time_before", "broker_time_after"))
    hour_start = floor_time("broker_time_after", HOUR).alias("hour_start")
    by_hour = pauses.groupBy("topic_partition", hour_start)
    return by_hour.agg(floor_div(longest_pause, MILLISECOND).alias("longest_pause_ms"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing between retained messages, for review before a replay."""
    offsets = Tables(spark, data_dir).messages(spread=False).drop("payload")
    block = F.shiftright("topic_offset", OFFSET_BLOCK_BITS)
    pairs = pair_consecutive_rows(offsets, ["topic_partition"], "topic_offset", block)
    first_missing = F.col("topic_offset_before") + 1
    return pairs.filter(first_missing < F.col("topic_offset_after")).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (F.col("topic_offset_after") - 1).alias("last_missing"),
        (F.col("topic_offset_after") - first_missing).alias("missing_count"),
        F.col("broker_time_before").alias("time_before"),
        F.col("broker_time_after").alias("time_after"),
    )


def window_close_latency(
    spark: SparkSession, data_dir: str, watermark_seconds: int = 2
) -> DataFrame:
    """Return each minute window's close latency for the fastest and slowest topic partitions.

    Only windows with readings of known types are included. A partition closes a window when it
    first delivers an event time at least `watermark_seconds` past the window's end. `first_wait_ms`
    models Spark's watermark, and `all_wait_ms` models a watermark that waits for all partitions.
    Messages are pre-aggregated by partition and minute in a single pass.
    """
    tables = Tables(spark, data_dir)
    readings = build_type_name_lookup(tables.device_types()).join(
        decode(tables.messages()), "left"
    )
    last_closed = floor_time(
        add_micros("event_time", -MINUTE - watermark_seconds * SECOND), MINUTE
    )
    window_start = floor_time("event_time", MINUTE).alias("window_start")
    partition_aggs = materialize(
        readings.groupBy(
            "topic_partition", window_start, last_closed.alias("passed")
        ).agg(
            F.count("device_type").alias("events_count"),
            F.min("broker_time").alias("arrival"),
        )
    )

    # Index the windows so that a multi-year gap in a partition expands only to windows that exist.
    minutes = partition_aggs.select("window_start", "events_count").union(
        partition_aggs.select("passed", F.lit(0))
    )
    by_minute = minutes.dropna().groupBy("window_start")
    counts = by_minute.agg(F.sum("events_count").alias("events_count"))
    has_events = F.col("events_count") > 0
    ordered = OrderedRows(counts, [], ["window_start"])
    indexed = materialize(ordered.with_running(number=total(has_events.cast("int"))))
    index_lookup = Lookup(
        indexed.select(F.col("window_start").alias("passed"), "number"), ["passed"]
    )
    sentinels = partition_aggs.select("topic_partition").distinct()
    sentinels = sentinels.withColumn("number", indexed.agg(F.max("number")).scalar())
    watermarks = index_lookup.join(partition_aggs).unionByName(
        sentinels, allowMissingColumns=True
    )
    watermarks = watermarks.groupBy("topic_partition", "number").agg(
        F.min("arrival").alias("arrival")
    )

    descending_spec = Window.partitionBy("topic_partition").orderBy(F.desc("number"))
    index_ranges = watermarks.withColumns(
        {
            "passed_at": F.min("arrival").over(descending_spec),
            "first": F.lead("number", default=0).over(descending_spec) + 1,
        }
    ).filter(F.col("first") <= F.col("number"))
    close_times = index_ranges.withColumn(
        "number", F.explode(F.sequence("first", "number"))
    )
    is_stalled = F.col("passed_at").isNull()
    latency_sort_key = F.struct(
        is_stalled, "passed_at", F.bitwise_not("topic_partition")
    )
    close_stats = close_times.groupBy("number").agg(
        F.min("passed_at").alias("first"),
        F.when(F.count_if(is_stalled) == 0, F.max("passed_at")).alias("all"),
        F.count_if(is_stalled).alias("stalled_partitions"),
        F.max_by("topic_partition", latency_sort_key).alias("slowest_partition"),
    )
    return (
        indexed.filter(has_events)
        .join(close_stats, "number")
        .select(
            "window_start",
            "events_count",
            *[
                floor_div(
                    elapsed_micros("window_start", name) - MINUTE, MILLISECOND
                ).alias(f"{name}_wait_ms")
                for name in ("first", "all")
            ],
            "stalled_partitions",
            "slowest_partition",
        )
    )
