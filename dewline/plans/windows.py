"""Aggregates of the reading archive by time window and type name."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import HOUR, MINUTE, floor_time
from dewline.functions.measures import MICROS, to_micros
from dewline.operators import aggregates
from dewline.operators.lookup import enrich_with_type_name, build_type_name_lookup
from dewline.operators.quantiles import (
    build_histogram,
    merge_histograms,
    compute_order_statistics,
)
from dewline.schemas import METRIC_COLUMNS, WINDOW_KEY
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings of known types, replacing the type id with the type name."""
    tables = Tables(spark, data_dir)
    return enrich_with_type_name(tables.readings(), tables.device_types())


def window_aggregates(
    spark: SparkSession, data_dir: str, minutes: int = 1
) -> DataFrame:
    """Return mean temperature, exact median humidity and reading count per window and type name."""
    tables = Tables(spark, data_dir)
    return aggregates.aggregate_windows(
        tables.readings(), tables.device_types(), minutes
    )


def window_aggregates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `window_aggregates` over hourly tumbling windows."""
    return window_aggregates(spark, data_dir, minutes=60)


def window_rollup_levels(
    spark: SparkSession, data_dir: str, window_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Return dashboard rollups at several window sizes, per type name and across all types.

    The readings are scanned once. Each level merges the finest-grained histograms, so its median
    is exact rather than a median of medians.
    """
    if not window_minutes or min(window_minutes) < 1:
        raise ValueError("give at least one window size, each of at least a minute")
    tables = Tables(spark, data_dir)
    base_histogram = aggregates.build_window_histogram(
        tables.readings(), minutes=math.gcd(*window_minutes)
    )
    levels = [
        F.struct(
            F.lit(minutes).alias("window_minutes"),
            floor_time("window_start", minutes * MINUTE).alias("window_start"),
            F.lit(all_types).alias("all_types"),
            (F.lit("*") if all_types else F.col("device_type")).alias("device_type"),
        )
        for minutes in sorted(set(window_minutes))
        for all_types in (False, True)
    ]
    keys = ["window_minutes", "window_start", "all_types", "device_type"]
    merge_funcs = aggregates.TEMPERATURE_MERGE_FUNCS
    enriched = build_type_name_lookup(tables.device_types()).join(base_histogram)
    exploded = enriched.select(
        F.inline(F.array(*levels)), "value", "weight", *merge_funcs
    )
    rollup_histogram = materialize(merge_histograms(exploded, keys, merge_funcs))
    return aggregates.summarize(rollup_histogram, keys).select(*keys, *METRIC_COLUMNS)


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregates and the p10 to p90 temperature range per type name and hour of day."""
    tables = Tables(spark, data_dir)
    readings = tables.readings().filter(aggregates.has_id_and_time())
    type_lookup = build_type_name_lookup(tables.device_types())
    keys = ["device_type", "hour_of_day"]
    id_keys = ["device_type_id", "hour_of_day"]
    readings = readings.withColumn("hour_of_day", F.hour("event_time"))

    dates = readings.select(*id_keys, F.to_date("event_time").alias("date")).distinct()
    day_counts = (
        type_lookup.join(dates)
        .groupBy(*keys)
        .agg(F.count_distinct("date").alias("day_count"))
    )
    humidity_histogram = materialize(
        type_lookup.join(aggregates.build_reading_histogram(readings, id_keys))
    )
    metrics = aggregates.summarize(humidity_histogram, keys)
    temperature_histogram = materialize(
        type_lookup.join(build_histogram(readings, id_keys, to_micros("temperature")))
    )
    percentiles = compute_order_statistics(
        temperature_histogram, keys, percents=(10, 90)
    )

    profile = day_counts.join(metrics, keys).join(percentiles, keys)
    return profile.select(
        *keys,
        "day_count",
        "events_count",
        "avg_temperature",
        "median_humidity",
        (F.col("p10") / MICROS).alias("low_temperature"),
        (F.col("p90") / MICROS).alias("high_temperature"),
    )


def approx_window_median(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Compute hourly aggregates in one shuffle, with the median's rank error within 1/`accuracy`."""
    tables = Tables(spark, data_dir)
    readings = enrich_with_type_name(
        tables.readings().filter(aggregates.has_id_and_time()), tables.device_types()
    )
    humidity = to_micros("humidity")
    by_hour = readings.groupBy(
        floor_time("event_time", HOUR).alias("window_start"), "device_type"
    )
    return by_hour.agg(
        *aggregates.temperature_total_aggs(),
        (F.percentile_approx(humidity, 0.5, accuracy) / MICROS).alias(
            "approx_median_humidity"
        ),
        F.count(humidity).alias("humidity_count"),
        F.count("*").alias("events_count"),
    ).select(
        *WINDOW_KEY,
        aggregates.mean_temperature(),
        "approx_median_humidity",
        "humidity_count",
        "events_count",
    )
