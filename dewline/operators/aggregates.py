"""Mean temperature, exact median humidity and event count for any grouping of readings.

Readings are pre-aggregated into a histogram with one bin per group and humidity value. Each bin also
holds the temperature sum and count. Bins are small, fixed-size and mergeable, so they serve as
shuffle rows, streaming state and input to coarser windows. They are grouped by type id and joined
to type names afterwards, which keeps strings out of the pass over the readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import MINUTE, floor_time
from dewline.functions.measures import exact_sum, rounded_mean, to_micros
from dewline.functions.texts import window_label
from dewline.operators.lookup import build_type_name_lookup
from dewline.operators.quantiles import MergeFuncs, compute_order_statistics
from dewline.schemas import AGGREGATE_COLUMNS, WINDOW_KEY
from dewline.sources.folders import materialize

TEMPERATURE_MERGE_FUNCS = {"temperature_sum": F.sum, "temperature_count": F.sum}


def temperature_total_aggs() -> list[Column]:
    """Return aggregates for the exact sum (in millionths) and count of valid temperatures."""
    micros = to_micros("temperature")
    return [
        exact_sum(micros).alias("temperature_sum"),
        F.count(micros).alias("temperature_count"),
    ]


def mean_temperature() -> Column:
    """Compute `avg_temperature` from the columns produced by `temperature_total_aggs`."""
    mean = rounded_mean(F.col("temperature_sum"), F.col("temperature_count"))
    return mean.alias("avg_temperature")


def build_reading_histogram(
    readings: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate readings into histogram bins by `keys` and humidity, with any `extra_aggs`."""
    by_humidity = readings.groupBy(*keys, to_micros("humidity").alias("value"))
    return by_humidity.agg(
        F.count("*").alias("weight"), *temperature_total_aggs(), *extra_aggs
    )


def build_window_histogram(
    readings: DataFrame, *extra_aggs: Column, minutes: int = 1
) -> DataFrame:
    """Build a histogram by `window_start` and `device_type_id`, skipping null ids and event times."""
    window_start = floor_time("event_time", minutes * MINUTE).alias("window_start")
    valid_readings = readings.filter(has_id_and_time())
    return build_reading_histogram(
        valid_readings, [window_start, "device_type_id"], *extra_aggs
    )


def has_id_and_time() -> Column:
    """Check that a reading has the type id and event time needed for grouping."""
    return F.col("device_type_id").isNotNull() & F.col("event_time").isNotNull()


def summarize(
    histogram: DataFrame, keys: Sequence[str], merge_funcs: MergeFuncs | None = None
) -> DataFrame:
    """Compute `avg_temperature`, `median_humidity` and `events_count` by `keys`.

    Expects a materialized histogram. Also keeps the temperature totals and `merge_funcs` columns.
    """
    stats = compute_order_statistics(
        histogram, keys, merges={**TEMPERATURE_MERGE_FUNCS, **(merge_funcs or {})}
    )
    return stats.select(
        "*",
        mean_temperature(),
        rounded_mean(F.col("middle_sum"), F.lit(2)).alias("median_humidity"),
        F.col("weight").alias("events_count"),
    ).drop("middle_sum", "weight")


def summarize_windows(histogram: DataFrame) -> DataFrame:
    """Return one labelled aggregate per window and type name from a materialized histogram."""
    labelled = summarize(histogram, WINDOW_KEY).withColumn(
        "window_time", window_label("window_start")
    )
    return labelled.select(*AGGREGATE_COLUMNS)


def build_named_window_histogram(
    readings: DataFrame, device_types: DataFrame, minutes: int = 1
) -> DataFrame:
    """Materialize a histogram by window and type name, dropping readings of unknown types."""
    histogram = build_type_name_lookup(device_types).join(
        build_window_histogram(readings, minutes=minutes)
    )
    return materialize(histogram.drop("device_type_id"))


def aggregate_windows(
    readings: DataFrame, device_types: DataFrame, minutes: int = 1
) -> DataFrame:
    """Aggregate readings by tumbling window and type name, merging ids that share a name."""
    return summarize_windows(
        build_named_window_histogram(readings, device_types, minutes)
    )


def aggregate_minute_temperatures(
    readings: DataFrame, device_types: DataFrame
) -> DataFrame:
    """Aggregate by minute with temperature totals, omitting the median to avoid a histogram."""
    minute = floor_time("event_time", MINUTE).alias("window_start")
    by_id = readings.filter(has_id_and_time()).groupBy(minute, "device_type_id")
    totals = by_id.agg(F.count("*").alias("events_count"), *temperature_total_aggs())
    by_name = build_type_name_lookup(device_types).join(totals).groupBy(*WINDOW_KEY)
    sums = [
        F.sum(name).alias(name) for name in ("events_count", *TEMPERATURE_MERGE_FUNCS)
    ]
    return by_name.agg(*sums).select("*", mean_temperature())
