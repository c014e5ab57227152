"""Input datasets shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import HOUR, floor_time
from dewline.functions.measures import MICROS, floor_div, is_plausible, to_micros
from dewline.operators.lookup import filter_known_types
from dewline.operators.quantiles import build_histogram, compute_order_statistics
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables


def get_plausible_temperatures(tables: Tables) -> DataFrame:
    """Return archived readings with a known type, an event time and a plausible temperature."""
    is_valid = F.col("event_time").isNotNull() & is_plausible("temperature")
    return filter_known_types(tables.readings().where(is_valid), tables.device_types())


def compute_hourly_medians(readings: DataFrame) -> DataFrame:
    """Compute the exact median temperature per `device_type_id` and `hour_start`.

    The result has `median` in degrees and the integer `middle_sum` for exact arithmetic.
    `hour` is hours since the epoch, as timestamps from faulty clocks can exceed the pandas range.
    """
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    histogram = build_histogram(
        readings, ["device_type_id", hour_start], to_micros("temperature")
    )
    hourly_stats = compute_order_statistics(
        materialize(histogram), ["device_type_id", "hour_start"]
    )
    epoch_hour = floor_div(F.unix_micros("hour_start"), HOUR)
    median = F.col("middle_sum") / (2 * MICROS)
    return hourly_stats.withColumns({"hour": epoch_hour, "median": median}).drop(
        "weight"
    )
