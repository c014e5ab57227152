"""Detect gradual sensor temperature drift using the seasonal Theil-Sen slope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.measures import MICROS, floor_div, round_div
from dewline.models.inputs import compute_hourly_medians, get_plausible_temperatures
from dewline.operators.quantiles import compute_order_statistics
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

# Slopes are ranked as fixed-point integers, at a scale that keeps rounding error below a double's.
_FIXED_POINT_SCALE = 10**10


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's median change per day between hourly medians at the same hour of day.

    Comparing the same hour of day removes daily seasonality. Readings are first aggregated to
    hourly medians, so the number of slopes depends on the days covered, not on the reading count.
    """
    hourly_medians = compute_hourly_medians(
        get_plausible_temperatures(Tables(spark, data_dir))
    )
    point = F.struct(
        floor_div(F.col("hour"), 24).alias("day"), F.col("middle_sum").alias("level")
    )
    by_hour_of_day = hourly_medians.groupBy("device_type_id", F.pmod("hour", F.lit(24)))
    series = by_hour_of_day.agg(F.sort_array(F.collect_list(point)).alias("points"))
    pairs = series.select("*", F.posexplode("points").alias("place", "later")).select(
        "device_type_id",
        "later",
        F.explode_outer(F.slice("points", 1, "place")).alias("earlier"),
    )
    level_diff, day_diff = (
        F.col("later")[name] - F.col("earlier")[name] for name in ("level", "day")
    )
    slope = F.col("value")
    slopes = pairs.withColumn(
        "value", round_div(level_diff * _FIXED_POINT_SCALE, day_diff)
    )
    histogram = slopes.groupBy("device_type_id", slope).agg(
        F.count(slope).alias("weight"),
        F.count_if(slope > 0).alias("rising_pairs"),
        F.count_if(slope < 0).alias("falling_pairs"),
    )
    sign_aggs = {"rising_pairs": F.sum, "falling_pairs": F.sum}
    return compute_order_statistics(
        materialize(histogram), ["device_type_id"], merges=sign_aggs
    ).select(
        "device_type_id",
        F.col("weight").alias("pair_count"),
        *sign_aggs,
        (F.col("middle_sum") / (4.0 * MICROS * _FIXED_POINT_SCALE)).alias(
            "drift_per_day"
        ),
    )
