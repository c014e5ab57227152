"""Distribution analysis per device type: outliers, drift and frequent values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.measures import MICROS, to_micros, null_if_invalid
from dewline.operators.lookup import Lookup, filter_known_types
from dewline.operators.ordered import OrderedRows, total
from dewline.operators.quantiles import build_histogram, compute_order_statistics
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

_DAY_KEY = ("device_type_id", "event_date")


def robust_outliers(spark: SparkSession, data_dir: str, num_mads: int = 5) -> DataFrame:
    """Return the temperatures that are more than `num_mads` MADs from their type's daily median.

    The median absolute deviation (MAD) is computed from the same histogram as the median. Days with
    a MAD of 0 have no usable scale estimate and produce no rows.
    """
    readings = _get_dated_readings(Tables(spark, data_dir), "temperature")
    temperature = to_micros("temperature")
    histogram = materialize(build_histogram(readings, _DAY_KEY, temperature))
    median_x2 = F.col("middle_sum").alias("median_x2")
    medians = compute_order_statistics(histogram, _DAY_KEY).select(*_DAY_KEY, median_x2)

    # A median can be a half-integer, so values are doubled for each median to remain integers.
    with_medians = Lookup(materialize(medians), _DAY_KEY).join(histogram)
    abs_deviations = with_medians.withColumn(
        "value", F.abs(2 * F.col("value") - F.col("median_x2"))
    )
    daily_stats = compute_order_statistics(
        abs_deviations, _DAY_KEY, merges={"median_x2": F.max}
    )
    mad_x4 = F.col("middle_sum")
    threshold_x2 = F.floor(mad_x4.cast("decimal(19,0)") * num_mads / 2).try_cast("long")
    thresholds = daily_stats.filter(mad_x4 > 0).select(
        *_DAY_KEY,
        "median_x2",
        threshold_x2.alias("limit_x2"),
        (mad_x4 / (4 * MICROS)).alias("day_mad")
    )

    with_thresholds = Lookup(materialize(thresholds), _DAY_KEY).join(readings)
    outliers = with_thresholds.filter(
        F.abs(2 * temperature - F.col("median_x2")) > F.col("limit_x2")
    )
    day_median = (F.col("median_x2") / (2 * MICROS)).alias("day_median")
    return outliers.select(
        "device_type_id", "event_time", "temperature", day_median, "day_mad"
    )


def daily_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day Kolmogorov-Smirnov distance of each type's humidity distribution."""
    readings = _get_dated_readings(Tables(spark, data_dir), "humidity")
    histogram = build_histogram(readings, _DAY_KEY, to_micros("humidity"))
    # Emit each bin twice: for its own day, and as the baseline for the next day.
    exploded = histogram.withColumn("days_on", F.explode(F.lit([0, 1])))
    comparison_date = F.date_add("event_date", "days_on").alias("event_date")
    paired_counts = exploded.groupBy("device_type_id", comparison_date, "value").agg(
        F.sum(F.col("weight") * (1 - F.col("days_on"))).alias("day"),
        F.sum(F.col("weight") * F.col("days_on")).alias("previous"),
    )

    ordered = OrderedRows(paired_counts, _DAY_KEY, ["value"])
    sample_sizes = ordered.rows.groupBy(*_DAY_KEY).agg(
        F.sum("day").alias("day_values"), F.sum("previous").alias("previous_values")
    )
    comparable_days = materialize(
        sample_sizes.filter(F.least("day_values", "previous_values") > 0)
    )
    cumulative_counts = ordered.with_running(
        day_below=total(F.col("day")), previous_below=total(F.col("previous"))
    )
    day_cdf = F.col("day_below") / F.col("day_values")
    previous_cdf = F.col("previous_below") / F.col("previous_values")
    by_day = (
        Lookup(comparable_days, _DAY_KEY)
        .join(cumulative_counts)
        .groupBy(*comparable_days.columns)
    )
    return by_day.agg(F.max(F.abs(day_cdf - previous_cdf)).alias("distance"))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Return each type's most frequent temperatures, to help detect stuck sensors and error codes.

    Callers only need estimates, but at sensor resolution exact counts cost no more than a sketch:
    they are partially aggregated before the shuffle, and each task emits only its local top k.
    """
    tables = Tables(spark, data_dir)
    readings = tables.readings().filter(null_if_invalid("temperature").isNotNull())
    value_counts = build_histogram(
        readings, ["device_type_id"], to_micros("temperature")
    )
    histogram = materialize(filter_known_types(value_counts, tables.device_types()))
    total_counts = histogram.groupBy("device_type_id").agg(
        F.sum("weight").alias("value_count")
    )
    rank_window = Window.partitionBy("device_type_id").orderBy(
        F.desc("weight"), "value"
    )
    top_values = histogram.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_k
    )
    return top_values.join(total_counts, "device_type_id").select(
        "device_type_id",
        "place",
        (F.col("value") / MICROS).alias("temperature"),
        F.col("weight").alias("estimated_count"),
        "value_count",
    )


def _get_dated_readings(tables: Tables, measure: str) -> DataFrame:
    """Return readings of known types with a timestamp and a valid `measure`, adding `event_date`."""
    is_valid = F.col("event_time").isNotNull() & null_if_invalid(measure).isNotNull()
    known_readings = filter_known_types(
        tables.readings().filter(is_valid), tables.device_types()
    )
    return known_readings.withColumn("event_date", F.to_date("event_time"))
