"""Time series analysis of the minute aggregates for each type name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import DAY, HOUR, MINUTE, elapsed_micros, add_micros
from dewline.functions.measures import floor_div, round_div, to_tenths
from dewline.operators import aggregates
from dewline.operators.ordered import with_lookback
from dewline.plans.windows import window_aggregates
from dewline.schemas import METRIC_COLUMNS, WINDOW_KEY
from dewline.sources.tables import Tables

# Partition each series into time buckets of this size to spread a long history across tasks.
_TIME_BUCKET_SIZE = 8 * DAY


def fill_gaps(minute_aggs: DataFrame, longest_gap: int = 10) -> DataFrame:
    """Fill gaps of up to `longest_gap` minutes with interpolated rows, flagged as `filled`."""
    bucketed = with_lookback(
        minute_aggs, "window_start", _TIME_BUCKET_SIZE, (longest_gap + 1) * MINUTE
    )
    window_spec = Window.partitionBy("device_type", "period").orderBy("window_start")
    previous = F.lag(
        F.struct("window_start", "avg_temperature", "median_humidity")
    ).over(window_spec)
    with_previous = bucketed.withColumn("previous", previous).filter(~F.col("borrowed"))

    elapsed_minutes = floor_div(
        elapsed_micros("previous.window_start", "window_start"), MINUTE
    )
    fill_count = F.when(
        elapsed_minutes <= longest_gap + 1, elapsed_minutes - 1
    ).otherwise(0)
    exploded = with_previous.withColumn(
        "back", F.explode(F.sequence(F.lit(0), fill_count))
    )
    offset = F.col("back")

    def interpolate(col_name: str) -> Column:
        start = to_tenths(F.col("previous")[col_name])
        end = to_tenths(F.col(col_name))
        interpolated = (
            round_div(
                start * offset + end * (elapsed_minutes - offset), elapsed_minutes
            )
            / 10.0
        )
        return (
            F.when(offset == 0, F.col(col_name)).otherwise(interpolated).alias(col_name)
        )

    return exploded.select(
        add_micros("window_start", -offset * MINUTE).alias("window_start"),
        "device_type",
        interpolate("avg_temperature"),
        interpolate("median_humidity"),
        F.when(offset == 0, F.col("events_count")).otherwise(0).alias("events_count"),
        (offset > 0).alias("filled"),
    )


def window_gap_fill(
    spark: SparkSession, data_dir: str, longest_gap: int = 10
) -> DataFrame:
    """Return the archive's minute aggregates with short gaps filled by linear interpolation."""
    return fill_gaps(window_aggregates(spark, data_dir), longest_gap)


def window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's mean temperature, 1-minute and 1-day deltas, and 1-hour rolling mean."""
    tables = Tables(spark, data_dir)
    minute_aggs = aggregates.aggregate_minute_temperatures(
        tables.readings(), tables.device_types()
    )
    window_spec = Window.partitionBy("device_type", "period").orderBy("micros")
    bucketed = with_lookback(
        minute_aggs, "window_start", _TIME_BUCKET_SIZE, DAY
    ).withColumns(
        {
            "micros": F.unix_micros("window_start"),
            "tenths": to_tenths(F.col("avg_temperature")),
        }
    )

    def compute_delta(lag_micros: int) -> Column:
        lagged = F.first("tenths").over(
            window_spec.rangeBetween(-lag_micros, -lag_micros)
        )
        return (F.col("tenths") - lagged) / 10.0

    def rolling_hour_sum(col_name: str) -> Column:
        # Spark recomputes a sliding frame for every row, but sums an expanding frame incrementally.
        def cumulative_sum(end: int) -> Column:
            frame = window_spec.rangeBetween(Window.unboundedPreceding, end)
            return F.zeroifnull(F.sum(col_name).over(frame))

        return cumulative_sum(Window.currentRow) - cumulative_sum(-HOUR)

    trend = bucketed.select(
        *WINDOW_KEY,
        "avg_temperature",
        compute_delta(MINUTE).alias("minute_change"),
        compute_delta(DAY).alias("day_change"),
        rolling_hour_sum("events_count").alias("hour_count"),
        rolling_hour_sum("temperature_sum").alias("temperature_sum"),
        rolling_hour_sum("temperature_count").alias("temperature_count"),
        "borrowed",
    )
    without_lookback = trend.filter(~F.col("borrowed"))
    with_mean = without_lookback.withColumn(
        "hour_avg_temperature", aggregates.mean_temperature()
    )
    return with_mean.drop("borrowed", *aggregates.TEMPERATURE_MERGE_FUNCS)


def hottest_windows(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the `places` hottest minutes per type name and day, breaking ties by earliest time."""
    minute_aggs = window_aggregates(spark, data_dir).filter(
        F.col("avg_temperature").isNotNull()
    )
    window_spec = Window.partitionBy("device_type", "window_date")
    rank = F.row_number().over(
        window_spec.orderBy(F.desc("avg_temperature"), "window_start")
    )
    ranked = minute_aggs.withColumn(
        "window_date", F.to_date("window_start")
    ).withColumn("place", rank)
    hottest = ranked.filter(F.col("place") <= places)
    return hottest.select(
        "device_type", "window_date", "place", "window_start", *METRIC_COLUMNS
    )
