"""Climate exposure metrics for the goods and rooms that the sensors monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.climate import dew_point, mean_kinetic_temperature
from dewline.functions.clock import MINUTE, floor_time
from dewline.functions.measures import MICROS, NOMINAL_RANGES, is_plausible
from dewline.operators.aggregates import has_id_and_time, temperature_total_aggs
from dewline.operators.lookup import filter_known_types
from dewline.sources.tables import Tables


def daily_climate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thermal stress, time out of range and condensation risk per known type and date.

    Reported minutes are weighted equally, so bursts of readings do not bias the result. Error
    codes are excluded. `least_dew_margin` is the smallest per-minute margin above the dew point.
    """
    tables = Tables(spark, data_dir)
    readings_df = tables.readings().filter(
        has_id_and_time() & is_plausible("temperature")
    )
    humidity = F.when(is_plausible("humidity"), F.col("humidity"))
    dew_margin = F.col("temperature") - dew_point(F.col("temperature"), humidity)
    by_minute = readings_df.groupBy(
        "device_type_id", floor_time("event_time", MINUTE).alias("minute")
    )
    minutes_df = by_minute.agg(
        *temperature_total_aggs(), F.avg(dew_margin).alias("dew_margin")
    )

    avg_temperature = (
        F.col("temperature_sum").cast("double") / F.col("temperature_count") / MICROS
    )
    low, high = NOMINAL_RANGES["temperature"]
    known_type_df = filter_known_types(minutes_df, tables.device_types())
    return known_type_df.groupBy(
        "device_type_id", F.to_date("minute").alias("event_date")
    ).agg(
        F.count("*").alias("minutes_measured"),
        F.count_if(avg_temperature < low).alias("minutes_too_cold"),
        F.count_if(avg_temperature > high).alias("minutes_too_warm"),
        mean_kinetic_temperature(avg_temperature).alias("mean_kinetic_temperature"),
        F.min("dew_margin").alias("least_dew_margin"),
    )
