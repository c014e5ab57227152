"""Imputation and forecasting models, trained on earlier readings and compared with later ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    timestamp_literal,
    add_micros,
)
from dewline.functions.measures import PLAUSIBLE_RANGES, is_plausible
from dewline.models.inputs import compute_hourly_medians, get_plausible_temperatures
from dewline.models.regression import LinearModel, daily_fourier_features
from dewline.operators.lookup import Lookup
from dewline.schemas import READING_FIELDS
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

_ID_COLUMN = "device_type_id"


def humidity_imputation(
    spark: SparkSession, data_dir: str, train_before: str = "2025-04-01"
) -> DataFrame:
    """Impute missing humidity, and predict it for holdout readings so the error can be measured.

    Each type's humidity is modelled as a linear function of temperature plus daily seasonality.
    """
    humidity = F.when(is_plausible("humidity"), F.col("humidity"))
    readings = get_plausible_temperatures(Tables(spark, data_dir)).withColumn(
        "humidity", humidity
    )
    is_training = (F.col("event_time") < timestamp_literal(train_before)) & F.col(
        "humidity"
    ).isNotNull()

    features = [F.col("temperature"), *daily_fourier_features("event_time")]
    model = LinearModel(features, F.col("humidity"), outlier_scale=4.0)
    baseline = F.avg("humidity").alias("baseline_humidity")
    coefficients = Lookup(
        model.fit(readings.filter(is_training), _ID_COLUMN, extra=[baseline]),
        [_ID_COLUMN],
    )

    estimate, (low, high) = model.estimate(), PLAUSIBLE_RANGES["humidity"]
    clipped = (
        F.when(estimate < low, low).when(estimate > high, high).otherwise(estimate)
    )
    scoring_readings = coefficients.join(readings.filter(~is_training), "left")
    return scoring_readings.select(
        *READING_FIELDS, "baseline_humidity", clipped.alias("estimated_humidity")
    )


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    date: str = "2025-04-02",
    half_life_days: float = 1.0,
) -> DataFrame:
    """Forecast each type's hourly temperature on `date` from earlier readings and join the actuals.

    An intercept and daily seasonality are fitted to the hourly medians. Sample weights decay
    exponentially with age, so the forecast tracks drift and level shifts.
    """
    readings = get_plausible_temperatures(Tables(spark, data_dir))
    forecast_start = timestamp_literal(date)
    hourly_medians = materialize(compute_hourly_medians(readings))

    age = elapsed_micros(
        "hour_start", F.max("hour_start").over(Window.partitionBy(_ID_COLUMN))
    )
    history = hourly_medians.filter(F.col("hour_start") < forecast_start).withColumn(
        "age", age
    )
    decay_weight = F.pow(0.5, F.col("age") / (half_life_days * DAY))
    model = LinearModel(
        daily_fourier_features("hour_start"),
        F.col("median"),
        outlier_scale=2.0,
        ridge=0.3,
    )
    coefficients = model.fit(history, _ID_COLUMN, weight=decay_weight)

    training_by_type = readings.filter(F.col("event_time") < forecast_start).groupBy(
        _ID_COLUMN
    )
    baselines = training_by_type.agg(F.avg("temperature").alias("baseline_temperature"))
    forecast_hours = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: add_micros(forecast_start, hour * HOUR),
    )
    forecast_grid = coefficients.join(baselines, _ID_COLUMN).withColumn(
        "hour_start", F.explode(forecast_hours)
    )
    actuals = hourly_medians.filter(
        F.to_date("hour_start") == F.to_date(forecast_start)
    )
    return forecast_grid.join(actuals, [_ID_COLUMN, "hour_start"], "left").select(
        _ID_COLUMN,
        "hour_start",
        "baseline_temperature",
        F.col("median").alias("actual_temperature"),
        model.estimate().alias("forecast_temperature"),
    )
