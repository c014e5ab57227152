"""Streaming anomaly detection using a bivariate temperature/humidity model per device type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.measures import is_plausible
from dewline.operators.decode import decode
from dewline.operators.lookup import Lookup
from dewline.schemas import MEASURES, MESSAGE_KEY
from dewline.sources.folders import new_work_path
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable
from dewline.streaming import runner

MIN_READINGS = 30
MAX_SQUARED_CORRELATION = 0.999
# Exceeded by 0.1% of normal readings (chi-squared distribution with two degrees of freedom).
ANOMALY_THRESHOLD = 13.82


def fit_climate_models(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Fit a `model` of means, variances and covariance for each known device type.

    The model is null if the type's readings are too few, constant or nearly collinear.
    """
    valid_readings = readings.filter(is_plausible(*MEASURES))
    covariance = F.covar_pop(*MEASURES)
    model = F.struct(
        *[F.avg(name).alias(f"{name}_mean") for name in MEASURES],
        *[F.var_pop(name).alias(f"{name}_variance") for name in MEASURES],
        covariance.alias("covariance"),
    )
    variance_product = F.var_pop("temperature") * F.var_pop("humidity")
    can_fit = (
        (F.count("*") >= MIN_READINGS)
        & (F.min("temperature") < F.max("temperature"))
        & (F.min("humidity") < F.max("humidity"))
        & (covariance * covariance <= MAX_SQUARED_CORRELATION * variance_product)
    )
    models = valid_readings.groupBy("device_type_id").agg(
        F.when(can_fit, model).alias("model")
    )
    type_ids = device_types.select(F.col("id").alias("device_type_id"))
    return type_ids.join(models, "device_type_id", "left")


def score_readings(
    readings: DataFrame, models: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the squared Mahalanobis distance as `score`, and flag scores above `threshold`.

    Readings with a missing measure or an unknown device type are dropped.
    """
    model = F.col("model")
    temperature_delta, humidity_delta = (
        F.col(name) - model[f"{name}_mean"] for name in MEASURES
    )
    temperature_variance, humidity_variance = (
        model[f"{name}_variance"] for name in MEASURES
    )
    covariance = model["covariance"]
    score = F.try_divide(
        temperature_delta * temperature_delta * humidity_variance
        - 2 * temperature_delta * humidity_delta * covariance
        + humidity_delta * humidity_delta * temperature_variance,
        temperature_variance * humidity_variance - covariance * covariance,
    )
    matched = Lookup(models, ["device_type_id"]).join(
        readings.dropna(subset=list(MEASURES))
    )
    return matched.withColumns({"score": score, "anomalous": score > threshold}).drop(
        "model"
    )


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save models from the archive, then score the message stream with the saved models."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "anomaly-scores")
    models = fit_climate_models(tables.readings(), tables.device_types())
    model_table = VersionedTable(spark, f"{folder}/models", models.schema)
    scored = score_readings(
        decode(tables.message_stream()), model_table.read(model_table.commit(models))
    )
    columns = [*MESSAGE_KEY, "device_type_id", *MEASURES, "score", "anomalous"]
    return runner.start_parquet_sink(scored.select(*columns), folder).finish()
