"""Estimation of each device type's temperature offset relative to the other types."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import HOUR, floor_time
from dewline.models.inputs import get_plausible_temperatures
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

_ID_COLUMN = "device_type_id"


def type_offset_fit(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-10
) -> DataFrame:
    """Fit least-squares offsets for the model: hourly mean = type offset + hour effect.

    Offsets are comparable only within a connected component of types linked by shared hours.
    They sum to zero in each component, which is identified by its minimum id.
    """
    hour = floor_time("event_time", HOUR).alias("hour")
    by_hour = get_plausible_temperatures(Tables(spark, data_dir)).groupBy(
        _ID_COLUMN, hour
    )
    hourly_means = materialize(by_hour.agg(F.avg("temperature").alias("value")))
    offsets = fit_offsets(hourly_means, tolerance).join(
        find_connected_groups(hourly_means), _ID_COLUMN
    )
    centred = F.col("offset") - F.avg("offset").over(Window.partitionBy("group_id"))
    return offsets.select(
        _ID_COLUMN, "group_id", "hour_count", centred.alias("temperature_offset")
    )


def find_connected_groups(hourly_means: DataFrame) -> DataFrame:
    """Find connected components of ids linked by shared hours; `group_id` is the minimum id."""
    labelled = hourly_means.withColumn("group_id", F.col(_ID_COLUMN))
    while True:
        min_label = F.min("group_id").over(Window.partitionBy("hour"))
        candidates_by_id = labelled.withColumn("least", min_label).groupBy(_ID_COLUMN)
        labels = materialize(
            candidates_by_id.agg(
                F.min("least").alias("group_id"),
                F.bool_or(F.col("least") < F.col("group_id")).alias("changed"),
            )
        )
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")
        # Pointer jumping doubles the propagation distance, so long chains converge faster.
        parent_labels = labels.select(F.col(_ID_COLUMN).alias("via"), "group_id")
        next_labels = labels.select(_ID_COLUMN, F.col("group_id").alias("via")).join(
            parent_labels, "via"
        )
        labelled = hourly_means.join(next_labels, _ID_COLUMN)


def fit_offsets(hourly_means: DataFrame, tolerance: float) -> DataFrame:
    """Solve for each id's `offset`, iterating until the mean error is within `tolerance` degrees.

    With the hour effects eliminated, the normal equations require each id's values and offsets to
    have equal sums after demeaning by hour. They are solved with the Chronopoulos and Gear (1989)
    conjugate gradient method, which needs one pass over the hourly means per iteration and, unlike
    alternating means, converges quickly even when types are linked only through long chains.
    """
    residuals = _sum_hourly_deviations(hourly_means, F.col("value"), "residual")
    zeros = dict.fromkeys(("offset", "step", "effect"), F.lit(0.0))
    state = materialize(residuals.withColumns(zeros))
    scaled_residual = F.col("residual") / F.col("hour_count")
    prev_error = alpha = None
    for _ in range(100 + 10 * state.count()):
        hourly_state = hourly_means.select(_ID_COLUMN, "hour").join(state, _ID_COLUMN)
        state_cols = ["residual", "offset", "step", "effect"]
        state = materialize(
            _sum_hourly_deviations(
                hourly_state, scaled_residual, "response", *state_cols
            )
        )
        error, curvature, row_count = state.agg(
            F.sum(scaled_residual * F.col("residual")),
            F.sum(scaled_residual * F.col("response")),
            F.sum("hour_count"),
        ).first()
        if not row_count or error <= tolerance**2 * row_count:
            return state.select(_ID_COLUMN, "hour_count", "offset")

        beta = error / prev_error if prev_error else 0.0
        alpha = error / (curvature - (beta * error / alpha if alpha else 0.0))
        prev_error = error
        direction = scaled_residual + beta * F.col("step")
        direction_matvec = F.col("response") + beta * F.col("effect")
        state = state.withColumns(
            {
                "step": direction,
                "effect": direction_matvec,
                "offset": F.col("offset") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_matvec,
            }
        )
    raise RuntimeError(f"the offsets did not converge to within {tolerance} degrees")


def _sum_hourly_deviations(
    df: DataFrame, value: Column, output_col: str, *passthrough_cols: str
) -> DataFrame:
    """Sum deviations of `value` from its hourly mean per id. Rows must be unique by id and hour."""
    deviations = df.withColumn(
        "relative", value - F.avg(value).over(Window.partitionBy("hour"))
    )
    return deviations.groupBy(_ID_COLUMN).agg(
        F.sum("relative").alias(output_col),
        F.count("*").alias("hour_count"),
        *[F.first(column).alias(column) for column in passthrough_cols],
    )
