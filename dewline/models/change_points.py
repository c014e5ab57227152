"""Change point detection for sustained shifts in a device type's temperature level."""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import HOUR
from dewline.functions.measures import MICROS
from dewline.models.inputs import compute_hourly_medians, get_plausible_temperatures
from dewline.sources.tables import Tables

_SEGMENT_SCHEMA = "device_type_id bigint, hour bigint, median double, segment bigint"


def temperature_change_points(
    spark: SparkSession, data_dir: str, min_hours: int = 12, penalty: int = 25
) -> DataFrame:
    """Split each type's hourly medians into constant-level segments, ignoring daily seasonality.

    The change points minimise the sum of squared deviations from the segment means plus `penalty`
    per segment. Each task processes one row per hour for a type, regardless of the reading count.
    """

    def assign_segments(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        seasonal_baseline = pdf.groupby(pdf["hour"] % 24)["middle_sum"].transform(
            "median"
        )
        # In quarter-millionths, a median minus a median of medians is always an integer.
        residuals = (2 * (pdf["middle_sum"] - seasonal_baseline)).to_numpy(np.int64)
        ends = find_optimal_segment_ends(
            residuals, min_hours, penalty * (4 * MICROS) ** 2
        )
        segment_ids = np.searchsorted(ends, np.arange(len(pdf)), side="right")
        return pdf[["device_type_id", "hour", "median"]].assign(segment=segment_ids)

    medians = compute_hourly_medians(
        get_plausible_temperatures(Tables(spark, data_dir))
    )
    by_type = medians.drop("hour_start").groupBy("device_type_id")
    segments = by_type.applyInPandas(assign_segments, _SEGMENT_SCHEMA).groupBy(
        "device_type_id", "segment"
    )
    return segments.agg(
        F.timestamp_micros(F.min("hour") * HOUR).alias("first_hour"),
        F.timestamp_micros(F.max("hour") * HOUR).alias("last_hour"),
        F.count("*").alias("hour_count"),
        F.avg("median").alias("mean_temperature"),
    ).drop("segment")


def find_optimal_segment_ends(
    values: np.ndarray, min_length: int, penalty: int
) -> list[int]:
    """Return the exclusive segment end indices of the optimal partitioning of an integer series.

    Ties are broken by fewer segments, then by earlier change points. The sum of squares is the same
    for every partitioning, so the cost of a segment reduces to penalty - sum**2/length.
    Floating-point costs shortlist the candidate ends, and exact fractions select the best one.
    """
    size = len(values)
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    approx_cost = np.zeros(size + 1)
    tolerance = 1e-9 * (np.square(values, dtype=float).sum() + penalty)
    best = {size: (Fraction(0), 0, size)}

    def evaluate_split(start: int, end: int) -> tuple[Fraction, int, int]:
        cost, num_segments, _ = best[end]
        gain = Fraction(int(prefix_sums[end] - prefix_sums[start]) ** 2, end - start)
        return cost + penalty - gain, num_segments + 1, end

    for start in [*range(size - min_length, min_length - 1, -1), 0]:
        ends = np.append(np.arange(start + min_length, size - min_length + 1), size)
        costs = approx_cost[ends] - np.square(
            prefix_sums[ends] - prefix_sums[start], dtype=float
        ) / (ends - start)
        best[start] = min(
            evaluate_split(start, int(end))
            for end in ends[costs <= costs.min() + tolerance]
        )
        approx_cost[start] = best[start][0]

    segment_ends = [best[0][2]]
    while segment_ends[-1] < size:
        segment_ends.append(best[segment_ends[-1]][2])
    return segment_ends
