"""Baseline temperature per device type, estimated by sigma clipping."""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.measures import MICROS, to_micros, null_if_invalid
from dewline.operators.lookup import Lookup, filter_known_types
from dewline.operators.quantiles import build_histogram
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

_HALF_BITS = 30
_CLIP_STATS_SCHEMA = (
    "device_type_id bigint, kept bigint, mean_temperature double, stddev_temperature double, "
    "low bigint, high bigint, settled boolean"
)


def sigma_clipped_baseline(
    spark: SparkSession, data_dir: str, num_stddevs: int = 3, max_rounds: int = 20
) -> DataFrame:
    """Compute each type's temperature mean and standard deviation after iterative outlier removal.

    The readings are scanned once to build a histogram. The retained values always form a range, so
    each iteration aggregates only the bins in that range, for the types that have not converged.
    """
    tables = Tables(spark, data_dir)
    readings = tables.readings().filter(null_if_invalid("temperature").isNotNull())
    value_counts = build_histogram(
        readings, ["device_type_id"], to_micros("temperature")
    )
    histogram = materialize(filter_known_types(value_counts, tables.device_types()))

    results = []
    inliers = histogram
    for iteration in range(max_rounds + 1):
        stats = materialize(_compute_clip_stats(inliers, num_stddevs))
        is_done = F.col("settled") | F.lit(iteration == max_rounds)
        results.append(stats.filter(is_done).withColumn("rounds", F.lit(iteration)))
        unconverged = stats.filter(~is_done).select("device_type_id", "low", "high")
        bounds = Lookup(unconverged, ["device_type_id"])
        if not bounds.size_bytes:
            break
        inliers = bounds.join(histogram).filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )

    total_counts = histogram.groupBy("device_type_id").agg(
        F.sum("weight").alias("values")
    )
    baselines = reduce(DataFrame.unionByName, results).join(
        total_counts, "device_type_id"
    )
    removed_count = (F.col("values") - F.col("kept")).alias("removed")
    return baselines.select(
        "device_type_id",
        "mean_temperature",
        "stddev_temperature",
        "kept",
        removed_count,
        "rounds",
    )


def _compute_clip_stats(histogram: DataFrame, num_stddevs: int) -> DataFrame:
    """Compute the mean, standard deviation and clipping bounds per device type.

    A value can fall exactly on a bound, so the moments use exact arithmetic. Squares would overflow
    even a decimal, so each value is split into high and low bits and the partial products are
    summed separately.
    """
    weight = F.col("weight").cast("decimal(19,0)")
    high_bits = F.shiftright("value", _HALF_BITS)
    low_bits = F.pmod("value", 2**_HALF_BITS)
    moments = histogram.groupBy("device_type_id").agg(
        F.sum("weight").alias("count"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum(weight * F.col("value")).alias("sum"),
        F.sum(weight * (high_bits * high_bits)).alias("upper_squares"),
        F.sum(weight * (high_bits * low_bits)).alias("cross_products"),
        F.sum(weight * (low_bits * low_bits)).alias("lower_squares"),
    )

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _clip_stats_from_moments(row, num_stddevs)
                    for row in batch.to_pylist()
                ]
            )

    return moments.mapInArrow(compute_batch_stats, _CLIP_STATS_SCHEMA)


def _clip_stats_from_moments(moments: dict, num_stddevs: int) -> dict:
    count = moments["count"]
    total = int(moments["sum"])
    sum_squares = (
        (int(moments["upper_squares"]) << 2 * _HALF_BITS)
        + (2 * int(moments["cross_products"]) << _HALF_BITS)
        + int(moments["lower_squares"])
    )
    scaled_variance = count * sum_squares - total * total
    scaled_margin = math.isqrt(num_stddevs * num_stddevs * scaled_variance)
    low = max(moments["least"], -((scaled_margin - total) // count))
    high = min(moments["greatest"], (total + scaled_margin) // count)
    return {
        "device_type_id": moments["device_type_id"],
        "kept": count,
        "mean_temperature": total / (count * MICROS),
        "stddev_temperature": math.sqrt(scaled_variance) / (count * MICROS),
        "low": low,
        "high": high,
        "settled": (low, high) == (moments["least"], moments["greatest"]),
    }
