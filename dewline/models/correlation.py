"""Pairwise temperature correlation between device types."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.measures import exact_sum, floor_div
from dewline.models.inputs import compute_hourly_medians, get_plausible_temperatures
from dewline.sources.tables import Tables

TILE_TYPES = 256
# Summing this many products of two plausible medians (as `middle_sum`) cannot overflow 64 bits.
TILE_HOURS = 512

_SUMS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_PAIR_SUMS = ", ".join(
    f"{name} bigint" for name in ("id_a", "id_b", "shared_hours", *_SUMS)
)


def type_pair_correlation(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly medians for type pairs sharing at least `min_hours`.

    A self-join would produce one row per pair per hour. Instead, the type-by-hour matrix is
    multiplied in bounded-size tiles, producing one row of partial sums per pair every three weeks.
    The sums are exact, so a constant series is detected reliably and yields null.
    """
    tables = Tables(spark, data_dir)
    num_tiles = max(1, math.ceil(tables.device_types().count() / TILE_TYPES))
    hourly_medians = compute_hourly_medians(get_plausible_temperatures(tables))
    tiled = hourly_medians.select(
        "device_type_id",
        "hour",
        "middle_sum",
        F.pmod(F.hash("device_type_id"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("other_tile"),
    )
    partial_sums = tiled.groupBy(
        floor_div(F.col("hour"), TILE_HOURS).alias("period"),
        F.least("tile", "other_tile").alias("lower_tile"),
        F.greatest("tile", "other_tile").alias("upper_tile"),
    ).applyInPandas(_compute_pair_sums, _PAIR_SUMS)
    pairs = partial_sums.groupBy("id_a", "id_b").agg(
        F.sum("shared_hours").alias("shared_hours"),
        *[exact_sum(F.col(name)).alias(name) for name in _SUMS],
    )

    def comoment(x: str, y: str) -> Column:
        sum_x, sum_y, sum_xy = (F.col(f"sum_{name}") for name in (x, y, x + y))
        return (F.col("shared_hours") * sum_xy - sum_x * sum_y).cast("double")

    correlation = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    eligible_pairs = pairs.where(F.col("shared_hours") >= min_hours)
    return eligible_pairs.select(
        "id_a", "id_b", "shared_hours", correlation.alias("correlation")
    )


def _compute_pair_sums(hours: pd.DataFrame) -> pd.DataFrame:
    """Compute partial sums over shared hours for the pairs within one tile or across two tiles."""
    ids, first_row, row_idx = np.unique(
        hours["device_type_id"], return_index=True, return_inverse=True
    )
    col_idx, distinct_hours = pd.factorize(hours["hour"])
    mask = np.zeros((len(ids), len(distinct_hours)), dtype=np.int64)
    values = np.zeros_like(mask)
    mask[row_idx, col_idx] = 1
    values[row_idx, col_idx] = hours["middle_sum"]

    shared_hours = mask @ mask.T
    sums = values @ mask.T
    sum_squares = (values * values) @ mask.T
    tile, other_tile = (
        hours[name].to_numpy()[first_row] for name in ("tile", "other_tile")
    )
    a, b = np.nonzero(np.triu(shared_hours, 1) * (other_tile[:, None] == tile))
    return pd.DataFrame(
        {
            "id_a": ids[a],
            "id_b": ids[b],
            "shared_hours": shared_hours[a, b],
            "sum_a": sums[a, b],
            "sum_b": sums[b, a],
            "sum_aa": sum_squares[a, b],
            "sum_bb": sum_squares[b, a],
            "sum_ab": (values @ values.T)[a, b],
        }
    )
