"""Exact medians and percentiles of groups of any size.

The input is a histogram. Each cell has the group's keys, an integer `value` and a `weight`, the
number of rows with that value. Building it is an ordinary aggregation, which is partially
aggregated before the shuffle and distributes a skewed group by value. A value may appear in
several cells of a group, and cells with a null value are not ranked.

Sensors have a limited resolution, so a group rarely has more than a few hundred cells and can be
ranked in one task. An oversized group is first compacted in parallel, keeping full resolution only
in the few value bands that contain the target ranks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.operators.lookup import Lookup
from dewline.sources.folders import materialize

MAX_GROUP_CELLS = 1_000_000
# Oversized groups are detected by sampling; this is the expected sample size of a group at the limit.
SAMPLED_CELLS = 1000
BAND_BITS = 16

MergeFuncs = Mapping[str, Callable[[str], Column]]


def build_histogram(
    df: DataFrame, keys: Sequence[Column | str], value: Column
) -> DataFrame:
    """Count rows by keys and value to produce histogram cells."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def merge_histograms(
    histogram_df: DataFrame, keys: Sequence[str], merges: MergeFuncs | None = None
) -> DataFrame:
    """Merge cells by group and value; `merges` maps extra columns to their aggregate functions."""
    return histogram_df.groupBy(*keys, "value").agg(*_merge_aggs(merges))


def compute_order_statistics(
    histogram_df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = (),
    merges: MergeFuncs | None = None,
) -> DataFrame:
    """Compute exact order statistics for each group.

    `histogram_df` is read more than once, so it should be materialized or cached. Keys must not be
    null. In addition to the keys, `weight` and the columns in `merges`, the result has:

    - `middle_sum`: the sum of the two middle values, which is twice the median.
    - `p<percent>`: the smallest value with at least that percentage of values at or below it.
    """
    rank_conditions = _target_rank_conditions(percents)
    cumulative_df = _with_cumulative_weights(
        _compact_histogram(histogram_df, keys, rank_conditions, merges), keys
    )
    stats_df = cumulative_df.groupBy(*keys).agg(
        *_merge_aggs(merges), *_order_statistic_aggs(rank_conditions)
    )
    middle_sum = F.col("lower_middle") + F.col("upper_middle")
    return stats_df.withColumn("middle_sum", middle_sum).drop(
        "lower_middle", "upper_middle"
    )


def _merge_aggs(merges: MergeFuncs | None) -> list[Column]:
    return [
        merge(name).alias(name)
        for name, merge in {"weight": F.sum, **(merges or {})}.items()
    ]


def _target_rank_conditions(percents: Sequence[int]) -> dict[str, Column]:
    """Map each statistic to a condition that is true for cells at or above its target rank."""
    cumulative_weight = F.col("weight_through")
    total_weight = F.col("weight_total")
    return {
        "lower_middle": cumulative_weight * 2 >= total_weight,
        "upper_middle": cumulative_weight * 2 > total_weight,
        **{
            f"p{percent}": cumulative_weight * 100 >= total_weight * percent
            for percent in percents
        },
    }


def _order_statistic_aggs(rank_conditions: Mapping[str, Column]) -> list[Column]:
    return [
        F.min(F.when(condition, F.col("value"))).alias(name)
        for name, condition in rank_conditions.items()
    ]


def _with_cumulative_weights(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum(F.when(F.col("value").isNotNull(), F.col("weight")))
    return histogram_df.withColumns(
        {
            "weight_through": weight.over(cumulative_window),
            "weight_total": weight.over(group_window),
        }
    )


def _compact_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str],
    rank_conditions: Mapping[str, Column],
    merges: MergeFuncs | None,
) -> DataFrame:
    """Compact each oversized group to fit in one task, preserving the target statistics."""
    fraction = min(1.0, SAMPLED_CELLS / MAX_GROUP_CELLS)
    sample_counts_df = (
        histogram_df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    oversized_df = sample_counts_df.filter(F.col("count") > fraction * MAX_GROUP_CELLS)
    if oversized_df.isEmpty():
        return histogram_df

    oversized_lookup = Lookup(materialize(oversized_df.select(*keys)), keys)
    compacted_df = oversized_lookup.join(histogram_df, "left_semi")
    value_range = compacted_df.agg(F.max("value") - F.min("value")).first()[0]
    num_levels = max(1, ((value_range or 0).bit_length() - 1) // BAND_BITS)
    for level in range(num_levels, 0, -1):
        compacted_df = materialize(
            _collapse_non_target_bands(
                compacted_df, keys, rank_conditions, merges, level * BAND_BITS
            )
        )
    return (
        oversized_lookup.join(histogram_df, "left_anti")
        .select(*compacted_df.columns)
        .unionByName(compacted_df)
    )


def _collapse_non_target_bands(
    histogram_df: DataFrame,
    keys: Sequence[str],
    rank_conditions: Mapping[str, Column],
    merges: MergeFuncs | None,
    bits: int,
) -> DataFrame:
    """Collapse each band of 2**bits values into one cell, unless it contains a target rank.

    No value moves past a target value, so the target ranks are preserved.
    """
    band = F.shiftleft(F.shiftright("value", bits), bits)
    bands_df = merge_histograms(histogram_df.withColumn("value", band), keys)
    target_bands_df = materialize(
        _with_cumulative_weights(bands_df, keys)
        .groupBy(*keys)
        .agg(*_order_statistic_aggs(rank_conditions))
    )
    is_target_band = band.isin(*[F.col(name) for name in rank_conditions])
    collapsed_value = F.when(is_target_band, F.col("value")).otherwise(band)
    joined_df = Lookup(target_bands_df, keys).join(histogram_df)
    return merge_histograms(
        joined_df.withColumn("value", collapsed_value), keys, merges
    )
