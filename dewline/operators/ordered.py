"""Running aggregates over ordered groups that are too large for one task.

A window function sorts a whole group in a single task. Here the rows are range-partitioned by sort
order into slices of roughly equal size, so a skewed group spans many of them. Each slice is
aggregated independently, then combined with the carry-over from the group's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline.functions.clock import floor_time, add_micros
from dewline.sources.folders import materialize

SAMPLES_PER_SLICE = 50
_SLICE_COLUMN = "order_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's rows. Create one with `total`, `peak` or `latest`."""

    value: Column
    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combined: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value,
        running=F.sum,
        of_slice=lambda values, sort_key: F.sum(values),
        combined=lambda local, carryover: F.zeroifnull(local) + F.zeroifnull(carryover),
    )


def peak(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null if there are no values."""
    return RunningAggregate(
        value,
        running=F.max,
        of_slice=lambda values, sort_key: F.max(values),
        combined=F.greatest,
    )


def latest(value: Column) -> RunningAggregate:
    """Return a running aggregate that tracks the last non-null value."""
    return RunningAggregate(
        value,
        running=lambda values: F.last(values, ignorenulls=True),
        of_slice=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combined=F.coalesce,
    )


class OrderedRows:
    """Materialized rows, range-partitioned into slices by `keys`, then `order_by`.

    Keys must not be null, and `order_by` must be unique within a group. Without keys the whole
    table is one group.

    The input is materialized once, without repartitioning. Slice bounds are estimated from a
    sample, so the rows are shuffled only to co-locate each slice.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        materialized_df = materialize(df)
        sort_key = F.struct(*keys, *order_by)
        bounds = _compute_range_bounds(
            materialized_df.select(sort_key.alias("position")), self._slices
        )
        self._sliced = with_rank(
            materialized_df, _SLICE_COLUMN, sort_key, bounds, self._slices - 1
        )

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, which are cheap to read again."""
        return self._sliced.drop(_SLICE_COLUMN)

    def with_preceding(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates per group, excluding the current row."""
        return self._scanned(aggregates, last_row=-1)

    def with_running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates per group, including the current row."""
        return self._scanned(aggregates, last_row=Window.currentRow)

    def _scanned(
        self, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> DataFrame:
        slice_window = _cumulative_window(
            [_SLICE_COLUMN, *self._keys], self._order, last_row
        )
        partial_df = self._sliced.repartitionById(
            self._slices, _SLICE_COLUMN
        ).withColumns(
            {
                name: agg.running(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: only a slice's first group can carry over, so at most one row per slice.
        carryover_df = F.broadcast(self._carried(aggregates))
        combined_cols = [
            agg.combined(F.col(name), F.col(f"carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        joined_df = partial_df.join(carryover_df, [_SLICE_COLUMN, *self._keys], "left")
        return joined_df.select(*self.rows.columns, *combined_cols)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice that continues a group, aggregate the group's preceding slices."""
        sort_key = F.struct(*self._order)
        slice_aggs = [
            agg.of_slice(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
        per_slice_df = self._sliced.groupBy(_SLICE_COLUMN, *self._keys).agg(*slice_aggs)
        preceding_window = _cumulative_window(self._keys, [_SLICE_COLUMN], last_row=-1)
        carryover_cols = [
            agg.running(F.col(name)).over(preceding_window).alias(f"carried_{name}")
            for name, agg in aggregates.items()
        ]
        continues_group = (F.count("*").over(preceding_window) > 0).alias("continues")
        flagged_df = per_slice_df.select(
            _SLICE_COLUMN, *self._keys, *carryover_cols, continues_group
        )
        return flagged_df.filter("continues").drop("continues")


def with_rank(
    df: DataFrame, name: str, value: Column, sorted_array: Column, max_length: int
) -> DataFrame:
    """Add a column counting the elements of `sorted_array` <= `value`, using binary search.

    The array must have no more than `max_length` elements.
    """
    df = df.withColumn(name, F.lit(0))
    rank = F.col(name)
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        can_advance = F.get(sorted_array, rank + (step - 1)) <= value
        df = df.withColumn(name, rank + F.when(can_advance, step).otherwise(0))
    return df


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    """Return each pair of consecutive rows in a group as `<column>_before` and `<column>_after`.

    `order_col` must be unique within a group, and `block` must be a coarser bucket of it that holds
    a bounded number of rows. Rows are paired within each block, then across block boundaries.
    Unlike `OrderedRows`, this shuffles the rows only once.
    """
    value_cols = [name for name in df.columns if name not in keys]
    blocks_df = df.withColumn("block", block)

    def build_pairs(
        source_df: DataFrame, window: WindowSpec, first_prefix: str, last_prefix: str
    ) -> DataFrame:
        return source_df.select(
            *keys,
            *[
                F.lag(last_prefix + name).over(window).alias(f"{name}_before")
                for name in value_cols
            ],
            *[F.col(first_prefix + name).alias(f"{name}_after") for name in value_cols],
        )

    boundaries_df = blocks_df.groupBy(*keys, "block").agg(
        *[F.min_by(name, order_col).alias(f"first_{name}") for name in value_cols],
        *[F.max_by(name, order_col).alias(f"last_{name}") for name in value_cols],
    )
    within_block_df = build_pairs(
        blocks_df, Window.partitionBy(*keys, "block").orderBy(order_col), "", ""
    )
    cross_block_df = build_pairs(
        boundaries_df, Window.partitionBy(*keys).orderBy("block"), "first_", "last_"
    )
    return within_block_df.unionByName(cross_block_df).filter(
        F.col(f"{order_col}_before").isNotNull()
    )


def with_lookback(
    df: DataFrame, time_col: str, period: int, lookback: int
) -> DataFrame:
    """Assign rows to a `period`, copying those within `lookback` of its end into the next one.

    A window function that looks back no further than that can then be partitioned by period.
    The copies are flagged as `borrowed` and must be dropped after applying the window function.
    """
    if lookback > period:
        raise ValueError("the lookback must not be longer than the period")
    period_start = floor_time(time_col, period)
    periods = F.array_distinct(
        F.array(period_start, floor_time(add_micros(time_col, lookback), period))
    )
    exploded_df = df.withColumn("period", F.explode(periods))
    return exploded_df.withColumn("borrowed", F.col("period") != period_start)


def _compute_range_bounds(sort_keys_df: DataFrame, num_slices: int) -> Column:
    """Return a constant, sorted array of bounds that split a sample into `num_slices` equal parts."""
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(1, sort_keys_df.count()))
    sample_df = sort_keys_df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("position")).alias("all")
    )
    bounds = F.transform(
        F.array_repeat(F.size("all").cast("long"), num_slices - 1),
        lambda size, index: F.get("all", (size * (index + 1) / num_slices).cast("int")),
    )
    # JSON loses timestamp precision, but any bounds give correct results as long as they are sorted.
    bounds_json = sample_df.select(F.to_json(F.array_compact(bounds))).first()[0]
    return F.sort_array(F.from_json(F.lit(bounds_json), sample_df.schema[0].dataType))


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], last_row: int
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, last_row)
