"""Analyze the late data a job would drop if it advanced its watermark after every message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    add_micros,
)
from dewline.functions.measures import floor_div
from dewline.operators.aggregates import build_reading_histogram, summarize
from dewline.operators.decode import decode
from dewline.operators.lookup import Lookup, build_type_name_lookup
from dewline.operators.ordered import OrderedRows, peak
from dewline.schemas import ARRIVAL_ORDER, MEASURES, MESSAGE_KEY, WINDOW_KEY
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables
from dewline.streaming.event_windows import WATERMARK_SECONDS


def get_arrivals_with_max_event_time(
    messages_df: DataFrame,
    device_types_df: DataFrame,
    min_delay_seconds: int,
    measures: bool = False,
) -> DataFrame:
    """Return timestamped readings of known types, with the prior max event time as `newest_seen`.

    As with a watermark, earlier readings of any id count towards the maximum. It is set for all
    readings that are late under a delay of `min_delay_seconds`, and may be null for the others.

    The max event time per arrival second bounds `newest_seen` for that second's readings. Only
    readings that may be late by these bounds, or may set a new maximum, are sorted.
    """
    decoded_df = decode(messages_df).filter(F.col("event_time").isNotNull())
    columns = [
        *ARRIVAL_ORDER,
        "device_type_id",
        "event_time",
        *(MEASURES if measures else ()),
    ]
    readings_df = materialize(decoded_df.select(*columns)).withColumns(
        {
            "window_start": floor_time("event_time", MINUTE),
            "second": floor_time("broker_time", SECOND),
        }
    )
    bounded_df = Lookup(
        materialize(_max_event_time_by_second(readings_df)), ["second"]
    ).join(readings_df)

    may_be_late = (
        _lateness_micros(min_delay_seconds, F.greatest("before", "within")) >= 0
    )
    needs_sort = may_be_late | F.coalesce(
        F.col("event_time") > F.col("before"), F.lit(True)
    )
    ordered_rows = OrderedRows(
        bounded_df.filter(needs_sort).select(*columns, "window_start"),
        [],
        ARRIVAL_ORDER,
    )
    arrivals_df = ordered_rows.with_preceding(
        newest_seen=peak(F.col("event_time"))
    ).unionByName(
        bounded_df.filter(~needs_sort).select(*columns, "window_start"),
        allowMissingColumns=True,
    )
    return build_type_name_lookup(device_types_df).join(arrivals_df)


def late_readings(
    spark: SparkSession, data_dir: str, watermark_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return readings that arrived after the watermark had closed their one-minute window."""
    tables = Tables(spark, data_dir)
    readings_df = get_arrivals_with_max_event_time(
        tables.messages(), tables.device_types(), watermark_seconds
    )
    return readings_df.filter(_is_late(watermark_seconds)).select(
        *MESSAGE_KEY,
        "device_type",
        "event_time",
        add_micros("newest_seen", -watermark_seconds * SECOND).alias("watermark"),
        floor_div(_lateness_micros(watermark_seconds), MILLISECOND).alias("late_by_ms"),
    )


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    delays: Sequence[int] = (0, 2, 5, 10, 30, 60, 300, 3600),
) -> DataFrame:
    """Count the readings and aggregate rows that each candidate delay (in seconds) would drop."""
    tables = Tables(spark, data_dir)
    delays = sorted(set(delays))
    by_group = get_arrivals_with_max_event_time(
        tables.messages(), tables.device_types(), delays[0]
    ).groupBy(*WINDOW_KEY)
    group_counts_df = by_group.agg(
        F.count("*").alias("readings"),
        *[F.count_if(_is_late(delay)).alias(f"late_{delay}") for delay in delays],
    )
    total_readings = F.zeroifnull(F.sum("readings"))

    def build_loss_metrics(delay: int) -> Column:
        late_count = F.col(f"late_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            total_readings.alias("readings"),
            F.zeroifnull(F.sum(late_count)).alias("late_count"),
            F.zeroifnull(F.try_divide(F.sum(late_count), total_readings)).alias(
                "late_share"
            ),
            F.count_if(late_count > 0).alias("affected_groups"),
            F.count_if(late_count == F.col("readings")).alias("lost_groups"),
        )

    return group_counts_df.agg(
        F.array(*map(build_loss_metrics, delays)).alias("sweep")
    ).select(F.inline("sweep"))


def live_backfill_reconcile(
    spark: SparkSession, data_dir: str, watermark_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compare live and fully backfilled aggregates for groups that dropped late readings."""
    tables = Tables(spark, data_dir)
    readings_df = get_arrivals_with_max_event_time(
        tables.messages(), tables.device_types(), watermark_seconds, measures=True
    )
    histogram_df = build_reading_histogram(
        readings_df, [*WINDOW_KEY, _is_late(watermark_seconds).alias("late")]
    )
    sides = F.when(F.col("late"), F.lit(["full"])).otherwise(F.lit(["full", "live"]))
    exploded_df = materialize(histogram_df).withColumn("side", F.explode(sides))
    by_group = summarize(exploded_df, [*WINDOW_KEY, "side"]).groupBy(*WINDOW_KEY)

    def get_metric(side: str, metric: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(metric)))

    measures = ("avg_temperature", "median_humidity")
    live_count = F.zeroifnull(get_metric("live", "events_count"))
    same_mean, same_median = (
        get_metric("live", m).eqNullSafe(get_metric("full", m)) for m in measures
    )
    status = F.when(live_count == 0, "missing").when(
        same_mean & same_median, "count_only"
    )
    comparison_df = by_group.agg(
        status.otherwise("changed").alias("status"),
        live_count.alias("live_count"),
        get_metric("full", "events_count").alias("full_count"),
        *[
            get_metric(side, m).alias(f"{side}_{m}")
            for m in measures
            for side in ("live", "full")
        ],
    )
    return comparison_df.filter(F.col("live_count") < F.col("full_count"))


def _max_event_time_by_second(readings_df: DataFrame) -> DataFrame:
    """Return the max event time `within` and `before` each arrival `second`."""
    seconds_df = readings_df.groupBy("second").agg(F.max("event_time").alias("within"))
    seconds_df = seconds_df.withColumn("hour", floor_time("second", HOUR))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours_df = seconds_df.groupBy("hour").agg(F.max("within").alias("within"))
    carryover_df = hours_df.select(
        "hour", F.max("within").over(preceding_window.orderBy("hour")).alias("carried")
    )
    prior_max_in_hour = F.max("within").over(
        preceding_window.partitionBy("hour").orderBy("second")
    )
    prior_max = F.greatest(prior_max_in_hour, "carried").alias("before")
    return seconds_df.join(carryover_df, "hour").select("second", "within", prior_max)


def _lateness_micros(
    watermark_seconds: int, max_event_time: Column | str = "newest_seen"
) -> Column:
    """Return microseconds from the end of the reading's window to the watermark at its arrival."""
    return elapsed_micros("window_start", max_event_time) - (
        MINUTE + watermark_seconds * SECOND
    )


def _is_late(watermark_seconds: int) -> Column:
    return F.coalesce(_lateness_micros(watermark_seconds) >= 0, F.lit(False))
