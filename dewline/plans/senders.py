"""Sender diagnostics: clock skew, retries and availability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import DAY, MILLISECOND, MINUTE, SECOND, elapsed_micros
from dewline.functions.measures import floor_div
from dewline.operators.aggregates import has_id_and_time
from dewline.operators.decode import decode
from dewline.operators.lookup import Lookup, filter_known_types, build_type_name_lookup
from dewline.operators.ordered import OrderedRows, peak
from dewline.operators.quantiles import build_histogram, compute_order_statistics
from dewline.schemas import READING_FIELDS
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

_MINUTES_PER_DAY = DAY // MINUTE


def sender_clock_report(
    spark: SparkSession, data_dir: str, reset_days: int = 30
) -> DataFrame:
    """Report the lag between event time and broker time for each known type.

    A clock that runs ahead advances the watermark and makes other types' readings late. A reading
    that is more than `reset_days` behind is assumed to come from a clock that was reset.
    """
    tables = Tables(spark, data_dir)
    readings_df = decode(tables.messages()).filter(has_id_and_time())
    lag_ms = floor_div(elapsed_micros("event_time", "broker_time"), MILLISECOND)
    lags_df = build_type_name_lookup(tables.device_types()).join(
        build_histogram(readings_df, ["device_type_id"], lag_ms)
    )

    lag, weight = F.col("value"), F.col("weight")
    histogram_df = materialize(lags_df).withColumns(
        {
            "ahead_readings": F.when(lag < 0, weight).otherwise(0),
            "most_ahead_ms": F.greatest(-lag, F.lit(0)),
            "reset_readings": F.when(
                lag > reset_days * DAY // MILLISECOND, weight
            ).otherwise(0),
        }
    )
    keys = ["device_type_id", "device_type"]
    merges = {"ahead_readings": F.sum, "most_ahead_ms": F.max, "reset_readings": F.sum}
    return compute_order_statistics(histogram_df, keys, (50, 99), merges).select(
        *keys,
        weight.alias("readings"),
        F.col("p50").alias("median_lag_ms"),
        F.col("p99").alias("p99_lag_ms"),
        *merges,
    )


def retry_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (1, 10, 60, 600, 3600, 21600, 86400, 172800),
    trigger_seconds: int = 1,
) -> DataFrame:
    """Count the retries that each candidate deduplication horizon (in seconds) would miss.

    A retry is any arrival of a reading after its first. This simulates `deduplicate_readings` with
    a micro-batch every `trigger_seconds`: a reading's state expires once an earlier batch contains
    an arrival two horizons after it, and a missed retry creates new state. Copies of a reading
    within a batch share one entry.
    """
    decoded_df = decode(Tables(spark, data_dir).messages()).filter(has_id_and_time())
    arrival_micros = F.unix_micros("broker_time")
    batch_id = floor_div(arrival_micros, trigger_seconds * SECOND).alias("batch")
    arrivals_df = materialize(
        decoded_df.groupBy(*READING_FIELDS, batch_id).agg(
            F.count("*").alias("copies"),
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
        )
    )
    ordered_batches = OrderedRows(
        arrivals_df.groupBy("batch").agg(F.max("last").alias("last")), [], ["batch"]
    )
    prior_max_arrival_df = materialize(
        ordered_batches.with_preceding(clock=peak(F.col("last"))).drop("last")
    )
    by_reading = (
        Lookup(prior_max_arrival_df, ["batch"])
        .join(arrivals_df)
        .groupBy(*READING_FIELDS)
    )
    duplicates_df = by_reading.agg(
        (F.sum("copies") - 1).alias("retries"),
        F.sort_array(F.collect_list(F.struct("first", "clock"))).alias("batches"),
    ).filter(F.col("retries") > 0)
    total_retries = F.zeroifnull(F.sum("retries"))

    def build_state(created_at: Column, missed_count: Column) -> Column:
        return F.struct(created_at.alias("since"), missed_count.alias("missed"))

    def build_retry_metrics(horizon: int) -> Column:
        def update_state(state: Column, batch: Column) -> Column:
            is_expired = batch["clock"] - state["since"] >= 2 * horizon * SECOND
            return F.when(
                is_expired, build_state(batch["first"], state["missed"] + 1)
            ).otherwise(state)

        final_state = F.aggregate(
            "batches", build_state(F.col("batches")[0]["first"], F.lit(0)), update_state
        )
        missed_retries = F.zeroifnull(F.sum(final_state["missed"]))
        return F.struct(
            F.lit(horizon).alias("horizon_seconds"),
            total_retries.alias("retries"),
            missed_retries.alias("missed_retries"),
            F.zeroifnull(F.try_divide(missed_retries, total_retries)).alias(
                "missed_share"
            ),
        )

    sweep = F.array(*map(build_retry_metrics, sorted(set(horizons)))).alias("sweep")
    return duplicates_df.agg(sweep).select(F.inline("sweep"))


def type_availability(
    spark: SparkSession, data_dir: str, max_gap_days: int = 31
) -> DataFrame:
    """Compute the fraction of minutes reported and the longest outage per known type and date.

    A day with no readings has availability 0 and an outage of 1,440 minutes. The calendar covers
    archive dates with a reading of any id, plus gaps of up to `max_gap_days` between them; a longer
    gap is assumed to come from a faulty clock.
    """
    tables = Tables(spark, data_dir)
    day_keys = ["device_type_id", "event_date"]
    readings_df = tables.readings().filter(F.col("event_time").isNotNull())
    minutes_df = readings_df.select(
        "device_type_id",
        F.to_date("event_time").alias("event_date"),
        floor_div(F.pmod(F.unix_micros("event_time"), DAY), MINUTE).alias("minute"),
    )
    minutes_df = materialize(minutes_df.distinct())
    known_type_df = filter_known_types(minutes_df, tables.device_types())

    previous_minute = F.lag("minute", default=-1).over(
        Window.partitionBy(*day_keys).orderBy("minute")
    )
    by_day = known_type_df.withColumn(
        "outage", F.col("minute") - previous_minute - 1
    ).groupBy(*day_keys)
    trailing_outage = _MINUTES_PER_DAY - 1 - F.max("minute")
    active_days_df = by_day.agg(
        F.count("*").alias("minutes_reported"),
        (F.count("*") / _MINUTES_PER_DAY).alias("availability"),
        F.greatest(F.max("outage"), trailing_outage).alias("longest_outage_minutes"),
    )

    def fill_date_gap(date: Column, index: Column) -> Column:
        gap_days = F.date_diff(F.get("dates", index + 1), date) - 1
        return F.sequence(
            date, date + F.when(gap_days <= max_gap_days, gap_days).otherwise(0)
        )

    dates_df = minutes_df.agg(F.sort_array(F.collect_set("event_date")).alias("dates"))
    calendar = dates_df.select(F.flatten(F.transform("dates", fill_date_gap))).scalar()
    device_types_df = tables.device_types().withColumn("calendar", calendar)
    date_spine_df = device_types_df.select("id", F.explode("calendar")).toDF(*day_keys)
    no_data_defaults = {
        "minutes_reported": 0,
        "availability": 0.0,
        "longest_outage_minutes": _MINUTES_PER_DAY,
    }
    return date_spine_df.join(active_days_df, day_keys, "left").fillna(no_data_defaults)
