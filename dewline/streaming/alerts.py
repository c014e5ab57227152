"""Streaming jobs that raise and clear silence and out-of-range alerts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import MINUTE, SECOND, elapsed_micros, floor_time
from dewline.functions.measures import NOMINAL_RANGES, floor_div
from dewline.operators.aggregates import summarize_windows
from dewline.operators.decode import decode
from dewline.operators.lookup import build_type_name_lookup
from dewline.sources.folders import new_work_path
from dewline.sources.replay import Replay
from dewline.sources.tables import Tables
from dewline.streaming import runner
from dewline.streaming.episodes import EpisodeLog
from dewline.streaming.event_windows import closed_window_cells
from dewline.streaming.runner import QueryHandle

log = logging.getLogger(__name__)

_PAUSE_SCHEMA = (
    "device_type_id bigint, silent_from timestamp, resumed_at timestamp, length bigint"
)
_RANGE_ALERT_SCHEMA = (
    "device_type string, measure string, side string, first_window timestamp, "
    "last_window timestamp, window_count bigint, peak double, cleared_at timestamp"
)
_METRIC_BY_MEASURE = {"temperature": "avg_temperature", "humidity": "median_humidity"}


def start_silence_alerts(
    messages: DataFrame, device_types: DataFrame, folder: str, minutes: int = 30
) -> QueryHandle:
    """Alert when a known device type sends no messages for more than `minutes` of broker time.

    Micro-batches must be in arrival order. Each type has an open pause, measured from its last
    message or the start of the stream, which is reported once it exceeds the threshold.
    """
    type_lookup = build_type_name_lookup(device_types)
    pause_log = EpisodeLog(messages.sparkSession, f"{folder}/pauses", _PAUSE_SCHEMA)
    exceeds_threshold = F.col("length") > minutes * MINUTE

    def aggregate_activity(batch: DataFrame, batch_id: int) -> DataFrame:
        # Gaps within a threshold-sized bucket can't alert, so its first and last arrivals suffice.
        time_bucket = floor_time("broker_time", minutes * MINUTE)
        grouped = decode(batch).groupBy("device_type_id", time_bucket.alias("period"))
        broker_time = F.col("broker_time")
        return grouped.agg(
            F.min(broker_time).alias("first"), F.max(broker_time).alias("last")
        )

    def process_batch(activity: DataFrame, batch_id: int) -> None:
        bounds = activity.agg(
            F.unix_micros(F.min("first")), F.unix_micros(F.max("last"))
        ).first()
        start, end = (F.timestamp_micros(F.lit(micros)) for micros in bounds)
        state = type_lookup.table.join(
            pause_log.open(before=batch_id), "device_type_id", "left"
        )
        last_seen = state.select(
            "device_type_id", F.coalesce("silent_from", start).alias("last")
        )
        spans = type_lookup.join(activity, "left_semi").unionByName(
            last_seen, allowMissingColumns=True
        )
        pauses = _get_pauses_after_spans(spans, end).filter(
            exceeds_threshold | F.col("is_open")
        )
        _log_alerts(
            "silence", pause_log.commit(pauses, batch_id).filter(exceeds_threshold)
        )

    def read_alerts() -> DataFrame:
        seconds = floor_div(F.col("length"), SECOND).alias("silent_seconds")
        alerts = type_lookup.join(pause_log.all().filter(exceeds_threshold))
        return alerts.select(
            "device_type_id", "device_type", "silent_from", "resumed_at", seconds
        )

    return QueryHandle(
        runner.start_batches(
            messages, folder, process_batch, reduce=aggregate_activity
        ),
        read_alerts,
    )


def _get_pauses_after_spans(spans: DataFrame, now: Column) -> DataFrame:
    """Return the pause after each activity span. A type's last pause is open, measured to `now`."""
    resumed_at = F.lead("first").over(
        Window.partitionBy("device_type_id").orderBy("period")
    )
    return spans.select(
        "device_type_id",
        F.col("last").alias("silent_from"),
        resumed_at.alias("resumed_at"),
        elapsed_micros("last", F.coalesce(resumed_at, now)).alias("length"),
        resumed_at.isNull().alias("is_open"),
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, minutes: int = 30, out: str | None = None
) -> DataFrame:
    """Replay the messages day by day and return both cleared and open silence alerts."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "silence-alerts")
    replay = Replay.by_date(tables.messages(), folder)
    return start_silence_alerts(
        replay.stream(), tables.device_types(), folder, minutes
    ).finish(replay)


def start_range_alerts(
    messages: DataFrame, device_types: DataFrame, folder: str
) -> QueryHandle:
    """Alert while a type name's closed windows stay above, or stay below, the nominal range."""
    type_lookup = build_type_name_lookup(device_types)
    alert_log = EpisodeLog(
        messages.sparkSession, f"{folder}/alerts", _RANGE_ALERT_SCHEMA
    )

    def process_batch(closed_cells: DataFrame, batch_id: int) -> None:
        new_runs = _to_single_window_runs(
            summarize_windows(type_lookup.join(closed_cells))
        )
        runs = _merge_consecutive_runs(
            new_runs.unionByName(alert_log.open(before=batch_id).drop("cleared_at"))
        )
        _log_alerts(
            "range", alert_log.commit(runs.filter(F.col("side") != "within"), batch_id)
        )

    cells = closed_window_cells(decode(messages))
    return QueryHandle(
        runner.start_batches(cells, folder, process_batch), alert_log.all
    )


def _to_single_window_runs(windows: DataFrame) -> DataFrame:
    """Unpivot each non-null window metric into a one-window run labeled high, low or within."""
    checks = []
    for measure, metric in _METRIC_BY_MEASURE.items():
        value, (low, high) = F.col(metric), NOMINAL_RANGES[measure]
        side = F.when(value > high, "high").when(value < low, "low").otherwise("within")
        check = F.struct(
            F.lit(measure).alias("measure"), side.alias("side"), value.alias("peak")
        )
        checks.append(check)
    runs = windows.select(
        "device_type",
        F.inline(F.array(*checks)),
        F.col("window_start").alias("first_window"),
        F.col("window_start").alias("last_window"),
        F.lit(1).alias("window_count"),
    )
    return runs.filter(F.col("peak").isNotNull())


def _merge_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Merge consecutive runs with the same `side` (gaps and islands).

    Each window partition has at most one row per minute covered by the batch.
    """
    window = Window.partitionBy("device_type", "measure").orderBy("first_window")
    side_changed = ~F.col("side").eqNullSafe(F.lag("side").over(window))
    numbered = runs.withColumn("turns", side_changed).withColumn(
        "run", F.count_if("turns").over(window)
    )
    merged = numbered.groupBy("device_type", "measure", "run", "side").agg(
        F.min("first_window").alias("first_window"),
        F.max("last_window").alias("last_window"),
        F.sum("window_count").alias("window_count"),
        F.when(F.col("side") == "low", F.min("peak"))
        .otherwise(F.max("peak"))
        .alias("peak"),
    )
    cleared_at = F.lead("first_window").over(window)
    return merged.withColumns(
        {"cleared_at": cleared_at, "is_open": cleared_at.isNull()}
    )


def stream_range_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the range check on the message stream and return both cleared and open alerts."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "range-alerts")
    return start_range_alerts(
        tables.message_stream(at_once=True), tables.device_types(), folder
    ).finish()


def _log_alerts(alert_type: str, alerts: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        counts = alerts.agg(
            F.count_if("is_open"), F.count_if(~F.col("is_open"))
        ).first()
        log.info("%s alerts: %d open, %d just ended", alert_type, *counts)
