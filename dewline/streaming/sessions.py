"""Gap-based sessionization of readings per device type name.

Spark's `session_window` would hold all humidity values of a hot key's unbounded session in one
state row. Instead, open sessions are stored as histograms in a table that each micro-batch updates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.functions.clock import MINUTE, SECOND, elapsed_micros, floor_time
from dewline.operators import aggregates
from dewline.operators.decode import decode
from dewline.operators.lookup import Lookup, build_type_name_lookup
from dewline.operators.quantiles import merge_histograms
from dewline.sources.folders import new_work_path
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable
from dewline.streaming import runner
from dewline.streaming.event_windows import WATERMARK_SECONDS
from dewline.streaming.runner import QueryHandle, cached

_SESSION_KEY = ("device_type", "first_time", "last_time")
_BOUNDS_SCHEMA = "device_type string, first_time timestamp, last_time timestamp"
_SESSION_SCHEMA = f"{_BOUNDS_SCHEMA}, avg_temperature double, median_humidity double, events_count bigint"
_CELL_SCHEMA = (
    f"{_BOUNDS_SCHEMA}, value bigint, weight bigint, temperature_sum decimal(38,0), "
    "temperature_count bigint"
)


def emit_sessions(
    messages: DataFrame,
    device_types: DataFrame,
    folder: str,
    gap_minutes: int = 5,
    watermark_seconds: int = WATERMARK_SECONDS,
) -> QueryHandle:
    """Emit a session's aggregates once the watermark is `gap_minutes` past its last reading.

    A reading is dropped as late if a session containing only that reading would already be closed.
    """
    spark = messages.sparkSession
    type_lookup = build_type_name_lookup(device_types)
    gap_micros = gap_minutes * MINUTE
    watermarks = VersionedTable(spark, f"{folder}/watermarks", "watermark bigint")
    open_histograms = VersionedTable(spark, f"{folder}/open", _CELL_SCHEMA)
    closed_sessions = VersionedTable(spark, f"{folder}/sessions", _SESSION_SCHEMA)

    def has_expired(time_column: str, before_batch: int) -> Column:
        watermark_row = watermarks.latest(before_batch).first()
        return (
            F.unix_micros(time_column) + gap_micros <= watermark_row["watermark"]
            if watermark_row
            else F.lit(False)
        )

    def build_histogram(batch: DataFrame, batch_id: int) -> DataFrame:
        is_on_time = F.col("event_time").isNotNull() & ~has_expired(
            "event_time", batch_id
        )
        return aggregates.build_reading_histogram(
            decode(batch).filter(is_on_time),
            ["device_type_id", floor_time("event_time", gap_micros).alias("piece")],
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )

    def update_sessions(histogram: DataFrame, batch_id: int) -> None:
        batch_watermarks = histogram.select(
            F.unix_micros("last_time") - watermark_seconds * SECOND
        )
        candidates = watermarks.latest(batch_id).union(batch_watermarks)
        watermarks.commit(
            candidates.agg(F.max("watermark").alias("watermark")), batch_id
        )
        is_closed = has_expired("last_time", batch_id + 1)

        previous_state = open_histograms.latest(batch_id)
        combined = (
            type_lookup.join(histogram)
            .select(*previous_state.columns)
            .unionByName(previous_state)
        )
        bucketed = combined.withColumn("piece", floor_time("first_time", gap_micros))
        with (
            cached(_compute_session_bounds(bucketed, gap_micros)) as bounds,
            cached(_merge_cells_by_session(bucketed, bounds)) as sessions,
        ):
            summaries = aggregates.summarize(sessions.filter(is_closed), _SESSION_KEY)
            closed_sessions.commit(summaries, batch_id)
            open_histograms.commit(sessions.filter(~is_closed), batch_id)

    query = runner.start_batches(
        messages, folder, update_sessions, reduce=build_histogram
    )
    return QueryHandle(query, closed_sessions.read_all)


def _compute_session_bounds(bucketed: DataFrame, gap_micros: int) -> DataFrame:
    """Return the session's first and last event time for each type name and time bucket.

    A bucket (the `piece` column) is as long as the session gap. It cannot span two sessions, so
    sessions are derived from one row per bucket regardless of how many readings it contains.
    """
    bucket_bounds = bucketed.groupBy("device_type", "piece").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    ordered_window = Window.partitionBy("device_type").orderBy("piece")
    previous_end = F.max("last_time").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = bucket_bounds.withColumn(
        "after_pause", elapsed_micros(previous_end, "first_time") > gap_micros
    )
    with_session_id = with_gap_flag.withColumn(
        "session", F.count_if("after_pause").over(ordered_window)
    )
    per_session = Window.partitionBy("device_type", "session")
    return with_session_id.select(
        "device_type",
        "piece",
        F.min("first_time").over(per_session).alias("first_time"),
        F.max("last_time").over(per_session).alias("last_time"),
    )


def _merge_cells_by_session(bucketed: DataFrame, bounds: DataFrame) -> DataFrame:
    without_bounds = bucketed.drop("first_time", "last_time")
    with_session_bounds = Lookup(bounds, ["device_type", "piece"]).join(without_bounds)
    return merge_histograms(
        with_session_bounds, _SESSION_KEY, aggregates.TEMPERATURE_MERGE_FUNCS
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 5, out: str | None = None
) -> DataFrame:
    """Sessionize the message stream and return the aggregates of the closed sessions."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "sessions")
    messages = tables.message_stream(at_once=True)
    return emit_sessions(messages, tables.device_types(), folder, gap_minutes).finish()
