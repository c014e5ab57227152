"""Tables kept up to date by streaming upserts. Late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.texts import window_label
from dewline.operators import aggregates
from dewline.operators.decode import decode
from dewline.operators.loads import upsert
from dewline.operators.lookup import Lookup, filter_known_types, build_type_name_lookup
from dewline.operators.quantiles import merge_histograms
from dewline.schemas import ARRIVAL_ORDER, MEASURES, WINDOW_KEY
from dewline.sources.folders import new_work_path
from dewline.sources.replay import Replay
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable
from dewline.streaming import runner
from dewline.streaming.runner import QueryHandle


def start_latest_readings_upsert(
    messages: DataFrame, device_types: DataFrame, folder: str
) -> QueryHandle:
    """Upsert each known type's reading count and latest reading (by event time, then arrival)."""
    type_lookup = build_type_name_lookup(device_types)
    readings = type_lookup.join(
        decode(messages).filter(aggregates.has_id_and_time()), "left_semi"
    )
    per_type = readings.groupBy("device_type_id").agg(
        F.max(F.struct("event_time", *ARRIVAL_ORDER, *MEASURES)).alias("newest"),
        F.count("*").alias("events_count"),
    )
    latest_columns = [
        F.col("newest")[name].alias(name) for name in ("event_time", *MEASURES)
    ]
    latest_readings = type_lookup.join(per_type).select(
        "device_type_id", "device_type", *latest_columns, "events_count"
    )
    return _start_upsert_query(latest_readings, ["device_type_id"], folder)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream messages into a table of the latest reading per device type and return it."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "latest-readings")
    return start_latest_readings_upsert(
        tables.message_stream(), tables.device_types(), folder
    ).finish()


def start_quantiles_upsert(
    messages: DataFrame,
    device_types: DataFrame,
    folder: str,
    percents: Sequence[int] = (5, 50, 95),
    accuracy: int = 1000,
) -> QueryHandle:
    """Upsert approximate quantiles per known type and measure, with rank error <= 1/`accuracy`."""
    readings = filter_known_types(decode(messages), device_types)
    values = readings.unpivot(
        "device_type_id", list(MEASURES), "measure", "value"
    ).dropna()
    fractions = [percent / 100 for percent in percents]
    quantiles = values.groupBy("device_type_id", "measure").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", fractions, accuracy).alias("estimates"),
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates"))
    keys = ["device_type_id", "measure", "percent"]
    exploded = quantiles.select("*", by_percent.alias("percent", "estimate"))
    return _start_upsert_query(
        exploded.select(*keys, "value_count", "estimate"), keys, folder
    )


def stream_approx_quantiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream messages into a table of running approximate quantiles and return it."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "quantiles")
    return start_quantiles_upsert(
        tables.message_stream(), tables.device_types(), folder
    ).finish()


def start_window_aggregates_upsert(
    messages: DataFrame, device_types: DataFrame, folder: str
) -> QueryHandle:
    """Upsert one-minute window aggregates over all data so far, revising them for late readings.

    A window can be revised at any time, so its histogram is stored in a table partitioned by hour
    instead of in streaming state. Each batch reads and rewrites only the affected partitions, one
    merged histogram each, and recomputes quantiles only for the affected groups. Its cost does not
    grow with the number of earlier batches.
    """
    spark = messages.sparkSession
    type_lookup = build_type_name_lookup(device_types)
    last_delivery = F.max(F.to_date("broker_time")).alias("last_delivery")
    hour = F.date_format("window_start", "yyyy-MM-dd-HH")
    merge_funcs = {**aggregates.TEMPERATURE_MERGE_FUNCS, "last_delivery": F.max}

    def build_histogram(batch: DataFrame, batch_id: int = 0) -> DataFrame:
        histogram = type_lookup.join(
            aggregates.build_window_histogram(decode(batch), last_delivery)
        ).drop("device_type_id")
        return histogram.withColumn("hour", hour)

    schema = (
        f"{schemas.AGGREGATE_SCHEMA}, revisions bigint, last_delivery date, hour string"
    )
    table = VersionedTable(spark, f"{folder}/table", schema, partition_by="hour")
    histogram_schema = build_histogram(messages).schema
    histogram_table = VersionedTable(
        spark, f"{folder}/cells", histogram_schema, partition_by="hour"
    )

    def upsert_batch(histogram: DataFrame, batch_id: int) -> None:
        hours = table.partitions_of(histogram)
        combined = histogram_table.latest(batch_id, hours).unionByName(histogram)
        histogram_table.commit(
            merge_histograms(combined, ["hour", *WINDOW_KEY], merge_funcs), batch_id
        )
        affected_keys = Lookup(histogram.select(*WINDOW_KEY).distinct(), WINDOW_KEY)
        affected_histograms = affected_keys.join(
            histogram_table.read(batch_id), "left_semi"
        )
        recomputed = aggregates.summarize(affected_histograms, WINDOW_KEY, merge_funcs)

        existing = table.latest(batch_id, hours)
        with_revisions = recomputed.join(
            existing.select(*WINDOW_KEY, "revisions"), list(WINDOW_KEY), "left"
        )
        updates = with_revisions.withColumns(
            {
                "window_time": window_label("window_start"),
                "hour": hour,
                "revisions": F.zeroifnull("revisions") + 1,
            }
        )
        table.commit(upsert(existing, updates, *WINDOW_KEY), batch_id)
        histogram_table.drop_own_history(batch_id)

    query = runner.start_batches(messages, folder, upsert_batch, reduce=build_histogram)
    return QueryHandle(query, lambda: table.latest().drop("hour"))


def stream_window_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay messages day by day, upserting their window aggregates, and return the table."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "window-upsert")
    replay = Replay.by_date(tables.messages(), folder)
    return start_window_aggregates_upsert(
        replay.stream(), tables.device_types(), folder
    ).finish(replay)


def _start_upsert_query(
    updates: DataFrame, keys: Sequence[str], folder: str
) -> QueryHandle:
    """Upsert the updated rows of a streaming aggregation into a table, one version per batch."""
    table = VersionedTable(updates.sparkSession, f"{folder}/table", updates.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merged = upsert(table.latest(before=batch_id), batch, *keys)
        table.commit(merged, batch_id)

    return QueryHandle(
        runner.start_batches(updates, folder, upsert_batch, mode="update"), table.latest
    )
