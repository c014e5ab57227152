"""Enrichment of readings from a device type lookup table that changes while the stream runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import timestamp_literal
from dewline.operators import aggregates
from dewline.operators.decode import decode
from dewline.operators.loads import get_latest_type_names, split_loads
from dewline.operators.lookup import build_type_name_lookup
from dewline.sources.folders import new_work_path
from dewline.sources.replay import Replay
from dewline.sources.tables import Tables
from dewline.sources.type_stores import FolderTypeStore, TypeStore
from dewline.sources.versioned import VersionedTable
from dewline.streaming import runner
from dewline.streaming.runner import QueryHandle, cached

_DELIVERY_AGGREGATE_SCHEMA = (
    "delivery_date date, device_type string, avg_temperature double, median_humidity double, "
    "events_count bigint"
)


def aggregate_deliveries(
    messages: DataFrame, store: TypeStore, folder: str
) -> QueryHandle:
    """Aggregate each micro-batch by arrival date and type name, reloading the names per batch."""
    results = VersionedTable(
        messages.sparkSession, f"{folder}/aggregates", _DELIVERY_AGGREGATE_SCHEMA
    )

    def build_histogram(batch: DataFrame, batch_id: int) -> DataFrame:
        readings = decode(batch).filter(aggregates.has_id_and_time())
        delivery_date = F.to_date("broker_time").alias("delivery_date")
        return aggregates.build_reading_histogram(
            readings, [delivery_date, "device_type_id"]
        )

    def write_aggregates(histogram: DataFrame, batch_id: int) -> None:
        with cached(store.read()) as device_types:
            enriched = build_type_name_lookup(device_types).join(histogram)
            results.commit(
                aggregates.summarize(enriched, ["delivery_date", "device_type"]),
                batch_id,
            )

    return QueryHandle(
        runner.start_batches(
            messages, folder, write_aggregates, reduce=build_histogram
        ),
        results.read_all,
    )


def stream_type_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay messages day by day in one run, upserting the type loads due before each day."""
    tables = Tables(spark, data_dir)
    folder = out or new_work_path(spark, "type-refresh")
    store = FolderTypeStore(spark, f"{folder}/device_types")
    store.create_if_absent(tables.device_types())
    valid_loads, _ = split_loads(tables.type_loads())
    replay = Replay.by_date(tables.messages(), folder)

    query_handle = aggregate_deliveries(replay.stream(), store, folder)
    pending_loads = valid_loads
    with runner.stopping(query_handle.query):
        for date in replay.deliveries:
            is_due = F.col("loaded_at") < timestamp_literal(date)
            store.upsert(get_latest_type_names(pending_loads.filter(is_due)))
            pending_loads = valid_loads.filter(~is_due)
            replay.release(date)
            runner.process_all_available(query_handle.query)
    return query_handle.result()
