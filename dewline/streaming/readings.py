"""Record-level streaming jobs: raw ingestion, enrichment, archiving and deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.measures import normalize_negative_zero
from dewline.operators.aggregates import has_id_and_time
from dewline.operators.decode import decode
from dewline.operators.lookup import enrich_with_type_name
from dewline.schemas import MEASURES, READING_FIELDS
from dewline.sources.folders import materialize, new_work_path
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable
from dewline.streaming import runner
from dewline.streaming.runner import QueryHandle

_ARCHIVE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, broker_time timestamp, "
    f"{schemas.READING_SCHEMA}, event_date date"
)


def stream_raw_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each raw message to Parquet exactly once and return the resulting table."""
    messages = Tables(spark, data_dir).message_stream()
    return runner.start_parquet_sink(
        messages, out or new_work_path(spark, "retained")
    ).finish()


def stream_enrich_readings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich streamed readings with type names from a device type snapshot taken at startup."""
    tables = Tables(spark, data_dir)
    enriched = enrich_with_type_name(
        decode(tables.message_stream()), materialize(tables.device_types())
    )
    return runner.start_parquet_sink(
        enriched, out or new_work_path(spark, "enriched")
    ).finish()


def ingest_messages(messages: DataFrame, folder: str) -> QueryHandle:
    """Write each message exactly once: decoded to `archive` if valid, otherwise to `quarantine`."""
    spark = messages.sparkSession
    archive = VersionedTable(
        spark, f"{folder}/archive", _ARCHIVE_SCHEMA, partition_by="event_date"
    )
    quarantine = VersionedTable(spark, f"{folder}/quarantine", schemas.MESSAGE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        readings = batch.filter(has_id_and_time())
        archive.commit(
            readings.withColumn("event_date", F.to_date("event_time")), batch_id
        )
        quarantine.commit(batch.filter(~has_id_and_time()).hint("rebalance"), batch_id)

    rejected_payload = F.when(~has_id_and_time(), F.col("payload"))
    decoded = decode(messages).withColumn("payload", rejected_payload)
    return QueryHandle(
        runner.start_batches(decoded, folder, write_batch), archive.read_all
    )


def stream_ingest_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the message stream into a date-partitioned archive of readings and return it."""
    folder = out or new_work_path(spark, "ingest")
    return ingest_messages(Tables(spark, data_dir).message_stream(), folder).finish()


def deduplicate_readings(messages: DataFrame, retention: str = "2 days") -> DataFrame:
    """Return a deduplicated stream of readings, keeping each in state for at least `retention`.

    The watermark delay is `retention`, and a reading is evicted once the watermark is that far
    past it. State expires by arrival time: with event time, all readings from a producer whose
    clock was reset would be dropped as late.
    """
    readings = decode(messages).filter(has_id_and_time())
    normalized = readings.withColumns(
        {name: normalize_negative_zero(F.col(name)) for name in MEASURES}
    )
    projected = normalized.select(*READING_FIELDS, "broker_time")
    locally_deduplicated = projected.mapInArrow(
        _deduplicate_before_shuffle, projected.schema
    )
    watermarked = locally_deduplicated.withWatermark("broker_time", retention)
    return watermarked.dropDuplicatesWithinWatermark(list(READING_FIELDS)).drop(
        "broker_time"
    )


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so the shuffle does not send a whole retry storm to one task."""
    for batch in batches:
        by_reading = pa.Table.from_batches([batch]).group_by(
            READING_FIELDS, use_threads=False
        )
        first_arrivals = by_reading.aggregate([("broker_time", "min")])
        yield from first_arrivals.rename_columns(
            {"broker_time_min": "broker_time"}
        ).to_batches()


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    retention: str = "2 days",
    out: str | None = None,
) -> DataFrame:
    """Write the message stream's deduplicated readings to Parquet and return them."""
    readings = deduplicate_readings(
        Tables(spark, data_dir).message_stream(at_once=True), retention
    )
    return runner.start_parquet_sink(
        readings, out or new_work_path(spark, "distinct-readings")
    ).finish()
