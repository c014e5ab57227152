"""Message topics, used as sources and sinks and backed by Kafka or a folder."""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import schemas
from dewline.failures import SPARK_ERRORS, extract_root_cause
from dewline.sources import folders
from dewline.sources.tables import stream_files

StartingOffsets = Literal["latest", "earliest"]
# Start (inclusive) and end (exclusive) offsets, keyed by partition.
OffsetRanges = Mapping[int, tuple[int, int]]

KAFKA_FORMAT = "kafka"
# The Kafka connector's sentinel values for a partition's earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1
# Row groups are not splittable, so keep them small to decode a delivery on all cores in parallel.
ROW_GROUP_BYTES = 2 * 1024 * 1024


class Topic(Protocol):
    """A source and sink of messages: rows with at least `payload` and `broker_time` columns."""

    def read(
        self, spark: SparkSession, offsets: OffsetRanges | None = None
    ) -> DataFrame:
        """Read all messages, or only those in the given offset ranges."""

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        state_folder: str,
        at_once: bool = False,
    ) -> DataFrame:
        """Stream messages in bounded micro-batches, or with no batch size limit if `at_once`.

        `start` is ignored once the consumer has checkpointed its position.
        """

    def require_reachable(self, spark: SparkSession) -> None:
        """Raise ConnectionError unless the topic can be read."""

    def unread(self, spark: SparkSession, read_up_to: Mapping[int, int]) -> DataFrame:
        """Read messages starting at the given offsets. Unlisted partitions are read in full."""

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append the payloads as UTF-8, without keys. Retries reuse the same `delivery` name."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package.

    Publishing is at-least-once: a retried delivery is sent again. `options`, such as
    `kafka.security.protocol`, are passed to the connector unchanged.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_messages: int = 10_000_000

    def read(
        self, spark: SparkSession, offsets: OffsetRanges | None = None
    ) -> DataFrame:
        if offsets is None:
            return self._messages(
                spark.read, subscribe=self.name, startingOffsets="earliest"
            )
        starts, ends = (
            {part: bounds[i] for part, bounds in offsets.items()} for i in (0, 1)
        )
        assignment = {
            "assign": list(offsets),
            "startingOffsets": starts,
            "endingOffsets": ends,
        }
        options = {
            option: json.dumps({self.name: value})
            for option, value in assignment.items()
        }
        return self._messages(spark.read, **options)

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        state_folder: str,
        at_once: bool = False,
    ) -> DataFrame:
        limit = {} if at_once else {"maxOffsetsPerTrigger": self.max_batch_messages}
        return self._messages(
            spark.readStream, subscribe=self.name, startingOffsets=start, **limit
        )

    def require_reachable(self, spark: SparkSession) -> None:
        with _reraise_as_connection_error(
            f"cannot read the topic {self.name} at {self.servers}"
        ):
            self.read(spark).isEmpty()

    def unread(self, spark: SparkSession, read_up_to: Mapping[int, int]) -> DataFrame:
        # The connector needs every partition listed; read one Arrow batch per task to find them.
        partitions = self.read(spark).select("topic_partition")
        first_batches = partitions.mapInArrow(
            lambda batches: islice(batches, 1), partitions.schema
        )
        partition_ids = [part for (part,) in first_batches.distinct().collect()]
        offsets = {
            part: (read_up_to.get(part, _EARLIEST), _LATEST) for part in partition_ids
        }
        return self.read(spark, offsets) if offsets else self.read(spark).limit(0)

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        writer = messages.select(F.col("payload").alias("value")).write.format(
            KAFKA_FORMAT
        )
        with _reraise_as_connection_error(
            f"cannot publish to the topic {self.name} at {self.servers}"
        ):
            writer.options(**self._connection(), topic=self.name).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _messages(self, reader, **options) -> DataFrame:
        records = (
            reader.format(KAFKA_FORMAT).options(**options | self._connection()).load()
        )
        return records.select(
            F.col("partition").cast("long").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").cast("string").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subfolder per delivery, written atomically and idempotently.

    The "text" format stores one payload per line. The "parquet" format stores retained messages
    with their partition, offset and broker time. A file's position in the topic is its modification
    time in epoch milliseconds, exposed on streamed rows as the `position` column.
    """

    path: str
    file_format: Literal["text", "parquet"] = "text"
    max_batch_bytes: int | None = None

    def read(
        self, spark: SparkSession, offsets: OffsetRanges | None = None
    ) -> DataFrame:
        reader = spark.read.format(self.file_format).schema(self._schema())
        reader = reader.option("recursiveFileLookup", "true")
        messages = self._messages(reader.load(self._opened(spark)))
        if offsets is None:
            return messages
        if not offsets:
            return messages.limit(0)
        offset = F.col("topic_offset")
        bounds = F.col("value")
        starts, ends = zip(*offsets.values())
        # These min/max filters are pushed down to the scan, which skips out-of-range row groups.
        pruned = messages.filter(
            F.col("topic_partition").between(min(offsets), max(offsets))
        )
        pruned = pruned.filter((offset >= min(starts)) & (offset < max(ends)))
        joined = pruned.join(
            _build_partition_lookup(spark, offsets, "array<bigint>"), "topic_partition"
        )
        return joined.filter((offset >= bounds[0]) & (offset < bounds[1])).select(
            *messages.columns
        )

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        state_folder: str,
        at_once: bool = False,
    ) -> DataFrame:
        path = self._opened(spark)
        max_bytes = self.max_batch_bytes
        df = stream_files(
            spark, path, self._schema(), at_once, True, self.file_format, max_bytes
        )
        start_position = self._first_position(spark, start, state_folder)
        # Spark applies metadata filters during file listing, so excluded files are never opened.
        return _with_position(self._messages(df)).filter(
            F.col("position") >= start_position
        )

    def require_reachable(self, spark: SparkSession) -> None:
        with _reraise_as_connection_error(f"cannot read the topic in {self.path}"):
            self.read(spark)

    def unread(self, spark: SparkSession, read_up_to: Mapping[int, int]) -> DataFrame:
        start_offsets = _build_partition_lookup(spark, read_up_to, "bigint")
        start = F.col("value")
        joined = self.read(spark).join(start_offsets, "topic_partition", "left")
        return joined.filter(start.isNull() | (F.col("topic_offset") >= start)).drop(
            "value"
        )

    def sizes(self, spark: SparkSession, after: int) -> dict[int, int]:
        """Count the messages at each position greater than `after`."""
        new_messages = _with_position(self.read(spark)).filter(
            F.col("position") > after
        )
        return dict(new_messages.groupBy("position").count().collect())

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        if self.file_format == "text":
            messages = messages.select(_replace_line_breaks("payload"))
        writer = messages.write.format(self.file_format)
        if self.file_format == "parquet":
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        name = delivery or uuid.uuid4().hex
        folders.write_atomic_if_absent(
            messages.sparkSession, self.path, name, writer.save
        )

    def _opened(self, spark: SparkSession) -> str:
        """Return the topic path, creating the folder for a text topic if needed.

        A text topic may be read before its first delivery; a Parquet topic must already exist.
        """
        return (
            folders.ensure_path_exists(spark, self.path)
            if self.file_format == "text"
            else self.path
        )

    def _schema(self) -> str:
        return (
            "payload string" if self.file_format == "text" else schemas.MESSAGE_SCHEMA
        )

    def _messages(self, df: DataFrame) -> DataFrame:
        if self.file_format == "text":
            return df.withColumn(
                "broker_time", F.col("_metadata.file_modification_time")
            )
        return df

    def _first_position(
        self, spark: SparkSession, start: StartingOffsets, state_folder: str
    ) -> int:
        """Load or initialize the consumer's starting position.

        The position is stored in a folder name so that saving it is atomic.
        """
        for saved_position in folders.partition_values(
            spark, state_folder, "first_position"
        ):
            return int(saved_position)
        start_position = 0
        if start == "latest":
            files = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
            start_position = (
                _with_position(files).agg(F.max("position") + 1).first()[0] or 0
            )
            # Some file systems store mtime in seconds; wait so new files can't share an old mtime.
            time.sleep(min(1.0, max(0.0, start_position / 1000 + 1 - time.time())))
        folders.ensure_path_exists(
            spark, f"{state_folder}/first_position={start_position}"
        )
        return start_position


def _build_partition_lookup(
    spark: SparkSession, values: Mapping[int, object], value_type: str
) -> DataFrame:
    """Build a broadcast lookup table that maps each `topic_partition` to its `value`.

    A hash join avoids the linear search over partitions that chained conditions or a map literal
    would perform for every message.
    """
    entries = F.from_json(F.lit(json.dumps(dict(values))), f"map<string, {value_type}>")
    lookup = spark.range(1, numPartitions=1).select(F.explode(entries))
    return F.broadcast(
        lookup.select(F.col("key").cast("long").alias("topic_partition"), "value")
    )


def _replace_line_breaks(payload: str) -> Column:
    """Replace line breaks with tabs so that each payload fits on one line.

    JSON treats both the same: whitespace between tokens, and invalid inside a string.
    """
    return F.replace(
        F.replace(payload, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )


def _with_position(df: DataFrame) -> DataFrame:
    modified_at = df.metadataColumn("_metadata")["file_modification_time"]
    return df.withColumn("position", F.unix_millis(modified_at))


@contextmanager
def _reraise_as_connection_error(failure: str) -> Iterator[None]:
    try:
        yield
    except SPARK_ERRORS as error:
        raise ConnectionError(f"{failure}: {extract_root_cause(error)}") from error
