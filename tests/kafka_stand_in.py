"""A fake Kafka connector for tests that mimics the real options and columns using local files.

The directory in `kafka.bootstrap.servers` acts as the broker, with one log file per partition.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from dewline.sources.topics import KafkaTopic

NUM_PARTITIONS = 3


def produce(
    topic: KafkaTopic, partition: int, timestamp: datetime, payload: str
) -> None:
    """Append a message to a topic partition, simulating a producer."""
    with Path(topic.servers, f"{topic.name}-{partition}").open("a") as log:
        print(json.dumps([timestamp.isoformat(), payload]), file=log)


def register_fake_kafka(spark: SparkSession) -> str:
    """Register the format and return its name. Readers log their options in the broker directory."""

    class Client:
        def __init__(self, options):
            self.options = dict(options)
            self.broker = Path(options["kafka.bootstrap.servers"])
            if not self.broker.is_dir():
                raise TimeoutError("no broker answered")
            name = options.get("subscribe") or options.get("topic")
            all_partitions = json.dumps({name: [*range(NUM_PARTITIONS)]})
            ((self.topic, self.assigned),) = json.loads(
                options.get("assign", all_partitions)
            ).items()

        def records(self, partition):
            log = self.broker / f"{self.topic}-{partition}"
            return log.read_text().split("\n")[:-1] if log.exists() else []

        def offsets(self, offset_spec):
            ends = {
                str(partition): len(self.records(partition))
                for partition in self.assigned
            }
            if offset_spec in ("earliest", "latest"):
                return ends if offset_spec == "latest" else dict.fromkeys(ends, 0)
            requested = json.loads(offset_spec)[self.topic]
            return {
                key: {-2: 0, -1: end}.get(requested[key], requested[key])
                for key, end in ends.items()
            }

        def ranges(self, starts, ends):
            return [
                InputPartition((int(key), starts[key], end))
                for key, end in ends.items()
            ]

        def read(self, partition):
            partition_id, start, end = partition.value
            for offset, record in enumerate(
                self.records(partition_id)[start:end], start
            ):
                timestamp, payload = json.loads(record)
                timestamp = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
                yield None, payload.encode(), partition_id, offset, timestamp

    class Reader(Client, DataSourceReader):
        def partitions(self):
            ends = self.offsets(self.options.get("endingoffsets", "latest"))
            return self.ranges(self.offsets(self.options["startingoffsets"]), ends)

    class StreamReader(Client, DataSourceStreamReader):
        """Stores offsets in the broker because Spark does not pass read progress to Python sources."""

        def saved(self, name):
            offsets_path = self.broker / f"{self.topic}.{name}"
            if not offsets_path.exists():
                offsets_path.write_text(
                    json.dumps(self.offsets(self.options["startingoffsets"]))
                )
            return json.loads(offsets_path.read_text())

        def initialOffset(self):
            return {self.topic: self.saved("start")}

        def latestOffset(self):
            self.initialOffset()
            current, ends = self.saved("offered"), self.offsets("latest")
            if lag := sum(ends.values()) - sum(current.values()):
                limit = min(lag, int(self.options.get("maxoffsetspertrigger", lag)))
                current = {
                    key: offset - (offset - ends[key]) * limit // lag
                    for key, offset in current.items()
                }
                (self.broker / f"{self.topic}.offered").write_text(json.dumps(current))
            return {self.topic: current}

        def partitions(self, start, end):
            return self.ranges(start[self.topic], end[self.topic])

    class Writer(Client, DataSourceWriter):
        def write(self, iterator):
            for index, row in enumerate(iterator):
                assert list(row.asDict()) == ["value"]
                with (self.broker / f"{self.topic}-{index % NUM_PARTITIONS}").open(
                    "a"
                ) as log:
                    log.write(json.dumps(["2025-04-03T12:00", row.value]) + "\n")
            return WriterCommitMessage()

    class KafkaStandIn(DataSource):
        def schema(self):
            with (Client(self.options).broker / "options").open("a") as options_log:
                print(json.dumps(dict(self.options)), file=options_log)
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(KafkaStandIn)
    return KafkaStandIn.name()
