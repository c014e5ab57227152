"""Replay retained messages into a topic to rerun or test a streaming job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import timestamp_literal
from dewline.sources import folders
from dewline.sources.tables import stream_files
from dewline.sources.topics import ROW_GROUP_BYTES, FolderTopic


class Replay:
    """Partitions `messages` into staged deliveries that can be published one at a time.

    The topic is stored under the job's `folder`. Deliveries it already contains are skipped.
    """

    def __init__(self, messages: DataFrame, delivery: Column, folder: str):
        self._spark = spark = messages.sparkSession
        self._schema = messages.schema.toDDL()
        self.topic = FolderTopic(
            folders.ensure_path_exists(spark, f"{folder}/replayed"), "parquet"
        )
        self._waiting = f"{folders.create_scratch_folder(spark, folder)}/waiting"
        writer = messages.withColumn("delivery", delivery).write.partitionBy("delivery")
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(self._waiting)
        self.deliveries = [
            name
            for name in folders.partition_values(spark, self._waiting, "delivery")
            if not folders.exists(spark, f"{self.topic.path}/{name}")
        ]

    @classmethod
    def by_date(cls, messages: DataFrame, folder: str) -> "Replay":
        """Create a replay with one delivery per arrival date, named yyyy-MM-dd."""
        return cls(messages, F.to_date("broker_time"), folder)

    @classmethod
    def split_at(cls, messages: DataFrame, cutoff: str, folder: str) -> "Replay":
        """Split messages into two deliveries: "earlier" (arrived before `cutoff`) and "later"."""
        is_before_cutoff = F.col("broker_time") < timestamp_literal(cutoff)
        return cls(
            messages, F.when(is_before_cutoff, "earlier").otherwise("later"), folder
        )

    def stream(self) -> DataFrame:
        """Stream the published messages from the beginning of the topic."""
        return stream_files(self._spark, self.topic.path, self._schema)

    def release(self, delivery: str) -> None:
        """Atomically publish a delivery's staged messages, if any, to the topic."""
        if delivery in self.deliveries:
            staging_path = f"{self._waiting}/delivery={delivery}"
            folders.touch_files(self._spark, staging_path)
            folders.rename(self._spark, staging_path, f"{self.topic.path}/{delivery}")

    def unreleased(self) -> int:
        """Count the messages not yet published to the topic."""
        paths = (f"{self._waiting}/delivery={delivery}" for delivery in self.deliveries)
        pending = [path for path in paths if folders.exists(self._spark, path)]
        return (
            self._spark.read.schema(self._schema).parquet(*pending).count()
            if pending
            else 0
        )
