"""Batch and streaming readers for the four input tables."""

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.session import set_utc_timezone
from dewline.sources import folders

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


class Tables:
    """The tables in a data folder, each a Parquet file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = set_utc_timezone(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def messages(self, spread: bool = True) -> DataFrame:
        """Read retained input messages. `spread` repartitions small inputs to decode in parallel."""
        return self._read("sensor_messages", schemas.MESSAGE_SCHEMA, spread)

    def readings(self, spread: bool = False) -> DataFrame:
        """Read the archive of typed readings. `spread` repartitions small inputs across cores."""
        return self._read("sensor_readings", schemas.READING_SCHEMA, spread)

    def device_types(self) -> DataFrame:
        """Read the initial device type ids and names, before any load is applied."""
        return self._read("device_types", schemas.DEVICE_TYPE_SCHEMA)

    def type_loads(self) -> DataFrame:
        """Read the submitted batches of device type upserts."""
        return self._read("device_type_loads", schemas.TYPE_LOAD_SCHEMA)

    def message_stream(self, at_once: bool = False) -> DataFrame:
        """Stream the retained input messages in micro-batches of bounded size.

        Files are not ordered by time, so a job with a watermark must set `at_once` to read them
        in a single batch.
        """
        path = self.path("sensor_messages")
        return stream_files(
            self.spark, path, schemas.MESSAGE_SCHEMA, at_once, spread=True
        )

    def reading_stream(self, at_once: bool = False, spread: bool = False) -> DataFrame:
        """Stream the reading archive in bounded micro-batches, or in one batch if `at_once`."""
        path = self.path("sensor_readings")
        return stream_files(self.spark, path, schemas.READING_SCHEMA, at_once, spread)

    def _read(self, table: str, schema: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return _repartition_if_few_splits(df, like=df) if spread else df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    at_once: bool = True,
    spread: bool = False,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a folder.

    `spread` repartitions small inputs across cores, and applies only to a single file.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if not at_once:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", max_batch_bytes or cores * BATCH_BYTES_PER_CORE
        )
    if not folders.is_file(spark, path):
        return reader.option("recursiveFileLookup", "true").load(path)
    # The file source requires a folder or a glob, so express the single file's path as a glob.
    stream = reader.load(f"{path[:-1]}[{path[-1]}]")
    return (
        _repartition_if_few_splits(stream, spark.read.load(path, file_format, schema))
        if spread
        else stream
    )


def _repartition_if_few_splits(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition `df` if the reference scan `like` would leave at least half the cores idle.

    A large input has enough splits and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * like.rdd.getNumPartitions() <= cores else df
