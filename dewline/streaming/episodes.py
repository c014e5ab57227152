"""State tracking for episodes that open and later close, such as alerts and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.sources.versioned import VersionedTable


class EpisodeLog:
    """A log to which each micro-batch atomically commits its newly closed rows and all open rows.

    The open rows are the next batch's state. Storing them in a table instead of keyed state lets a
    batch be pre-aggregated before the merge, so a hot key's rows are never shuffled to one task.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._table = VersionedTable(spark, folder, f"{schema}, is_open boolean")

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's rows, which must have an `is_open` column, and read them back."""
        return self._table.read(self._table.commit(df, batch_id))

    def open(self, before: int | None = None) -> DataFrame:
        """Return the currently open rows, or those that were open before the given batch."""
        return self._table.latest(before).filter("is_open").drop("is_open")

    def closed(self) -> DataFrame:
        """Return all closed rows."""
        return self._table.read_all().filter(~F.col("is_open")).drop("is_open")

    def all(self) -> DataFrame:
        """Return the union of the closed and currently open rows."""
        return self.closed().unionByName(self.open())
