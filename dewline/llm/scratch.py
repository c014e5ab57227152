"""Materialization of intermediate tables for the corpus operators."""

from pyspark.sql import DataFrame

from dewline.sources.folders import materialize

PARTITIONS_PER_FILE = 32


def materialize_compact(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a DataFrame much smaller than the corpus, such as hashes or links.

    Shuffle partitions are sized for full texts, so one file per partition would create many small
    files.
    """
    spark = df.sparkSession
    # A cluster that is still scaling up has few cores, so also derive a lower bound from the
    # shuffle partition count.
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_FILE
    )
    return materialize(
        df.coalesce(max(min_partitions, spark.sparkContext.defaultParallelism))
    )
