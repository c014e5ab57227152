"""Join per-group results back to their rows when a hot key may cover much of the corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import get_task_count
from dewline.llm.columns import indices

# Several salt buckets (slices) may hash to one partition, so each is well below a partition's size.
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 1000


def salted_join(
    df: DataFrame, table: DataFrame, key: str, sizes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `table` on `key`, salting hot keys to avoid skew.

    `sizes` is a materialized table with each key's row count in `copies`. It affects only
    performance, not the result. Rows with a hot key are salted by hashing their other columns, and
    only that key's row of `table` is replicated to each salt bucket. Each bucket is a fixed share of
    all rows, so the broadcast has fewer than `SLICES_PER_TASK` hashes per task for any input.
    """
    spark = df.sparkSession
    target_buckets = SLICES_PER_TASK * get_task_count(
        spark, spark.sparkContext.defaultParallelism
    )
    total_rows = sizes.agg(F.sum("copies")).first()[0] or 0
    rows_per_bucket = max(MIN_SLICE_ROWS, math.ceil(total_rows / target_buckets))
    hot_keys = (
        sizes.filter(F.col("copies") > rows_per_bucket)
        .groupBy(F.xxhash64(key).alias("key_hash"))
        .agg(F.ceil(F.sum("copies") / rows_per_bucket).alias("slices"))
    )

    def add_bucket_count(join_side: DataFrame) -> DataFrame:
        hashed = join_side.withColumn("key_hash", F.xxhash64(key))
        return hashed.join(F.broadcast(hot_keys), "key_hash", "left")

    num_buckets = F.coalesce("slices", F.lit(1))
    row_hash = F.xxhash64(*(name for name in df.columns if name != key))
    salted = add_bucket_count(df).select(
        *df.columns, F.pmod(row_hash, num_buckets).alias("slice")
    )
    replicated = add_bucket_count(table).select(
        *table.columns, F.explode(indices(num_buckets)).alias("slice")
    )
    return salted.join(replicated, [key, "slice"], how).drop("slice")
