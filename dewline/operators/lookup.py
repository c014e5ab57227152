"""Skew-resistant many-to-one lookup joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 16


class Lookup:
    """A lookup table with at most one row per key, for batch or streaming joins.

    Its size is estimated once. Tables up to `MAX_BROADCAST_BYTES` are broadcast. Larger ones are
    replicated `SALTS` times (more on a large cluster) for a salted shuffle join that spreads hot keys
    across tasks. In batch queries, adaptive query execution further splits skewed partitions.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.size_bytes = _estimate_size_bytes(table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is inner, left, left_semi or left_anti."""
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(self.table), self.keys, how)
        num_salts = max(
            SALTS, 2 * math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
        )
        replicated = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        # Unlike a random salt, the partition id is stable across task retries.
        salted = df.withColumn("salt", F.spark_partition_id() % num_salts)
        return salted.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )


def build_type_name_lookup(device_types: DataFrame) -> Lookup:
    """Build a lookup that adds `device_type` by joining on `device_type_id`."""
    type_names = device_types.select(
        F.col("id").alias("device_type_id"), F.col("type_name").alias("device_type")
    )
    return Lookup(type_names, ["device_type_id"])


def filter_known_types(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Keep rows whose `device_type_id` exists in `device_types`."""
    return build_type_name_lookup(device_types).join(readings, "left_semi")


def enrich_with_type_name(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Replace each reading's type id with its name, dropping readings of unknown type."""
    enriched = build_type_name_lookup(device_types).join(readings)
    return enriched.select("event_time", "temperature", "humidity", "device_type")


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes, which dictionary-encoded Parquet files understate."""
    row_size = sum(
        (_value_size(table[f.name], f.dataType) for f in table.schema), F.lit(16)
    )
    return table.agg(F.sum(row_size)).first()[0] or 0


def _value_size(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType):
        return 8 + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return _value_size(F.array_join(value, " " * 16, ""), data_type.elementType)
    if isinstance(data_type, ArrayType):
        return 8 + 8 * F.zeroifnull(F.array_size(value))
    if isinstance(data_type, StructType):
        return 8 + sum(
            _value_size(value[field.name], field.dataType) for field in data_type
        )
    return 8
