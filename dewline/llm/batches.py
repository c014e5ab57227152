"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.llm.columns import utf8_text

SLICE_BYTES = 1 << 20
SUM_SLICE_SIZE = 1 << 14
SUM_FAN_IN = 256
PARTIAL_SUM_SCHEMA = "start long, values binary"
# Odd multiplier for 64-bit hash mixing: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a model of bounded size. Each Python worker calls `factory` only once."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    map_fn: Callable[[pa.BinaryArray], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to full texts, returning `passthrough_cols` plus the columns in `schema`."""
    input_df = docs.select(*passthrough_cols, utf8_text())
    output_schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    names = output_schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *map_fn(batch["text"])], names=names
            )

    return input_df.mapInArrow(map_batches, output_schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` bytes of `text`."""
    for batch in batches:
        _, offsets = flatten_text_bytes(batch["text"])
        for start, end in iter_key_runs(offsets[:-1] // target_bytes):
            yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and the start offsets, followed by the end offset."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_key_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) bounds of each run of consecutive rows with equal `keys`."""
    return pairwise([*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of `keys`."""
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_partial_sum_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's partial sum as a batch matching `PARTIAL_SUM_SCHEMA`."""
    starts = range(0, len(vector), SUM_SLICE_SIZE)
    values = [vector[start : start + SUM_SLICE_SIZE].tobytes() for start in starts]
    return pa.record_batch({"start": pa.array(starts, pa.int64()), "values": values})


def merge_partial_sums(partial_sums: DataFrame, size: int, dtype: type) -> np.ndarray:
    """Sum the per-task vectors serialized by `to_partial_sum_batch`.

    Executors run a two-level tree aggregation per slice: first within groups of `SUM_FAN_IN`
    tasks, then across the subtotals.
    """

    def make_reducer(input_dtype: type):
        def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for values in batch["values"]:
                    total = total + np.frombuffer(
                        values.as_buffer(), input_dtype
                    ).astype(np.float64)
            yield pa.record_batch(
                {"start": batch["start"][:1], "values": [total.tobytes()]}
            )

        return sum_slices

    parallelism = partial_sums.sparkSession.sparkContext.defaultParallelism
    bucketed_df = partial_sums.withColumn(
        "team", F.floor(F.spark_partition_id() / SUM_FAN_IN)
    )
    subtotals = (
        bucketed_df.groupBy("start", "team")
        .applyInArrow(make_reducer(dtype), PARTIAL_SUM_SCHEMA)
        .coalesce(parallelism)
    )
    totals = (
        subtotals.groupBy("start")
        .applyInArrow(make_reducer(np.float64), PARTIAL_SUM_SCHEMA)
        .coalesce(parallelism)
    )
    result = np.zeros(size)
    for start, values in totals.collect():
        result[start : start + SUM_SLICE_SIZE] = np.frombuffer(values)
    return result


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate total text size in bytes, adding a per-row overhead to account for empty texts."""
    return docs.agg(F.sum(F.octet_length(utf8_text()) + 32)).first()[0] or 0


def get_task_count(spark: SparkSession, min_tasks: int) -> int:
    """Return the greater of `min_tasks` and the session's shuffle partition count."""
    return max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
