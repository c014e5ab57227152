"""Helpers for starting, draining and stopping streaming queries."""

import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.session import default_options, is_local
from dewline.sources.folders import scratch_scope
from dewline.sources.replay import Replay

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.005
_PARTITIONS = "spark.sql.shuffle.partitions"
_BATCH_ROWS_PER_PARTITION = 1_000_000

# RocksDB keeps state off-heap and checkpoints changelogs, so state size is not limited by memory.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class QueryHandle:
    """A running query and a callable that reads its output so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self, replay: Replay | None = None) -> DataFrame:
        """`drain` the query and return its result."""
        drain(self.query, replay)
        return self.result()


class _BatchBarrier:
    """Blocks a query before its next batch so it can be stopped without leaving partial output."""

    def __init__(self):
        self.closed = threading.Event()
        self.reached = threading.Event()

    def guard(self, spark: SparkSession, handle: BatchHandler) -> BatchHandler:
        def guarded_handler(batch: DataFrame, batch_id: int) -> None:
            if self.closed.is_set():
                self.reached.set()
                # Sleep in the JVM so that stopping the query raises the interrupt Spark expects.
                spark._jvm.Thread.sleep(60_000)
                raise InterruptedError("the query is stopping")
            with scratch_scope(spark):
                handle(batch, batch_id)

        return guarded_handler


_batch_barriers: WeakKeyDictionary[StreamingQuery, _BatchBarrier] = WeakKeyDictionary()


def start_batches(
    stream: DataFrame,
    folder: str,
    handle: BatchHandler,
    mode: str = "append",
    reduce: Callable[[DataFrame, int], DataFrame] | None = None,
    trigger_seconds: float = 0,
    prepare: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that checkpoints to `folder` and calls `handle` on each non-empty batch.

    The batch, or the result of `reduce`, is computed once and cached. The handler can therefore
    read it many times, or not at all, without rereading the source or leaving state uncommitted.
    Any scratch tables it creates are removed after the batch. `prepare` runs before every batch,
    while the query is not polling for new input.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if prepare:
            prepare()
        with cached(reduce(batch, batch_id) if reduce else batch) as rows:
            if rows.count():
                handle(rows, batch_id)

    return start_uncached_query(stream, folder, process_batch, mode, trigger_seconds)


def start_uncached_query(
    stream: DataFrame,
    folder: str,
    handle: BatchHandler,
    mode: str = "append",
    trigger_seconds: float = 0,
) -> StreamingQuery:
    """Start a query that calls `handle` on every batch uncached. Each action rereads the source."""
    spark = stream.sparkSession
    barrier = _BatchBarrier()
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        barrier.guard(spark, handle)
    )
    query = _start_query(spark, writer, folder, trigger_seconds)
    _batch_barriers[query] = barrier
    return query


def start_parquet_sink(stream: DataFrame, folder: str) -> QueryHandle:
    """Start a query that appends each row of the stream exactly once to a Parquet table."""
    spark = stream.sparkSession
    table_path = f"{folder}/rows"
    query = _start_query(
        spark, stream.writeStream.format("parquet").option("path", table_path), folder
    )
    return QueryHandle(
        query, lambda: spark.read.schema(stream.schema.toDDL()).parquet(table_path)
    )


@contextmanager
def sized_for(spark: SparkSession, batch_rows: int | None) -> Iterator[None]:
    """Size shuffle partitions to `batch_rows` for queries first started inside the block.

    The session's partition count is tuned for full tables and remains the upper bound. Every state
    partition is loaded and committed in each batch, however small. No-op if `batch_rows` is None.
    """
    original_partitions = spark.conf.get(_PARTITIONS, None)
    if batch_rows is not None:
        cores = spark.sparkContext.defaultParallelism
        target_partitions = cores * math.ceil(
            batch_rows / (cores * _BATCH_ROWS_PER_PARTITION)
        )
        spark.conf.set(
            _PARTITIONS, min(target_partitions, int(spark.conf.get(_PARTITIONS)))
        )
    try:
        yield
    finally:
        if original_partitions is None:
            spark.conf.unset(_PARTITIONS)
        else:
            spark.conf.set(_PARTITIONS, original_partitions)


def await_first_trigger(query: StreamingQuery) -> None:
    """Wait until the query has checkpointed its starting offsets or has terminated."""
    while query.isActive and not query.lastProgress and not _is_idle(query):
        time.sleep(_POLL_SECONDS)


def await_idle(query: StreamingQuery, stop_event: threading.Event) -> None:
    """Wait until the query has no input available or has terminated, or `stop_event` is set."""
    while query.isActive and not _is_idle(query) and not stop_event.is_set():
        time.sleep(_POLL_SECONDS)


def process_all_available(query: StreamingQuery) -> None:
    """Wait until the query has processed all available input and emitted any finalized results."""
    # The first call can return early if a trigger polled the source before the call was made.
    query.processAllAvailable()
    query.processAllAvailable()


def drain(query: StreamingQuery, replay: Replay | None = None) -> None:
    """Process all available input, or each delivery of a replay in order, then stop the query."""
    with stopping(query):
        for delivery in replay.deliveries if replay else []:
            replay.release(delivery)
            process_all_available(query)
        process_all_available(query)


@contextmanager
def stopping(
    query: StreamingQuery, deadline_seconds: float | None = None
) -> Iterator[StreamingQuery]:
    """Stop the query on exit: immediately on error, otherwise after its current micro-batch.

    If `deadline_seconds` is set, a batch that exceeds it is interrupted and rerun on restart.
    """
    try:
        yield query
        deadline = time.monotonic() + (
            math.inf if deadline_seconds is None else deadline_seconds
        )
        # A query without a barrier has an exactly-once table sink and is safe to stop at any time.
        if barrier := _batch_barriers.get(query):
            barrier.closed.set()
            while query.isActive and query.status["isTriggerActive"]:
                if barrier.reached.wait(_POLL_SECONDS) or time.monotonic() > deadline:
                    break
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. It is recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_delivery_name(batch: DataFrame, batch_id: int) -> str:
    """Return a name unique to this batch and checkpoint. Must be called inside a batch handler."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id:010d}"


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_seconds: float = 0,
) -> StreamingQuery:
    options = dict(_STATE_OPTIONS)
    if is_local(spark):
        # State partitions are not coalesced, so the default 200 would all commit in every batch.
        options[_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    with default_options(spark, options):
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
