"""Overall and running totals of readings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import SECOND
from dewline.functions.measures import MICROS, floor_div, to_micros
from dewline.operators import summaries
from dewline.operators.decode import decode
from dewline.operators.lookup import filter_known_types, build_type_name_lookup
from dewline.operators.ordered import OrderedRows, total
from dewline.schemas import ARRIVAL_ORDER, MEASURES
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

# Maximum number of readings, and of per-type output counts, that a task holds in memory.
CHUNK_SIZE = 100_000
# Branching factor of the hierarchical prefix sum over chunks.
FAN_OUT = 256


def reading_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived reading count and each measure's exact sum and mean."""
    totals = Tables(spark, data_dir).readings().agg(*summaries.measure_totals())
    sums = {
        name: F.zeroifnull(F.col(f"{name}_sum").cast("double") / MICROS)
        for name in MEASURES
    }
    means = {
        name: F.zeroifnull(F.try_divide(sums[name], f"{name}_count"))
        for name in MEASURES
    }
    return totals.select(
        "total",
        *[value.alias(f"sum_{name}") for name, value in sums.items()],
        *[value.alias(f"avg_{name}") for name, value in means.items()],
    )


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived readings per known type, returning 0 for types with no readings."""
    tables = Tables(spark, data_dir)
    counts = (
        tables.readings()
        .groupBy("device_type_id")
        .agg(F.count("*").alias("events_count"))
    )
    device_types = tables.device_types().toDF("device_type_id", "device_type")
    return device_types.join(counts, "device_type_id", "left").fillna(
        {"events_count": 0}
    )


def reading_summary_line(
    spark: SparkSession, data_dir: str, seconds: int = 0
) -> DataFrame:
    """Return the publisher summary for the whole archive, using `seconds` as the elapsed time."""
    tables = Tables(spark, data_dir)
    totals = summaries.totals_by_type(
        tables.readings(), build_type_name_lookup(tables.device_types())
    )
    return summaries.summarize_totals(totals, tables.device_types(), seconds)


def summary_every_ten_readings(
    spark: SparkSession, data_dir: str, every: int = 10
) -> DataFrame:
    """Return cumulative summaries at intervals of `every` known-type messages and at the end."""
    if every < 1:
        raise ValueError("the reporting interval must be at least one reading")
    tables = Tables(spark, data_dir)
    device_types = tables.device_types()
    readings = filter_known_types(decode(tables.messages()), device_types).select(
        *ARRIVAL_ORDER,
        "device_type_id",
        *[to_micros(name).alias(name) for name in MEASURES],
    )
    ordered = OrderedRows(readings, [], ARRIVAL_ORDER)
    row_count, start_micros = ordered.rows.agg(
        F.count("*"), F.min(F.unix_micros("broker_time"))
    ).first()
    running_totals = ordered.with_running(
        total=total(F.lit(1)),
        **{
            f"{name}_sum": total(F.col(name).cast("decimal(28,0)")) for name in MEASURES
        },
        **{
            f"{name}_count": total(F.col(name).isNotNull().cast("int"))
            for name in MEASURES
        },
    )

    is_report_row = (F.col("total") % every == 0) | (F.col("total") == row_count)
    elapsed_seconds = floor_div(
        F.unix_micros("broker_time") - (start_micros or 0), SECOND
    )
    report = F.struct(
        elapsed_seconds.alias("elapsed_seconds"), *summaries.rounded_means()
    )
    indexed = running_totals.select(
        "total", "device_type_id", F.when(is_report_row, report).alias("report")
    )
    reports = _with_counts_by_type(materialize(indexed), row_count, device_types, every)
    return reports.select("total", "report.*", "by_type")


def _with_counts_by_type(
    indexed: DataFrame, row_count: int, device_types: DataFrame, every: int
) -> DataFrame:
    """Return the report rows, each with the running count of every type.

    Readings are chunked by row number. Given its starting counts, each chunk computes its reports
    independently, which avoids shuffling one row per report and type.
    """
    reports_per_chunk = max(1, CHUNK_SIZE // max(1, device_types.count()))
    rows_per_chunk = min(CHUNK_SIZE, reports_per_chunk * every)
    chunks = indexed.withColumn("chunk", floor_div(F.col("total") - 1, rows_per_chunk))
    prefix_counts = compute_chunk_prefix_counts(
        chunks, row_count // rows_per_chunk + 1, device_types
    )
    output_schema = indexed.select(
        "total", "report", F.lit("").alias("by_type")
    ).schema.toNullable()
    return (
        chunks.groupBy("chunk")
        .cogroup(prefix_counts.groupBy("chunk"))
        .applyInArrow(_append_running_type_counts, output_schema)
    )


def compute_chunk_prefix_counts(
    chunks: DataFrame, chunk_count: int, device_types: DataFrame
) -> DataFrame:
    """For each type and `chunk`, return the `count` of that type's rows in all earlier chunks.

    Uses a top-down hierarchical prefix sum. Each row holds a type's count before a range of chunks
    and expands into at most `FAN_OUT` rows, one per subrange. Row and task sizes stay bounded as
    the data grows.
    """
    keys = ["device_type_id", "chunk"]
    chunk_sizes = materialize(chunks.groupBy(*keys).agg(F.count("*").alias("size")))
    zero = F.lit(0).cast("long")
    prefix_counts = device_types.select("id", zero, zero).toDF(*keys, "count")

    def append_prefix_sum(acc: Column, index: Column) -> Column:
        return F.array_append(
            acc, acc[index] + F.zeroifnull(F.try_element_at("parts", index))
        )

    stride = 1
    while stride * FAN_OUT < chunk_count:
        stride *= FAN_OUT
    while stride:
        child_index = (
            F.pmod(floor_div(F.col("chunk"), stride), FAN_OUT).cast("int").alias("part")
        )
        parent_index = floor_div(F.col("chunk"), stride * FAN_OUT).alias("chunk")
        child_sizes = (
            chunk_sizes.groupBy("device_type_id", parent_index, child_index)
            .agg(F.sum("size").alias("size"))
            .groupBy(*keys)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("part", "size"))).alias(
                    "parts"
                )
            )
        )
        prefix_sums = F.aggregate(
            F.sequence(F.lit(0), F.lit(FAN_OUT - 2)),
            F.array("count"),
            append_prefix_sum,
        )
        prefix_counts = (
            prefix_counts.join(child_sizes.hint("merge"), keys, "left")
            .select(*keys, F.posexplode(prefix_sums).alias("part", "count"))
            .withColumn("chunk", F.col("chunk") * FAN_OUT + F.col("part"))
            .filter(F.col("chunk") * stride < chunk_count)
            .drop("part")
        )
        stride //= FAN_OUT
    return prefix_counts


def _append_running_type_counts(readings: pa.Table, openings: pa.Table) -> pa.Table:
    openings = openings.sort_by("device_type_id")
    type_ids = openings["device_type_id"].to_numpy()
    reports = readings.filter(readings["report"].is_valid()).sort_by("total")

    # The extra row counts readings that arrive after the chunk's final report.
    increments = np.zeros((len(reports) + 1, len(type_ids)), dtype=np.int64)
    next_report_idx = np.searchsorted(reports["total"], readings["total"])
    np.add.at(
        increments,
        (next_report_idx, np.searchsorted(type_ids, readings["device_type_id"])),
        1,
    )
    running_counts = openings["count"].to_numpy() + increments[:-1].cumsum(axis=0)

    labels = pa.array([f"id{type_id}" for type_id in type_ids], pa.string())
    labels = labels.take(np.tile(np.arange(len(type_ids)), len(reports)))
    entries = pc.binary_join_element_wise(
        labels, pa.array(running_counts.ravel()).cast(pa.string()), " "
    )
    offsets = np.arange(len(reports) + 1, dtype=np.int32) * len(type_ids)
    by_type = pc.binary_join(pa.ListArray.from_arrays(offsets, entries), " ")
    return reports.select(["total", "report"]).append_column("by_type", by_type)
