"""Table maintenance jobs: backfill, restatement, compaction and downsampling.

Tables are partitioned by date. Each run atomically overwrites only the affected partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.clock import HOUR, MINUTE, floor_time
from dewline.functions.measures import MICROS, to_micros, null_if_invalid
from dewline.functions.texts import window_label
from dewline.operators import aggregates
from dewline.operators.decode import decode
from dewline.operators.loads import apply_loads
from dewline.operators.lookup import build_type_name_lookup
from dewline.schemas import METRIC_COLUMNS, MEASURES, READING_FIELDS, WINDOW_KEY
from dewline.sources.folders import materialize, new_work_path
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable


def get_aggregate_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the minute aggregate table that `window_backfill` writes to `path`."""
    schema = f"window_date date, {schemas.AGGREGATE_SCHEMA}"
    return VersionedTable(spark, path, schema, partition_by="window_date")


def window_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the stored minute aggregates from the retained messages, including late arrivals."""
    tables = Tables(spark, data_dir)
    target = get_aggregate_table(spark, out or new_work_path(spark, "aggregates"))
    minute_aggs = aggregates.aggregate_windows(
        decode(tables.messages()), tables.device_types()
    )
    target.commit(_with_window_date(minute_aggs))
    return target.latest()


def restate_after_type_loads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Restate the stored aggregates after device type loads and return the applied changes.

    New types recover dropped readings, and renames split or merge groups. Changes are computed by
    aggregating the retained messages with the types before and after the loads, and only rows that
    differ are modified. The table is backfilled first if it does not exist.
    """
    tables = Tables(spark, data_dir)
    target = get_aggregate_table(spark, out or new_work_path(spark, "aggregates"))
    histogram = materialize(
        aggregates.build_window_histogram(decode(tables.messages()))
    )

    def aggregate_with_types(device_types: DataFrame) -> DataFrame:
        return _with_window_date(
            aggregates.summarize_windows(
                build_type_name_lookup(device_types).join(histogram)
            )
        )

    old_aggs = aggregate_with_types(tables.device_types())
    if not target.versions():
        old_aggs = target.read(target.commit(old_aggs))
    new_aggs = aggregate_with_types(
        apply_loads(tables.device_types(), tables.type_loads())
    )
    changes = materialize(diff_aggregates(old_aggs, new_aggs))
    apply_changes(changes, target)
    return changes


def diff_aggregates(old_aggs: DataFrame, new_aggs: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_aggs` into `new_aggs`."""
    before = old_aggs.select(*WINDOW_KEY, F.struct(*METRIC_COLUMNS).alias("before"))
    after = new_aggs.select(*WINDOW_KEY, F.struct(*METRIC_COLUMNS).alias("after"))
    change_kind = F.when(F.col("before").isNull(), "insert").when(
        F.col("after").isNull(), "delete"
    )
    joined = before.join(after, list(WINDOW_KEY), "full")
    changed = joined.filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(
        *WINDOW_KEY, change_kind.otherwise("update").alias("change_kind"), "after.*"
    )


def apply_changes(changes: DataFrame, target: VersionedTable) -> None:
    """Merge the output of `diff_aggregates` into the aggregate table. The merge is idempotent."""
    affected_dates = target.partitions_of(_with_window_date(changes))
    existing = target.latest(partitions=affected_dates)
    unchanged = existing.join(changes, list(WINDOW_KEY), "left_anti").select(
        *WINDOW_KEY, *METRIC_COLUMNS
    )
    upserts = changes.filter(F.col("change_kind") != "delete").select(
        *WINDOW_KEY, *METRIC_COLUMNS
    )
    merged = unchanged.unionByName(upserts).withColumn(
        "window_time", window_label("window_start")
    )
    target.commit(_with_window_date(merged), replacing=affected_dates)


def get_archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the archive table that `archive_compaction` writes under `path`."""
    return VersionedTable(
        spark,
        f"{path}/readings",
        f"{schemas.READING_SCHEMA}, event_date date",
        partition_by="event_date",
        sort_by=("device_type_id", "event_time"),
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge readings and retained messages into a deduplicated archive and return its statistics.

    Rows missing an id or event time are quarantined in `set_aside`, which keeps the maximum number
    of copies seen in any single run. `rows_in` counts this run's input.
    """
    tables = Tables(spark, data_dir)
    path = out or new_work_path(spark, "archive")
    archive = get_archive_table(spark, path)
    decoded = materialize(decode(tables.messages()).select(*READING_FIELDS))
    combined = tables.readings().unionByName(decoded)

    quarantine = VersionedTable(spark, f"{path}/set_aside", schemas.READING_SCHEMA)
    invalid = combined.filter(~aggregates.has_id_and_time())
    quarantine.commit(
        invalid.unionByName(quarantine.latest().exceptAll(invalid)).hint("rebalance")
    )
    incoming = combined.filter(aggregates.has_id_and_time()).withColumns(
        {
            **{name: null_if_invalid(name) for name in MEASURES},
            "event_date": F.to_date("event_time"),
        }
    )
    keys = ["event_date", "device_type_id"]
    input_counts = materialize(
        incoming.groupBy(*keys).agg(F.count("*").alias("rows_in"))
    )
    existing = archive.latest(partitions=archive.partitions_of(input_counts))
    archive.commit(incoming.unionByName(existing).distinct())

    grouped = archive.latest().groupBy(*keys)
    archive_stats = grouped.agg(
        F.count("*").alias("rows_kept"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return input_counts.join(archive_stats, keys, "right").fillna({"rows_in": 0})


def retention_downsample(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: str = "2025-03-31",
    out: str | None = None,
) -> DataFrame:
    """Store readings before the cutoff as hourly summaries and later ones as minute summaries.

    Both tiers share one table, so moving the cutoff overwrites the affected dates' summaries.
    """
    readings = Tables(spark, data_dir).readings().filter(aggregates.has_id_and_time())
    is_before_cutoff = F.to_date("event_time") < F.lit(date.fromisoformat(cutoff_date))
    hour_start = floor_time("event_time", HOUR)
    minute_start = floor_time("event_time", MINUTE)
    tiered = readings.withColumns(
        {
            "window_start": F.when(is_before_cutoff, hour_start).otherwise(
                minute_start
            ),
            "window_minutes": F.when(is_before_cutoff, 60).otherwise(1),
        }
    )
    keys = ["device_type_id", "window_start", "window_minutes"]
    min_max_funcs = {"min_temperature": F.min, "max_temperature": F.max}
    temperature = to_micros("temperature") / MICROS
    histogram = aggregates.build_reading_histogram(
        tiered,
        keys,
        *[func(temperature).alias(name) for name, func in min_max_funcs.items()],
    )
    summaries = aggregates.summarize(
        materialize(histogram), keys, min_max_funcs
    ).select(
        *keys, "events_count", "avg_temperature", *min_max_funcs, "median_humidity"
    )
    with_date = _with_window_date(summaries)
    path = out or new_work_path(spark, "summaries")
    target = VersionedTable(spark, path, with_date.schema, partition_by="window_date")
    target.commit(with_date)
    return target.latest().drop("window_date")


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", F.to_date("window_start"))
