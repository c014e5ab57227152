"""Tests for batch job idempotency, round trips, error bounds and configuration."""

import json
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from dewline import schemas
from dewline.operators.decode import decode
from dewline.plans import outputs, storage, windows
from dewline.plans.audit import audit_outputs
from dewline.sources.tables import Tables
from dewline.sources.topics import FolderTopic
from dewline.sources.versioned import VersionedTable
from tests.builders import make_message_rows, at, payload, rows


def test_published_readings_round_trip(spark, awkward_dir):
    def to_published_values(type_id, time, *metrics):
        finite_metrics = [
            x if x is not None and math.isfinite(x) else None for x in metrics
        ]
        return (
            type_id,
            time and time.isoformat(timespec="milliseconds"),
            *finite_metrics,
        )

    expected = Counter(
        to_published_values(*reading)
        for reading in rows(Tables(spark, awkward_dir).readings())
    )
    published_rows = rows(outputs.publish_readings(spark, awkward_dir))
    assert Counter(row[1:] for row in published_rows) == expected
    for text, *values in published_rows:
        assert list(json.loads(text).items()) == list(
            zip(schemas.READING_FIELDS, values)
        )


def test_writes_aggregates_to_topic_and_report_lines_to_folder(
    spark, small_dir, folder
):
    topic = FolderTopic(f"{folder}/topic")
    published_df = outputs.aggregate_messages(spark, small_dir, topic)
    assert rows(topic.read(spark), "payload") == rows(published_df, "payload")
    lines_df = outputs.report_lines(spark, small_dir, f"{folder}/lines")
    assert rows(spark.read.text(f"{folder}/lines/*")) == rows(lines_df.dropna(), "line")


def test_consumer_restores_dates_and_deduplicates_redeliveries(spark, make_tables):
    def make_message(window_time):
        return json.dumps(
            {"window_time": window_time, "device_type": "", "avg_temperature": 1.5}
        )

    messages = make_message_rows(
        ("00:00:02", make_message("23:59")),
        ("00:10:02", make_message("23:59")),
        ("23:59:00", make_message("23:59")),
        ("12:00:00", "not a message"),
    )
    messages_df = Tables(spark, make_tables(messages=messages)).messages()
    assert rows(outputs.consume_aggregates(messages_df)) == [
        (at("2025-04-02 23:59"), "23:59", "", 1.5, None, 2),
        (at("2025-04-03 23:59"), "23:59", "", 1.5, None, 1),
    ]


def test_backfill_overwrites_only_affected_date_partitions(spark, make_tables, folder):
    def run_backfill(*times):
        messages = make_message_rows(*[("12:00", payload(1, time)) for time in times])
        stored_df = storage.window_backfill(
            spark, make_tables(messages=messages), folder
        )
        return [start for (start,) in rows(stored_df, "window_start")]

    run_backfill("2025-04-01 10:00", "2025-04-02 10:00")
    for _ in range(2):
        assert run_backfill("2025-04-02 11:00") == [
            at("2025-04-01 10:00"),
            at("2025-04-02 11:00"),
        ]


def test_restatement_updates_aggregates_and_is_idempotent(spark, make_tables, folder):
    older_messages = make_message_rows(("12:00", payload(2, "2025-04-01 10:00")))
    messages = make_message_rows(
        *[("12:00", payload(type_id, "10:00")) for type_id in (1, 2, 3, 8)]
    )
    loads = [(1, at("00:00"), 2, "Loft"), (1, at("00:00"), 8, "New")]
    data_dir = make_tables(messages=messages, loads=loads)
    storage.window_backfill(spark, make_tables(messages=older_messages), folder)
    storage.window_backfill(spark, data_dir, folder)

    changes_df = storage.restate_after_type_loads(spark, data_dir, folder)
    assert rows(changes_df, "device_type", "change_kind") == [
        ("Cellar", "delete"),
        ("Loft", "update"),
        ("New", "insert"),
    ]
    aggregate_table = storage.get_aggregate_table(spark, folder)
    storage.apply_changes(changes_df, aggregate_table)
    assert rows(storage.restate_after_type_loads(spark, data_dir, folder)) == rows(
        changes_df
    )
    assert rows(
        aggregate_table.latest(), "window_date", "device_type", "events_count"
    ) == [
        (date(2025, 4, 1), "Cellar", 1),
        (date(2025, 4, 3), "Loft", 2),
        (date(2025, 4, 3), "New", 1),
        (date(2025, 4, 3), "Метеостанция", 1),
    ]


def test_restatement_changes_only_affected_keys_and_can_empty_a_partition(
    spark, make_tables, folder
):
    def make_data_dir(*times):
        return make_tables(
            messages=make_message_rows(*[("12:00", payload(1, time)) for time in times])
        )

    original_rows = rows(
        storage.window_backfill(
            spark, make_data_dir("2025-04-02 10:00", "10:00"), folder
        )
    )
    assert storage.restate_after_type_loads(
        spark, make_data_dir("2025-04-02 23:59"), folder
    ).isEmpty()
    aggregate_table = storage.get_aggregate_table(spark, folder)
    assert rows(aggregate_table.latest()) == original_rows

    deletes_df = aggregate_table.latest(partitions={"2025-04-02"}).withColumn(
        "change_kind", F.lit("delete")
    )
    storage.apply_changes(deletes_df, aggregate_table)
    assert rows(aggregate_table.latest()) == original_rows[1:]


def test_quarantined_rows_persist_across_runs_without_duplication(
    spark, make_tables, folder
):
    first_batch = [(1, None, 3.0, 4.0)] * 2
    second_batch = [(2, None, None, None)]
    for readings in (first_batch, first_batch, second_batch):
        storage.archive_compaction(spark, make_tables(readings=readings), folder)
    quarantine_table = VersionedTable(
        spark, f"{folder}/set_aside", schemas.READING_SCHEMA
    )
    assert rows(quarantine_table.latest()) == first_batch + second_batch


def test_audit_matches_outputs_one_to_one_and_quarantines_unparseable_records(
    spark, folder
):
    def make_message(window_time, temperature):
        values = window_time, " событий 1\n", temperature, 50.0
        return json.dumps(
            dict(zip(["window_time", "device_type", *schemas.METRIC_COLUMNS], values))
        )

    def make_report_line(window_time):
        return f"окно {window_time} тип  событий 1\n событий 3 средняя темп -1.5 медиана влажн 50.0"

    payloads = [
        make_message("10:00", -1.5),
        make_message("10:00", None),
        *[make_message("10:01", -1.5)] * 2,
        "{",
    ]
    report_lines = [
        make_report_line("10:00"),
        make_report_line("10:01"),
        make_report_line("10:02"),
        "окно",
    ]
    messages_df = spark.createDataFrame(
        zip([*payloads, make_message("10:02", -1.4)]), "payload string"
    )
    audit_df = audit_outputs(
        messages_df, spark.createDataFrame(zip(report_lines), "line string"), folder
    )
    assert rows(audit_df) == [
        ("10:00", " событий 1\n", 2, 1, 1, 1, 3, True),
        ("10:01", " событий 1\n", 2, 1, 0, 1, 3, False),
        ("10:02", " событий 1\n", 1, 1, 0, 0, 3, False),
    ]
    assert rows(spark.read.parquet(folder), "unreadable") == [("{",), ("окно",)]


def test_compaction_merges_into_existing_archive(spark, make_tables, folder):
    readings = [
        (1, at("10:00"), 0.0, math.nan),
        (1, at("2025-04-01 10:00"), 1.0, 2.0),
        (1, None, 3.0, 4.0),
    ]
    storage.archive_compaction(spark, make_tables(readings=readings), folder)
    messages = make_message_rows(
        ("12:00", payload(1, "10:00", -0.0, None)), ("12:00", payload(9, "11:00"))
    )
    for _ in range(2):
        stats_df = storage.archive_compaction(
            spark, make_tables(messages=messages), folder
        )
        assert rows(
            stats_df, "event_date", "device_type_id", "rows_in", "rows_kept"
        ) == [
            (date(2025, 4, 1), 1, 0, 1),
            (date(2025, 4, 3), 1, 1, 1),
            (date(2025, 4, 3), 9, 1, 1),
        ]
    assert len(storage.get_archive_table(spark, folder).latest().inputFiles()) == 2
    assert rows(spark.read.parquet(f"{folder}/set_aside/version=3")) == readings[2:]


def test_changing_cutoff_moves_whole_dates_between_retention_tiers(
    spark, small_dir, folder
):
    storage.retention_downsample(spark, small_dir, "2025-03-26", folder)
    summaries_df = storage.retention_downsample(spark, small_dir, "2025-04-01", folder)
    for start, minutes in rows(summaries_df, "window_start", "window_minutes"):
        assert minutes == (60 if start < at("2025-04-01") else 1)
    valid_df = (
        Tables(spark, small_dir)
        .readings()
        .dropna(subset=["device_type_id", "event_time"])
    )
    assert summaries_df.agg(F.sum("events_count")).first()[0] == valid_df.count()


def test_approximate_median_rank_error_is_within_one_percent(spark, make_tables):
    dense_readings = [
        (1, at("10:30"), 20.0, (i * 7919 % 60_000) / 1000) for i in range(60_000)
    ]
    sparse_readings = [(2, at("10:30"), None, 40.0), (2, at("10:30"), 1.25, 50.0)]
    sparse_readings += [(3, at("10:30"), 1.0, math.nan)]
    result = rows(
        windows.approx_window_median(
            spark, make_tables(readings=dense_readings + sparse_readings)
        )
    )
    assert result == [
        (at("10:00"), "Cellar", 1.3, pytest.approx(45, abs=5), 2, 2),
        (at("10:00"), "Loft", 20.0, pytest.approx(30, abs=0.6), 60_000, 60_000),
        (at("10:00"), "Метеостанция", 1.0, None, 0, 1),
    ]
