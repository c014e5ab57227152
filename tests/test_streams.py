"""Test streaming jobs other than the main window job across multiple deliveries and restarts."""

import logging
import math
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.clock import HOUR, floor_time
from dewline.operators.decode import decode
from dewline.operators.lookup import filter_known_types
from dewline.plans.senders import retry_horizon_sweep
from dewline.plans.totals import reading_summary_line
from dewline.sources import folders
from dewline.sources.replay import Replay
from dewline.sources.tables import Tables
from dewline.sources.versioned import VersionedTable
from dewline.streaming import (
    alerts,
    current_state,
    current_state_sql,
    readings,
    readings_sql,
    runner,
    sessions,
)
from tests.builders import make_message_rows, at, parametrize_datasets, payload, rows
from tests.comparison import assert_matches_sql


def replay_by_half_day(spark, data_dir, folder):
    half_day = F.date_format(floor_time("broker_time", 12 * HOUR), "yyyyMMddHH")
    return Replay(Tables(spark, data_dir).messages(), half_day, folder)


def replay_by_offset(spark, data_dir, folder):
    return Replay(Tables(spark, data_dir).messages(), F.col("topic_offset"), folder)


def run_with_restarts(replay, start_job):
    """Restart the job for each delivery and yield the result of each run."""
    for delivery in replay.deliveries:
        replay.release(delivery)
        yield start_job(replay.stream()).finish()


@pytest.fixture
def every_batch_twice(monkeypatch):
    """Compute and process each micro-batch twice to simulate executor loss and crash recovery."""
    original_start_batches = runner.start_batches

    def start_with_retries(stream, folder, handle, **options):
        def handle_twice(batch_df, batch_id):
            batch_df.unpersist(blocking=True)
            handle(batch_df.persist(), batch_id)
            handle(batch_df, batch_id)

        return original_start_batches(stream, folder, handle_twice, **options)

    monkeypatch.setattr(runner, "start_batches", start_with_retries)


@pytest.fixture
def punctual_dir(spark, awkward_dir, make_tables):
    """Build the edge-case messages with broker time set to event time, so none arrive late."""
    tables = Tables(spark, awkward_dir)
    valid_time_df = decode(tables.messages()).filter(F.year("event_time") > 2000)
    messages = rows(valid_time_df, *schemas.MESSAGE_KEY, "event_time", "payload")
    return make_tables(messages=messages, types=rows(tables.device_types()))


def test_window_upsert_is_idempotent(spark, awkward_dir, folder, every_batch_twice):
    for _ in range(2):
        result = current_state.stream_window_upsert(spark, awkward_dir, folder)
        assert_matches_sql(result, current_state_sql.STREAM_WINDOW_UPSERT, awkward_dir)


def test_upsert_listing_and_read_cost_is_constant_across_deliveries(
    spark, make_tables, folder, monkeypatch
):
    data_dir = make_tables(
        messages=make_message_rows(*[("12:00", payload(1, "10:00"))] * 6)
    )
    replay = replay_by_offset(spark, data_dir, folder)
    types = Tables(spark, data_dir).device_types()
    scan = VersionedTable._scan
    list_partitions = folders.partition_values
    io_counts = []

    def track_io(func, count_items):
        def wrapper(*args):
            result = func(*args)
            io_counts[-1] += count_items(result)
            return result

        return wrapper

    job = current_state.start_window_aggregates_upsert(replay.stream(), types, folder)
    with monkeypatch.context() as patch, runner.stopping(job.query):
        patch.setattr(
            VersionedTable, "_scan", track_io(scan, lambda df: len(df.inputFiles()))
        )
        patch.setattr(folders, "partition_values", track_io(list_partitions, len))
        for delivery in replay.deliveries:
            io_counts.append(0)
            replay.release(delivery)
            runner.process_all_available(job.query)
    assert len(set(io_counts[1:])) == 1
    assert rows(job.result(), "events_count", "revisions") == [(6, 6)]
    assert len(list(Path(folder, "cells").glob("version=*"))) == 2


def test_messages_are_ingested_exactly_once(
    spark, awkward_dir, folder, every_batch_twice
):
    replay = replay_by_half_day(spark, awkward_dir, folder)
    *_, archive_df = run_with_restarts(
        replay, lambda stream: readings.ingest_messages(stream, folder)
    )
    assert_matches_sql(archive_df, readings_sql.STREAM_INGEST_ARCHIVE, awkward_dir)
    rejected_df = (
        Tables(spark, awkward_dir)
        .messages()
        .join(archive_df, list(schemas.MESSAGE_KEY), "anti")
    )
    assert rows(spark.read.parquet(f"{folder}/quarantine").drop("version")) == rows(
        rejected_df
    )
    assert Path(folder, "archive", "version=0", "event_date=2025-04-03").is_dir()


def test_deduplication_state_survives_restarts_and_expires(spark, make_tables, folder):
    reset_clock_payload = payload(1, "2000-01-01 00:00", 0.0, None)
    messages = make_message_rows(
        ("10:00", payload(1, "10:00")),
        ("10:01", reset_clock_payload),
        ("10:30", payload("1", "2000-01-01 00:00", -0.0, "n/a")),
        ("13:00", payload(1, "13:00")),
        ("13:01", reset_clock_payload),
    )
    replay = replay_by_offset(spark, make_tables(messages=messages), folder)
    results = run_with_restarts(
        replay,
        lambda stream: runner.start_parquet_sink(
            readings.deduplicate_readings(stream, "1 hour"), folder
        ),
    )
    assert [result.count() for result in results] == [1, 2, 2, 3, 4]


@pytest.mark.parametrize(
    ("copies", "others", "missed"),
    [
        (["10:00:00", "11:00:00", "11:00:01", "11:00:02"], [], 1),
        (["10:00:00", "10:02:00", "10:02:01", "10:04:02"], ["10:01:59", "10:04:01"], 2),
    ],
)
def test_retry_horizon_sweep_matches_streaming_deduplication(
    spark, make_tables, folder, copies, others, missed
):
    duplicates = [(time, payload(1, "10:00")) for time in copies]
    data_dir = make_tables(
        messages=make_message_rows(
            *sorted(duplicates + [(t, payload(2, t)) for t in others])
        )
    )
    replay = replay_by_offset(spark, data_dir, folder)
    job = runner.start_parquet_sink(
        readings.deduplicate_readings(replay.stream(), "60 seconds"), folder
    )
    assert job.finish(replay).count() == 1 + len(others) + missed
    assert rows(retry_horizon_sweep(spark, data_dir, [60])) == [
        (60, 3, missed, missed / 3)
    ]


def test_silence_alert_is_emitted_before_messages_resume(spark, make_tables, folder):
    messages = make_message_rows(
        ("10:00", payload(1, "10:00")),
        ("10:30", "ping"),
        ("10:30:01", "ping"),
        ("11:00", '{"device_type_id": 1}'),
    )
    data_dir = make_tables(messages=messages, types=[(1, "Loft")])
    types = Tables(spark, data_dir).device_types()
    replay = replay_by_offset(spark, data_dir, folder)
    results = run_with_restarts(
        replay, lambda stream: alerts.start_silence_alerts(stream, types, folder)
    )
    assert [rows(result, "resumed_at", "silent_seconds") for result in results] == [
        [],
        [],
        [(None, 1801)],
        [(at("11:00"), 3600)],
    ]


def test_out_of_order_event_merges_open_sessions_and_late_event_is_dropped(
    spark, make_tables, folder
):
    event_times = [
        "10:00:00",
        "10:05:01",
        "10:05:00",
        "10:10:03",
        "10:04:00",
        "10:20:00",
    ]
    data_dir = make_tables(
        messages=make_message_rows(
            *[("12:00", payload(1, time)) for time in event_times]
        )
    )
    replay = replay_by_offset(spark, data_dir, folder)
    types = Tables(spark, data_dir).device_types()
    result = sessions.emit_sessions(replay.stream(), types, folder).finish(replay)
    assert rows(result, "first_time", "last_time", "events_count") == [
        (at("10:00:00"), at("10:05:01"), 3),
        (at("10:10:03"), at("10:10:03"), 1),
    ]


@parametrize_datasets("medium", "awkward")
def test_running_quantile_rank_error_is_within_one_percent(spark, data_dir, folder):
    tables = Tables(spark, data_dir)
    values_by_key = defaultdict(list)
    for reading in filter_known_types(
        decode(tables.messages()), tables.device_types()
    ).collect():
        for measure in schemas.MEASURES:
            if reading[measure] is not None:
                values_by_key[reading.device_type_id, measure].append(reading[measure])

    replay = Replay.by_date(tables.messages(), folder)
    job = current_state.start_quantiles_upsert(
        replay.stream(), tables.device_types(), folder
    )
    estimates = rows(job.finish(replay))
    assert len(estimates) == 3 * len(values_by_key)
    for type_id, measure, percent, count, estimate in estimates:
        group = values_by_key[type_id, measure]
        assert count == len(group) and estimate in group
        assert sum(value < estimate for value in group) <= math.ceil(
            (percent + 1) * count / 100
        )
        assert sum(value > estimate for value in group) <= math.ceil(
            (101 - percent) * count / 100
        )
