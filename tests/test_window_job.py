"""Test the main streaming job: window finalization, late data, outputs, shutdown and recovery."""

import json
import logging
import threading
import time
from dataclasses import dataclass, replace
from pathlib import Path

import pytest

from dewline import schemas
from dewline.plans.lateness import late_readings
from dewline.plans.storage import window_backfill
from dewline.plans.windows import window_aggregates
from dewline.sources.topics import FolderTopic
from dewline.streaming import runner
from tests.builders import at, payload, rows


@dataclass(frozen=True)
class CrashingTopic(FolderTopic):
    """Topic that raises after publishing to simulate a crash before the checkpoint commit."""

    def publish(self, messages, delivery=None):
        super().publish(messages, delivery)
        raise OSError("crash for the test")


def emitted(job):
    return rows(job.emitted(), "window_time", "device_type", *schemas.METRIC_COLUMNS)


def read_text_lines(folder):
    files = Path(folder).glob("[!_]*/*.txt")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def test_graceful_stop_finishes_current_batch_without_starting_another(spark, folder):
    topic = FolderTopic(f"{folder}/input", max_batch_bytes=1)
    batch_started = threading.Event()
    batch_counts = []
    for _ in range(3):
        topic.publish(spark.sql("SELECT 'message' AS payload"))

    def process_slow_batch(batch_df, batch_id):
        batch_started.set()
        time.sleep(2)
        batch_counts.append(batch_df.count())

    query = runner.start_batches(
        topic.stream(spark, "earliest", folder), folder, process_slow_batch
    )
    with runner.stopping(query):
        assert batch_started.wait(60)
    assert (batch_counts, query.exception()) == ([1], None)
    assert Path(folder, "checkpoint", "commits", "0").exists()
