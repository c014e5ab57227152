"""Tests that each job with a reference query in a `*_sql` module matches that query's result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from dewline import catalog
from dewline.operators import lookup, quantiles
from dewline.plans import totals
from tests.builders import make_message_rows, at, parametrize_datasets, payload
from tests.comparison import assert_matches_sql

JOBS = catalog.discover_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job_name.upper(), None
    )


@parametrize_datasets("small", "awkward", "empty")
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "daily_distribution_drift",
        "late_readings",
        "stream_enrich_readings",
        "stream_latest_readings",
        "summary_every_ten_readings",
        "window_close_latency",
    ],
)
def test_job_matches_sql_with_many_partitions_and_broadcast_disabled(
    spark, awkward_dir, many_slices, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(totals, "CHUNK_SIZE", 7)
    monkeypatch.setattr(totals, "FAN_OUT", 9)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["partition_lag", "retention_downsample", "robust_outliers"]
)
def test_job_matches_sql_when_quantile_groups_exceed_size_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "MAX_GROUP_CELLS", 3)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "archive_compaction",
        "restate_after_type_loads",
        "stream_window_upsert",
        "type_pair_correlation",
        "window_close_latency",
    ],
)
def test_job_matches_sql_with_extreme_timestamps(spark, make_tables, name):
    times = [
        "0001-01-02 00:00",
        "1582-10-10 01:00",
        "2025-04-03 12:00",
        "9999-12-30 23:59",
    ]
    data_dir = make_tables(
        messages=make_message_rows(*[("12:00", payload(1, time)) for time in times]),
        readings=[(1, at(time), 20.0, 50.0) for time in times],
    )
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)
