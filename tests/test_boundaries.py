"""Boundary condition tests for each job, using hand-computed results instead of reference SQL."""

import math
from datetime import date, timedelta

import pytest

from dewline import catalog
from tests.builders import make_message_rows, at, payload, rows

JOBS = catalog.discover_jobs()
TODAY = date(2025, 4, 3)
TOMORROW = date(2025, 4, 4)

# The watermark advances to 1 ms before the end of the 10:00 window, then exactly to its end.
LATE_MESSAGES = make_message_rows(
    ("10:01:02", payload(1, "10:01:01.999")),
    ("10:01:02", payload(1, "10:00:10", 10, 40)),
    ("10:01:02", payload(None, "10:01:02")),
    ("10:01:02", payload(1, "10:00:20", 30, 40)),
    ("10:01:05", payload(2, "10:00:59.999")),
    ("10:01:05", payload(9, "10:00:00")),
    ("10:01:05", payload(2, "10:01:00")),
)
LOADS = [
    (1, at("10:00"), 1, "Attic"),
    (2, at("10:00"), 1, "attic"),
    (2, at("10:00"), 8, "New"),
    (3, at("10:30"), 1, "attic"),
    (4, at("10:45"), 1, "Rejected"),
    (4, at("10:45"), 9, None),
    (0, at("2025-04-04 00:00"), 1, "Loft"),
]


@pytest.fixture
def run(spark, make_tables):
    """Provide a helper that runs a job on the given tables and returns sorted rows of the selected columns."""
    return lambda job_name, *columns, **tables: rows(
        JOBS[job_name](spark, make_tables(**tables)), *columns
    )


def make_reading_series(*points, type_id=1, humidity=50.0):
    return [(type_id, at(time), temperature, humidity) for time, temperature in points]


def test_reading_is_late_once_watermark_reaches_window_end(run):
    late_rows = run(
        "late_readings",
        "topic_offset",
        "watermark",
        "late_by_ms",
        messages=LATE_MESSAGES,
    )
    assert late_rows == [(3, at("10:01"), 0), (4, at("10:01"), 0)]


def test_watermark_sweep_counts_dropped_readings_per_delay(run):
    assert run("watermark_delay_sweep", messages=LATE_MESSAGES)[:3] == [
        (0, 5, 3, 0.6, 2, 2),
        (2, 5, 2, 0.4, 2, 1),
        (5, 5, 0, 0.0, 0, 0),
    ]


def test_reconciliation_reports_changed_and_missing_aggregates_for_late_data(run):
    assert run("live_backfill_reconcile", messages=LATE_MESSAGES) == [
        (at("10:00"), "Cellar", "missing", 0, 1, None, 20.0, None, 50.0),
        (at("10:00"), "Loft", "changed", 1, 2, 10.0, 20.0, 40.0, 40.0),
    ]


def test_midnight_load_takes_effect_at_next_refresh(run):
    messages = make_message_rows(
        *[(f"2025-04-0{day} 12:00", payload(1, "12:00")) for day in (3, 4, 5)]
    )
    enriched_rows = run(
        "stream_type_refresh",
        "delivery_date",
        "device_type",
        messages=messages,
        loads=LOADS,
    )
    assert [name for _, name in enriched_rows] == ["Loft", "attic", "Loft"]


def test_fills_only_gaps_up_to_ten_minutes(run):
    readings = make_reading_series(
        ("10:00", 0.0), ("10:11", -11.0), ("10:23", 5.0), ("10:25", 5.1)
    )
    filled_rows = run(
        "window_gap_fill",
        "window_start",
        "avg_temperature",
        "filled",
        readings=readings,
    )
    assert [row[1] for row in filled_rows] == [*range(0, -12, -1), 5.0, 5.1, 5.1]
    assert sum(row[2] for row in filled_rows) == 11


def test_rolling_average_spans_sixty_minutes_and_is_weighted_by_reading_count(run):
    yesterday = [("2025-04-02 11:00", 7.0), ("2025-04-02 11:01", 99.0)]
    today = [
        ("10:00", 99.0),
        ("10:01", 1.0),
        ("10:01", 1.0),
        ("10:59", 4.0),
        ("11:00", 10.0),
    ]
    trend = run("window_trend", readings=make_reading_series(*yesterday, *today))
    assert trend[-1] == (at("11:00"), "Loft", 10.0, 6.0, 3.0, 4, 4.0)
    assert trend[-2][3:5] == (None, None)


def test_hottest_windows_breaks_ties_by_time(run):
    readings = make_reading_series(
        ("10:03", 30.04), ("10:02", 29.95), ("10:01", 30.0), ("23:59", 85.0)
    )
    hottest_windows = run("hottest_windows", "place", "window_start", readings=readings)
    assert hottest_windows == [(1, at("23:59")), (2, at("10:01")), (3, at("10:02"))]


def test_time_of_day_percentiles_are_not_interpolated(run):
    readings = make_reading_series(
        *[("10:59", float(n)) for n in range(1, 10)], ("2025-04-04 10:00", 10.0)
    )
    assert run("time_of_day_profile", readings=readings) == [
        ("Loft", 10, 2, 10, 5.5, 50.0, 1.0, 9.0)
    ]


def test_partition_idle_time_spans_hour_boundary(run):
    messages = make_message_rows(
        ("10:59", "ping"),
        ("11:00", payload(1, "11:00:01")),
        ("11:00:30", payload(1, "11:00")),
    )
    assert run("partition_lag", messages=messages) == [
        (0, at("10:00"), 1, None, None, None),
        (0, at("11:00"), 2, -1000, 30_000, 60_000),
    ]


def test_detects_offset_gaps_only_between_messages_in_same_partition(run):
    partition_offsets = [(0, 5), (0, 6), (0, 8), (0, 2**40), (1, 7)]
    gaps = run(
        "offset_gaps",
        messages=[
            (*partition_offset, at("10:00"), None)
            for partition_offset in partition_offsets
        ],
    )
    assert [gap[:4] for gap in gaps] == [(0, 7, 7, 1), (0, 9, 2**40 - 1, 2**40 - 9)]


def test_window_closes_when_event_time_is_two_seconds_past_window_end(run):
    messages = [
        (0, 0, at("10:00:30"), payload(1, "10:00:30")),
        (0, 1, at("10:01:02"), payload(1, "10:01:01.999")),
        (0, 2, at("10:01:03"), payload(None, "10:01:02")),
        (1, 0, at("10:01:09"), payload(9, "10:02:02")),
    ]
    assert run("window_close_latency", messages=messages) == [
        (at("10:00"), 1, 3000, 9000, 0, 1),
        (at("10:01"), 1, -51_000, None, 1, 0),
    ]


def test_totals_count_all_rows_but_aggregate_only_valid_values(run):
    readings = [
        (None, None, 1.0000005, math.nan),
        (1, None, 1e12, None),
        (9, None, 2.0, math.inf),
    ]
    assert run("reading_totals", readings=readings) == [
        (3, 3.000001, 0.0, 1.5000005, 0.0)
    ]
    assert run("type_counts", "device_type_id", "events_count", readings=readings) == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_outliers_exceed_five_median_absolute_deviations(run):
    varying_readings = make_reading_series(
        *[("10:00", value) for value in (19.5, 19.9, 20.0, 20.1, 20.500001)]
    )
    zero_mad_readings = make_reading_series(
        *[("10:00", value) for value in (20.0, 20.0, 85.0)], type_id=2
    )
    assert run("robust_outliers", readings=varying_readings + zero_mad_readings) == [
        (1, at("10:00"), 20.500001, 20.0, 0.1)
    ]


def test_distribution_drift_compares_only_consecutive_days(run):
    humidity_by_day = {"03": [40, 50, 50, 60], "04": [50, 70], "06": [10]}
    readings = [
        (1, at(f"2025-04-{day} 10:00"), None, x)
        for day in humidity_by_day
        for x in humidity_by_day[day]
    ]
    assert run("daily_distribution_drift", readings=readings) == [
        (1, TOMORROW, 2, 4, 0.5)
    ]


def test_calibration_drift_compares_same_hour_of_day(run):
    points = [
        ("2025-04-01 10:00", 20.0),
        ("2025-04-02 10:59", 20.0),
        ("2025-04-04 10:30", 21.0),
    ]
    readings = make_reading_series(
        *points, ("2025-04-02 11:00", 60.0), ("2025-04-03 11:00", 60.1)
    )
    drift = run(
        "calibration_drift",
        readings=readings + make_reading_series(("10:00", 1.0), type_id=2),
    )
    assert drift == [(1, 3, 2, 0, pytest.approx(1 / 3, abs=1e-15)), (2, 0, 0, 0, None)]


def test_top_five_frequent_values_treat_signed_zeros_as_equal(run):
    values = (
        [float(n) for n in range(1, 6) for _ in range(n)]
        + [0.0, -0.0] * 3
        + [math.nan] * 9
    )
    frequent_values = run(
        "approx_frequent_values",
        readings=make_reading_series(*[("10:00", x) for x in values]),
    )
    assert [row[2:] for row in frequent_values] == [
        (0, 6, 21),
        *[(n, n, 21) for n in (5, 4, 3, 2)],
    ]


def test_correlation_requires_twenty_four_overlapping_hours(run):
    readings = [
        (type_id, at("00:00") + timedelta(hours=hour), slope * hour, None)
        for type_id, hours, slope in ((1, 24, 1.0), (2, 30, -1.0), (3, 23, 1.0))
        for hour in range(hours)
    ]
    assert run("type_pair_correlation", readings=readings) == [
        (1, 2, 24, pytest.approx(-1))
    ]


def test_exposure_counts_out_of_range_minutes(run):
    readings = make_reading_series(
        ("10:00", 18.0), ("10:01", 17.9), ("10:02", 28.0), ("10:02", 85.0), humidity=100
    )
    ((*counts, mean_kinetic_temperature, dew_point_margin),) = run(
        "daily_climate_exposure", readings=readings
    )
    assert counts == [1, TODAY, 3, 1, 0]
    assert (mean_kinetic_temperature, dew_point_margin) == pytest.approx(
        (22.6, 0), abs=0.05
    )


def test_clock_is_flagged_ahead_at_one_millisecond_and_reset_beyond_thirty_days(run):
    times = ["12:00:00.001", "12:00", "2025-03-04 12:00", "2025-03-04 11:59:59.999"]
    messages = make_message_rows(*[("12:00", payload(1, time)) for time in times])
    assert run("sender_clock_report", messages=messages) == [
        (1, "Loft", 4, 0, 2_592_000_001, 1, 1, 1)
    ]


def test_reports_full_day_outage_even_when_no_type_has_readings(run):
    readings = make_reading_series(
        ("00:00", 1.0), ("23:59", 1.0)
    ) + make_reading_series(("2025-04-05 12:00", 1.0), type_id=9)
    assert run("type_availability", readings=readings, types=[(1, "Loft")]) == [
        (1, TODAY, 2, 2 / 1440, 1438),
        (1, TOMORROW, 0, 0.0, 1440),
        (1, date(2025, 4, 5), 0, 0.0, 1440),
    ]


def test_alert_skips_null_windows_and_clears_on_opposite_threshold_breach(run):
    values = [28.04, 28.05, None, 30, 17.9, 18, 17, 20]
    messages = make_message_rows(
        *[("12:00", payload(1, f"10:0{n}:02", x)) for n, x in enumerate(values)]
    )
    columns = "first_window", "side", "window_count", "peak", "cleared_at"
    assert run("stream_range_alerts", *columns, messages=messages) == [
        (at("10:01"), "high", 2, 30.0, at("10:04")),
        (at("10:04"), "low", 1, 17.9, at("10:05")),
        (at("10:06"), "low", 1, 17.0, None),
    ]


def test_anomaly_model_requires_thirty_training_readings(run):
    training_points = [(19.0, 49.0), (21.0, 49.0), (19.0, 51.0), (21.0, 51.0)] * 3 + [
        (20.0, 50.0)
    ] * 18
    training_readings = [(1, None, *pair) for pair in training_points] + [
        (2, None, *pair) for pair in training_points[:-1]
    ]
    stream_readings = [
        (1, "10:00", 22.35, 50),
        (1, "10:00", 22.36, 50),
        (2, "10:00"),
        (1, "10:00", None),
    ]
    messages = make_message_rows(
        *[("10:00", payload(*reading)) for reading in stream_readings]
    )
    assert run(
        "stream_anomaly_scores",
        "score",
        "anomalous",
        readings=training_readings,
        messages=messages,
    ) == [
        (pytest.approx(2.35**2 / 0.4), False),
        (pytest.approx(2.36**2 / 0.4), True),
        (None, None),
    ]


def test_latest_reading_uses_event_time_and_breaks_ties_by_last_arrival(run):
    readings = [(1, "10:00", 1), (1, "10:00", None), (1, "09:59:59.999", 3)]
    messages = make_message_rows(
        *[("12:00", payload(*reading)) for reading in readings]
    )
    assert run("stream_latest_readings", messages=messages) == [
        (1, "Loft", at("10:00"), None, 50.0, 3)
    ]


def test_enrichment_keeps_duplicates_and_nulls_but_drops_unknown_types(run):
    payloads = ['{"device_type_id": 1}'] * 2 + [
        payload(9, "10:00"),
        payload(None, "10:00"),
    ]
    messages = make_message_rows(*[("12:00", text) for text in payloads])
    assert (
        run("stream_enrich_readings", messages=messages)
        == [(None, None, None, "Loft")] * 2
    )
