"""Test fitted statistics against brute-force references and predictions against held-out data."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from dewline.models import correlation
from dewline.models.baselines import sigma_clipped_baseline
from dewline.models.change_points import (
    find_optimal_segment_ends,
    temperature_change_points,
)
from dewline.models.classifier import device_type_classifier
from dewline.models.correlation_sql import TYPE_PAIR_CORRELATION
from dewline.models.offsets import type_offset_fit
from dewline.models.predictions import humidity_imputation, temperature_forecast
from dewline.models.regimes import climate_regimes
from dewline.operators.definitions_sql import normalized_readings_sql
from dewline.sources.tables import Tables
from tests.builders import at, parametrize_datasets, rows
from tests.comparison import assert_matches_sql, run_sql

KNOWN_TYPE_FILTER = "device_type_id IN (SELECT id FROM device_types)"
PLAUSIBLE_READING_FILTER = "event_time IS NOT NULL AND temperature BETWEEN -50 AND 60"


def query(statement, data_dir) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def hour(offset):
    return at("2025-03-01 00:00") + timedelta(hours=offset)


def reference_sigma_clip(values, max_rounds):
    retained, rounds = [Fraction(int(value), 10**6) for value in values], 0
    while rounds < max_rounds:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    stddev = pytest.approx(statistics.pstdev(retained))
    return (
        float(statistics.mean(retained)),
        stddev,
        len(retained),
        len(values) - len(retained),
        rounds,
    )


@parametrize_datasets("small", "awkward")
@pytest.mark.parametrize("max_rounds", [1, 20])
def test_sigma_clipping_matches_brute_force(spark, data_dir, max_rounds):
    statement = f"SELECT device_type_id, t FROM {normalized_readings_sql('sensor_readings')} WHERE {KNOWN_TYPE_FILTER}"
    values_by_type = query(statement, data_dir).dropna().groupby("device_type_id")["t"]
    expected = [
        (type_id, *reference_sigma_clip(group, max_rounds))
        for type_id, group in values_by_type
    ]
    assert (
        rows(sigma_clipped_baseline(spark, data_dir, max_rounds=max_rounds)) == expected
    )


def test_sigma_clipping_retains_value_at_exactly_three_sigma(spark, make_tables):
    readings = [(1, None, 20.1, None)] * 9 + [
        (1, None, 20.8, None),
        (2, None, 0.1, None),
    ]
    result = sigma_clipped_baseline(spark, make_tables(readings=readings))
    assert rows(result) == [
        (1, 20.17, pytest.approx(0.21), 10, 0, 0),
        (2, 0.1, 0.0, 1, 0, 0),
    ]


@parametrize_datasets("small", "awkward")
def test_offsets_match_dense_least_squares_fit(spark, data_dir):
    hourly_means = query(
        f"""SELECT device_type_id AS id, date_trunc('hour', event_time) AS h, avg(temperature) AS t
            FROM sensor_readings WHERE {KNOWN_TYPE_FILTER} AND {PLAUSIBLE_READING_FILTER} GROUP BY 1, 2""",
        data_dir,
    )
    type_dummies = pd.get_dummies(hourly_means["id"], dtype=float)
    design_matrix = np.hstack(
        [type_dummies, pd.get_dummies(hourly_means["h"], dtype=float)]
    )
    offsets = np.linalg.lstsq(design_matrix, hourly_means["t"])[0][
        : type_dummies.shape[1]
    ]
    assert rows(type_offset_fit(spark, data_dir)) == [
        (
            type_id,
            type_dummies.columns[0],
            type_dummies[type_id].sum(),
            pytest.approx(offset, abs=1e-7),
        )
        for type_id, offset in zip(type_dummies.columns, offsets - offsets.mean())
    ]


def test_offsets_are_fitted_per_connected_component(spark, make_tables):
    chain = [5, 3, 8, 1, 7, 4]
    readings = [
        (type_id, hour(step), 2.0 * step + type_id, None)
        for step, pair in enumerate(pairwise(chain))
        for type_id in pair
    ]
    readings += [
        (2, hour(50), 10.0, None),
        (6, hour(50), 13.0, None),
        (9, hour(60), 30.0, None),
    ]
    data_dir = make_tables(
        readings=readings, types=[(type_id, "") for type_id in range(12)]
    )
    expected = [
        (type_id, 1, pytest.approx(type_id - statistics.mean(chain)))
        for type_id in chain
    ]
    expected += [(2, 2, pytest.approx(-1.5)), (6, 2, pytest.approx(1.5)), (9, 9, 0.0)]
    assert rows(type_offset_fit(spark, data_dir).drop("hour_count")) == sorted(expected)


def test_optimal_segments_match_exhaustive_search():
    def enumerate_segmentations(start, size):
        yield [size]
        for end in range(start + 3, size - 2):
            yield from ([end, *rest] for rest in enumerate_segmentations(end, size))

    def compute_cost(values, ends, penalty):
        segments = [
            [Fraction(x) for x in values[start:end]]
            for start, end in pairwise([0, *ends])
        ]
        return sum(
            len(segment) * statistics.pvariance(segment) + penalty
            for segment in segments
        )

    rng = random.Random(6)
    for _ in range(400):
        values = [rng.choice([0, 0, 3, 6]) for _ in range(rng.randint(1, 15))]
        penalty = rng.choice([0, 3, 6])
        _, _, expected = min(
            (compute_cost(values, ends, penalty), len(ends), ends)
            for ends in enumerate_segmentations(0, len(values))
        )
        assert find_optimal_segment_ends(np.array(values), 3, penalty) == expected


@parametrize_datasets("medium", "awkward")
def test_change_points_match_dynamic_programming_reference(spark, data_dir):
    series = query(
        f"""SELECT *, level - median(level) OVER (PARTITION BY id, hour(h)) AS residual
            FROM (SELECT device_type_id AS id, date_trunc('hour', event_time) AS h,
                         median(temperature) AS level
                  FROM sensor_readings WHERE {KNOWN_TYPE_FILTER} AND {PLAUSIBLE_READING_FILTER} GROUP BY 1, 2)
            ORDER BY id, h""",
        data_dir,
    )
    expected = []
    for type_id, hours in series.groupby("id"):
        residuals, min_length = hours["residual"].to_numpy(), min(12, len(hours))
        best_by_end = {0: (0.0, [0])}
        for end in range(min_length, len(hours) + 1):
            best_by_end[end] = min(
                (
                    cost + residuals[start:end].var() * (end - start) + 25,
                    [*boundaries, end],
                )
                for start, (cost, boundaries) in best_by_end.items()
                if end - start >= min_length
            )
        for start, end in pairwise(best_by_end[len(hours)][1]):
            segment = hours[start:end]
            mean = pytest.approx(segment["level"].mean())
            expected.append(
                (type_id, segment["h"].min(), segment["h"].max(), len(segment), mean)
            )
    assert rows(temperature_change_points(spark, data_dir)) == expected


def test_change_points_ignore_daily_seasonality(spark, make_tables):
    def simulate_temperature(hour_index):
        return 20.0 + 8 * (hour_index % 24 < 12) + 4 * (hour_index >= 72)

    noise_values = (-9, 0, 1)
    readings = [
        (1, hour(n), simulate_temperature(n) + noise, None)
        for n in range(120)
        for noise in noise_values
    ]
    readings += [
        (1, hour(5), 85.0, None),
        (1, None, 20.0, None),
        (9, hour(1), 20.0, None),
    ]
    readings += [(2, hour(2 * n), 50.0 * (n > 10), None) for n in range(23)]
    assert rows(temperature_change_points(spark, make_tables(readings=readings))) == [
        (1, hour(0), hour(71), 72, 24.0),
        (1, hour(72), hour(119), 48, 28.0),
        (2, hour(0), hour(44), 23, pytest.approx(50 * 12 / 23)),
    ]


def test_correlations_are_independent_of_tile_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(correlation, "TILE_TYPES", 3)
    monkeypatch.setattr(correlation, "TILE_HOURS", 16)
    result = correlation.type_pair_correlation(spark, awkward_dir)
    assert_matches_sql(result, TYPE_PAIR_CORRELATION, awkward_dir)


def assert_clusters_converged(result, points, regimes):
    centroids = result[["temperature", "humidity"]].to_numpy()
    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    squared_distances = np.square((points[:, None] - centroids) / scale).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert list(result["regime"]) == list(range(1, regimes + 1))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert set(result["total_readings"]) == {len(points)}
    for index, cluster in enumerate(result.itertuples()):
        in_cluster = assignments == index
        assert cluster.readings == in_cluster.sum() > 0
        assert cluster.squared_distance == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert (
            np.linalg.norm((points[in_cluster].mean(axis=0) - centroids[index]) / scale)
            < 0.05
        )


def test_regimes_converge_with_low_inertia(spark, medium_dir):
    result = climate_regimes(spark, medium_dir).orderBy("regime").toPandas()
    statement = """SELECT temperature, humidity FROM sensor_readings
                   WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100"""
    points = query(statement, medium_dir).to_numpy()
    assert_clusters_converged(result, points, regimes=6)
    assert result["squared_distance"].sum() <= 0.4 * len(points)


@pytest.mark.parametrize(
    "points",
    [
        [(20.1, 40.0)] * 3,
        [(20.1, 40.0), (20.1, 50.0), (20.1, 50.0), (20.1, 51.0)],
        [(-50.0, 0.0), *[(20 + step / 1000, 40.3) for step in range(7)]],
    ],
    ids=["one point", "constant measure", "closer than the seed grid"],
)
def test_regimes_converge_with_few_distinct_points(spark, make_tables, points):
    readings = [
        (None, None, *point) for point in [*points, (85.0, 40.0), (20.0, float("nan"))]
    ]
    result = (
        climate_regimes(spark, make_tables(readings=readings))
        .orderBy("regime")
        .toPandas()
    )
    assert_clusters_converged(
        result, np.array(points), regimes=min(6, len(set(points)))
    )


def error_ratio(result, actual_col, prediction_col, baseline_col):
    scored = result.dropna(subset=[actual_col, baseline_col])
    errors = (
        scored[[prediction_col, baseline_col]]
        .sub(scored[actual_col], axis="index")
        .abs()
        .sum()
    )
    return errors[prediction_col] / errors[baseline_col]


@parametrize_datasets("small", "medium")
def test_models_outperform_baselines_on_holdout_data(spark, data_dir):
    imputed = humidity_imputation(spark, data_dir).toPandas()
    assert (
        error_ratio(imputed, "humidity", "estimated_humidity", "baseline_humidity")
        <= 0.75
    )
    forecast = temperature_forecast(spark, data_dir).toPandas()
    columns = (f"{prefix}_temperature" for prefix in ("actual", "forecast", "baseline"))
    assert error_ratio(forecast, *columns) <= 0.8
    classified = device_type_classifier(spark, data_dir).where("known").toPandas()
    assert (classified["suggested_id"] == classified["device_type_id"]).mean() >= 0.35


def test_imputation_returns_all_non_training_readings(spark, awkward_dir):
    result = humidity_imputation(spark, awkward_dir)
    statement = f"""
        SELECT device_type_id, event_time, temperature, h AS humidity, baseline_humidity
        FROM (SELECT *, if(humidity BETWEEN 0 AND 100, humidity, NULL) AS h,
                     event_time < '2025-04-01' AND h IS NOT NULL AS training,
                     avg(h) FILTER (training) OVER (PARTITION BY device_type_id)
                         AS baseline_humidity
              FROM sensor_readings WHERE {KNOWN_TYPE_FILTER} AND {PLAUSIBLE_READING_FILTER})
        WHERE NOT training"""
    assert_matches_sql(result.drop("estimated_humidity"), statement, awkward_dir)
    assert result.toPandas()["estimated_humidity"].between(0, 100).all()


def test_classifier_returns_all_non_training_readings(spark, awkward_dir):
    statement = f"""
        SELECT *, coalesce({KNOWN_TYPE_FILTER}, false) AS known FROM sensor_readings
        WHERE {PLAUSIBLE_READING_FILTER} AND humidity BETWEEN 0 AND 100
          AND NOT (known AND event_time < '2025-04-01')"""
    result = device_type_classifier(spark, awkward_dir)
    assert_matches_sql(result.drop("suggested_id"), statement, awkward_dir)


def test_forecast_baseline_and_actuals_match_sql(spark, awkward_dir):
    statement = f"""
        WITH hours AS (SELECT TIMESTAMP '2025-04-02' + to_hours(range) AS hour_start FROM range(24))
        SELECT device_type_id, hour_start,
               avg(temperature) FILTER (event_time < '2025-04-02') AS baseline_temperature,
               median(t / 1e6) FILTER (date_trunc('hour', event_time) = hour_start)
                   AS actual_temperature
        FROM {normalized_readings_sql("sensor_readings")}, hours
        WHERE {KNOWN_TYPE_FILTER} AND {PLAUSIBLE_READING_FILTER}
        GROUP BY 1, 2
        HAVING baseline_temperature IS NOT NULL"""
    result = temperature_forecast(spark, awkward_dir)
    assert_matches_sql(result.drop("forecast_temperature"), statement, awkward_dir)
    assert np.isfinite(result.toPandas()["forecast_temperature"]).all()


def test_models_handle_types_with_little_or_no_training_data(spark, make_tables):
    readings = [
        (1, at("2000-01-01 03:00"), 20.0, 40.0),
        (1, at("2025-04-02 15:10"), 21.0, 45.0),
        (1, at("2025-04-02 15:20"), 22.0, 255.0),
        (2, at("2025-04-02 15:00"), 5.0, 80.0),
        (None, at("2025-03-01 15:00"), 5.0, 80.0),
    ]
    data_dir = make_tables(readings=readings)
    assert rows(
        humidity_imputation(spark, data_dir).drop("event_time", "temperature")
    ) == [
        (1, 45.0, 40.0, pytest.approx(40)),
        (1, None, 40.0, pytest.approx(40)),
        (2, 80.0, None, None),
    ]
    assert rows(temperature_forecast(spark, data_dir)) == [
        (
            1,
            at(f"2025-04-02 {n:02}:00"),
            20.0,
            21.5 if n == 15 else None,
            pytest.approx(20),
        )
        for n in range(24)
    ]
    classified = device_type_classifier(spark, data_dir)
    predictions = rows(classified, "device_type_id", "known", "suggested_id")
    assert predictions == [(1, True, 1), (2, True, 1), (None, False, 1)]
    untrained_result = device_type_classifier(spark, make_tables(readings=readings[1:]))
    assert rows(untrained_result, "suggested_id") == [(None,)] * 3


def test_holdout_labels_do_not_leak_into_predictions(spark, small_dir, make_tables):
    tables = Tables(spark, small_dir)

    def make_perturbed_dataset(column_index, value, cutoff):
        readings = [
            (
                (*row[:column_index], value, *row[column_index + 1 :])
                if row[1] and row[1] >= at(cutoff)
                else row
            )
            for row in rows(tables.readings())
        ]
        return make_tables(readings=readings, types=rows(tables.device_types()))

    for job, prediction_col, perturbed_dir in [
        (
            humidity_imputation,
            "estimated_humidity",
            make_perturbed_dataset(3, 1.0, "2025-04-01"),
        ),
        (
            temperature_forecast,
            "forecast_temperature",
            make_perturbed_dataset(2, 1.0, "2025-04-02"),
        ),
        (
            device_type_classifier,
            "suggested_id",
            make_perturbed_dataset(0, 7, "2025-04-01"),
        ),
    ]:
        before, after = (
            rows(job(spark, data_dir), prediction_col)
            for data_dir in (small_dir, perturbed_dir)
        )
        np.testing.assert_allclose(
            np.array(before, float), np.array(after, float), atol=1e-6
        )
