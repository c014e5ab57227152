"""Test generic operators against brute-force references, including large-data code paths."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dewline.operators import lookup, quantiles
from dewline.operators.lookup import Lookup
from dewline.operators.ordered import (
    OrderedRows,
    latest,
    pair_consecutive_rows,
    peak,
    total,
)
from dewline.operators.quantiles import build_histogram, compute_order_statistics
from dewline.plans.windows import window_aggregates
from dewline.sources.folders import materialize
from tests.builders import TYPES, at, rows


def test_window_aggregates_match_hand_computed_values(spark, make_tables):
    readings = [
        (1, at("20:17:00"), 20.0, 40.0),
        (4, at("20:17:59.999999"), 21.0, 50.0),
        (1, at("20:18:00"), 24.0, None),
        (1, at("2025-04-04 20:17:30"), None, 66.0),
        (2, at("20:17:10"), 18.0, 30.0),
        (2, at("20:17:20"), 19.0, 31.0),
        (2, at("20:17:30"), 28.0, 70.0),
        (3, at("20:17:05"), -22.0, 40.3),
        (3, at("20:17:06"), -22.5, 40.4),
        (3, at("20:17:07"), float("nan"), 3.4e38),
        (99, at("20:17:11"), 27.0, 35.0),
        (None, at("20:17:11"), 27.0, 35.0),
        (1, None, 27.0, 35.0),
    ]
    data_dir = make_tables(readings=readings, types=[*TYPES, (4, "Loft")])
    assert rows(window_aggregates(spark, data_dir)) == [
        (at("20:17"), "20:17", "Cellar", 21.7, 31.0, 3),
        (at("20:17"), "20:17", "Loft", 20.5, 45.0, 2),
        (at("20:17"), "20:17", "Метеостанция", -22.3, 40.4, 3),
        (at("20:18"), "20:18", "Loft", 24.0, None, 1),
        (at("2025-04-04 20:17"), "20:17", "Loft", None, 66.0, 1),
    ]


@pytest.mark.parametrize("max_group_cells", [10, 1_000_000])
def test_order_statistics_match_sort_based_reference(
    spark, monkeypatch, max_group_cells
):
    monkeypatch.setattr(quantiles, "MAX_GROUP_CELLS", max_group_cells)
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(10**18), 10**18) for _ in range(1000)],
        "dense": [rng.randrange(-200_000, 200_000) for _ in range(3001)] + [None] * 900,
        "split": [*range(-(10**9), -(10**9) + 50), *range(10**15, 10**15 + 50)],
        "repeats": [5] * 500 + list(range(40)),
        "single": [-3],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values] + [
        ("none", None)
    ]
    histogram_df = build_histogram(
        spark.createDataFrame(pairs, "key string, x long"), ["key"], F.col("x")
    )

    expected = [("none", 1, None, None, None)]
    for key, values in groups.items():
        sorted_values = sorted(value for value in values if value is not None)
        n = len(sorted_values)
        percentiles = [sorted_values[(n * percent - 1) // 100] for percent in (10, 95)]
        expected.append(
            (
                key,
                len(values),
                sorted_values[(n - 1) // 2] + sorted_values[n // 2],
                *percentiles,
            )
        )
    result = compute_order_statistics(
        materialize(histogram_df), ["key"], percents=(10, 95)
    )
    assert rows(result, "key", "weight", "middle_sum", "p10", "p95") == sorted(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_partitions(spark, many_slices, keys):
    rng = random.Random(3)
    data = [
        (
            rng.choice([0, 1, 1, 1, 1, 1, 1, 2]),
            position,
            rng.choice([None, position % 37]),
        )
        for position in range(200)
    ]
    data += [(1, position, None) for position in range(200, 900)]
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in data:
        preceding = values_by_key[key if keys else None]
        last_value = preceding[-1] if preceding else None
        expected.append(
            (position, sum(preceding), max(preceding, default=None), last_value)
        )
        if value is not None:
            preceding.append(value)

    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key int, position int, x long"
    )
    x = F.col("x")
    ordered = OrderedRows(df, keys, ["position"])
    result = ordered.with_preceding(a=total(x), b=peak(x), c=latest(x))
    assert rows(result, "position", "a", "b", "c") == expected
    partition_counts = result.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < len(data) / 2


def test_pairs_consecutive_rows_across_blocks(spark):
    positions = sorted(random.Random(4).sample(range(-300, 300), 120))
    df = spark.createDataFrame(
        [(1, x) for x in positions] + [(2, 5)], "key int, x long"
    )
    pairs_df = pair_consecutive_rows(df, ["key"], "x", block=F.shiftright("x", 3))
    assert rows(pairs_df, "x_before", "x_after") == list(pairwise(positions))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (9, "c")], "key long, name string"
    )
    fact_df = spark.range(0, 200, 1, 20).withColumn(
        "key", F.nullif(F.col("id") % 4, F.lit(3))
    )
    assert rows(Lookup(lookup_df, ["key"]).join(fact_df, how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_size_includes_full_string_byte_length(spark):
    lookup_df = materialize(
        spark.range(1000).withColumn("name", F.repeat(F.lit("ж"), 500))
    )
    assert Lookup(lookup_df, ["id"]).size_bytes > 1_000_000
