"""Predict a reading's device type from its time of day, temperature and humidity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.clock import timestamp_literal
from dewline.functions.measures import is_plausible
from dewline.operators.lookup import Lookup, build_type_name_lookup
from dewline.schemas import READING_FIELDS
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

# Cell sizes in hours, degrees and percent, from fine to coarse, each a multiple of the finest.
GRIDS = ((2, 0.5, 1), (4, 1, 2), (12, 2, 4), (24, 8, 16))
MIN_VOTES = 8

_FEATURE_COLUMNS = ("hour_of_day", "temperature", "humidity")
_CELL_KEYS = ("hour_from", "temperature_from", "humidity_from")


def device_type_classifier(
    spark: SparkSession, data_dir: str, train_before: str = "2025-04-01"
) -> DataFrame:
    """Predict types for readings with unknown ids, and for later known ones to measure accuracy."""
    tables = Tables(spark, data_dir)
    is_valid = F.col("event_time").isNotNull() & is_plausible("temperature", "humidity")
    enriched = build_type_name_lookup(tables.device_types()).join(
        tables.readings().filter(is_valid), "left"
    )
    readings = enriched.select(
        *READING_FIELDS, F.col("device_type").isNotNull().alias("known")
    )
    is_training = F.col("known") & (
        F.col("event_time") < timestamp_literal(train_before)
    )
    return predict_device_types(
        readings.filter(~is_training), readings.filter(is_training)
    )


def predict_device_types(readings: DataFrame, training: DataFrame) -> DataFrame:
    """Add `suggested_id`, the most frequent type id among training rows with similar features.

    This approximates a nearest-neighbour vote without a search: votes are aggregated by grid cell,
    and each reading gets the top id from the finest enclosing cell with enough votes. Scoring takes
    one lookup per grid, and for plausible measures the grid size is bounded regardless of the
    amount of training data.
    """
    vote_counts = (
        _with_grid_cell(training, GRIDS[0])
        .groupBy(*_CELL_KEYS, "device_type_id")
        .count()
    )
    finest_votes = materialize(vote_counts).toDF(
        *_FEATURE_COLUMNS, "device_type_id", "votes"
    )
    exploded_cells = F.posexplode(
        F.array(*[F.struct(*_cell_lower_bounds(cell_sizes)) for cell_sizes in GRIDS])
    )
    grid_votes = finest_votes.select(
        exploded_cells.alias("grid", "cell"), "device_type_id", "votes"
    )
    cell_labels = _plurality_vote(grid_votes.select("*", "cell.*"), "grid", *_CELL_KEYS)
    eligible_cells = materialize(cell_labels.filter(F.col("votes") >= MIN_VOTES))

    predictions = readings.withColumn("suggested_id", F.lit(None).cast("long"))
    for grid, cell_sizes in enumerate(GRIDS):
        cell_lookup = Lookup(
            eligible_cells.filter(F.col("grid") == grid).select(*_CELL_KEYS, "winner"),
            _CELL_KEYS,
        )
        joined = cell_lookup.join(_with_grid_cell(predictions, cell_sizes), "left")
        predicted_id = F.coalesce("suggested_id", "winner").alias("suggested_id")
        predictions = joined.select(*readings.columns, predicted_id)
    fallback_id = F.lit(_plurality_vote(finest_votes).first()["winner"])
    return predictions.withColumn(
        "suggested_id", F.coalesce("suggested_id", fallback_id)
    )


def _cell_lower_bounds(cell_sizes: tuple[float, ...]) -> list[Column]:
    return [
        (F.floor(F.col(feature) / size) * float(size)).alias(name)
        for feature, size, name in zip(_FEATURE_COLUMNS, cell_sizes, _CELL_KEYS)
    ]


def _with_grid_cell(readings: DataFrame, cell_sizes: tuple[float, ...]) -> DataFrame:
    return readings.withColumn("hour_of_day", F.hour("event_time")).select(
        "*", *_cell_lower_bounds(cell_sizes)
    )


def _plurality_vote(vote_counts: DataFrame, *keys: str) -> DataFrame:
    """Return each group's total `votes` and most-voted id, breaking ties by the highest id."""
    votes_per_id = vote_counts.groupBy(*keys, "device_type_id").agg(
        F.sum("votes").alias("votes")
    )
    winner = F.max(F.struct("votes", "device_type_id"))["device_type_id"]
    return votes_per_id.groupBy(*keys).agg(
        winner.alias("winner"), F.sum("votes").alias("votes")
    )
