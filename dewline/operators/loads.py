"""Validation and merging of submitted device type loads.

A load is the set of rows sharing `loaded_at` and `load_id`. Loads apply atomically in that order.
Since an upsert only overwrites a name, applying all loads is equivalent to taking the latest
accepted name per id, which needs one aggregation regardless of the number of loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.operators.lookup import Lookup
from dewline.schemas import LOAD_KEY
from dewline.sources.folders import materialize


def validate_loads(loads: DataFrame) -> DataFrame:
    """Return each load's `row_count` and `status`: null_id, null_name, repeated_id or accepted."""
    counts_by_id = loads.groupBy(*LOAD_KEY, "id").agg(
        F.count("*").alias("rows"), F.count("type_name").alias("names")
    )
    status = (
        F.when(F.bool_or(F.col("id").isNull()), "null_id")
        .when(F.sum("names") < F.sum("rows"), "null_name")
        .when(F.max("rows") > 1, "repeated_id")
        .otherwise("accepted")
    )
    return counts_by_id.groupBy(*LOAD_KEY).agg(
        status.alias("status"), F.sum("rows").alias("row_count")
    )


def split_loads(loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of accepted loads and the statuses of rejected loads."""
    rejected = materialize(validate_loads(loads).filter(F.col("status") != "accepted"))
    return (
        Lookup(rejected.select(*LOAD_KEY), LOAD_KEY).join(loads, "left_anti"),
        rejected,
    )


def get_latest_type_names(accepted: DataFrame) -> DataFrame:
    """Return the latest `type_name` for each id in the accepted loads."""
    return accepted.groupBy("id").agg(
        F.max_by("type_name", F.struct(*LOAD_KEY)).alias("type_name")
    )


def upsert(target: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Upsert `updates` into `target`, keeping unmatched rows. Keys must be unique in `updates`."""
    value_cols = [name for name in target.columns if name not in keys]
    old = target.select(*keys, F.struct(*value_cols).alias("old"))
    new = updates.select(*keys, F.struct(*value_cols).alias("new"))
    merged = old.join(new, list(keys), "full").select(
        *keys, F.coalesce("new", "old").alias("row")
    )
    return merged.select(*keys, "row.*").select(*target.columns)


def apply_loads(device_types: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the device types after applying all accepted loads."""
    accepted, _ = split_loads(loads)
    return materialize(upsert(device_types, get_latest_type_names(accepted), "id"))
