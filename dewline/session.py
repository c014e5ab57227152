"""Spark session configuration required by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A micro-batch runs several plans; the default of 100 entries would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("dewline")
    builder = builder.config(map={**_SESSION_DEFAULTS, **(options or {})})
    if master:
        builder = builder.master(master)
    return set_utc_timezone(builder.getOrCreate())


def set_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC so that DST does not shift naive sensor timestamps."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `options` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
