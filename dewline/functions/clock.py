"""Timestamp arithmetic in integer microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(text: str) -> Column:
    """Parse a timestamp literal in the session time zone rather than the host's."""
    return F.lit(text).cast("timestamp")


def floor_time(timestamp: Column | str, period_micros: int) -> Column:
    """Round `timestamp` down to the start of its period, aligned to the Unix epoch."""
    if period_micros <= 0:
        raise ValueError(
            f"a period must have a positive length, got {period_micros} microseconds"
        )
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, period_micros))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)
