"""Exact fixed-point arithmetic for temperature and humidity.

Means and medians of sensor values often fall exactly halfway between two tenths, where rounding
would depend on floating-point summation order. Measures are therefore scaled to integer millionths
("micros"), summed exactly and rounded once, by integer division.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MAX_ABS_MEASUREMENT = 1e12

# Inclusive bounds for normal indoor conditions and for readings from a working sensor.
NOMINAL_RANGES = {"temperature": (18.0, 28.0), "humidity": (30.0, 70.0)}
PLAUSIBLE_RANGES = {"temperature": (-50.0, 60.0), "humidity": (0.0, 100.0)}


def null_if_invalid(value: Column | str) -> Column:
    """Return the value, or null if it is NaN, infinite or too large to be a measurement."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < MAX_ABS_MEASUREMENT, value)


def is_plausible(*measures: str) -> Column:
    """Check that all given measures are within `PLAUSIBLE_RANGES`."""
    return reduce(
        and_, (F.col(name).between(*PLAUSIBLE_RANGES[name]) for name in measures)
    )


def to_micros(measure: str) -> Column:
    """Convert a measure to integer millionths, rounding half away from zero; null if invalid."""
    scaled = F.col(measure) * MICROS
    rounded = F.rint(scaled)
    # Below 1e9 the product's floating-point error is under 0.25, so the slow decimal cast is
    # needed only for very large values and those near a rounding tie.
    use_fast_path = (F.abs(measure) < 1e9) & (F.abs(scaled - rounded) < 0.25)
    decimal_fallback = (null_if_invalid(measure).cast("decimal(19,6)") * MICROS).cast(
        "long"
    )
    return F.when(use_fast_path, rounded.cast("long")).otherwise(decimal_fallback)


def exact_sum(values: Column) -> Column:
    """Aggregate 64-bit integers into a decimal sum, without overflow for up to 10**14 rows.

    Four 16-bit parts are summed as longs, which is several times faster than summing decimals.
    """
    total = F.sum(F.shiftright(values, 48)).cast("decimal(38,0)")
    for shift in (32, 16, 0):
        total = total * 2**16 + F.sum(F.shiftright(values, shift).bitwiseAND(2**16 - 1))
    return total


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def round_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero; null if the divisor is 0."""
    half = F.call_function("div", divisor, F.lit(2))
    magnitude = F.call_function(
        "div", F.abs(dividend) + half, F.nullif(divisor, F.lit(0))
    )
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def rounded_mean(sum_micros: Column, count: Column) -> Column:
    """Compute the mean to one decimal place, rounding half away from zero; null if `count` is 0."""
    return round_div(sum_micros, count.cast("long") * (MICROS // 10)) / 10.0


def to_tenths(rounded: Column) -> Column:
    """Convert a value with one decimal place to integer tenths."""
    return F.rint(rounded * 10).cast("long")


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0 for bytewise comparisons."""
    return F.when(value == 0, 0.0).otherwise(value)
