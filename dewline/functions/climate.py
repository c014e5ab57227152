"""Physical quantities derived from degrees Celsius and percent relative humidity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Magnus coefficients over water (Sonntag, 1990).
_MAGNUS_B = 17.62
_MAGNUS_C = 243.12
# The standard activation energy of 83.144 kJ/mol divided by the gas constant, and 0 °C, in kelvin.
_ACTIVATION = 10_000.0
_ZERO_CELSIUS_IN_KELVIN = 273.15


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point using the Magnus formula; null at zero humidity."""
    gamma = F.ln(humidity / 100) + _MAGNUS_B * temperature / (_MAGNUS_C + temperature)
    return _MAGNUS_C * gamma / (_MAGNUS_B - gamma)


def mean_kinetic_temperature(temperature: Column) -> Column:
    """Aggregate readings into the constant temperature that would age stored goods equally."""
    ageing_rate = F.exp(-_ACTIVATION / (temperature + _ZERO_CELSIUS_IN_KELVIN))
    return -_ACTIVATION / F.ln(F.avg(ageing_rate)) - _ZERO_CELSIUS_IN_KELVIN
