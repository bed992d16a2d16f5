"""Weather indices derived from multiple measures of a single observation."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, try_divide, when

from skyloom.functions.basics import ColumnOrName, clamp, column, flag

# Cloud cover in percent below which the sky is clear, and above which it is overcast.
CLEAR_SKY_THRESHOLD = 20
OVERCAST_THRESHOLD = 80


def vapor_pressure(temp: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Compute the water vapor pressure in hPa using the Magnus formula."""
    temp = column(temp)
    return column(humidity) * 6.112 * exp(try_divide(temp * 17.67, temp + 243.5)) / 100


def heat_index(temp: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Compute the apparent temperature using the humidex formula."""
    return column(temp) + (vapor_pressure(temp, humidity) - 10) * 0.5555


def temp_from_dew_point(dew_point: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Estimate the air temperature as the dew point plus one degree per five points of humidity below 100%."""
    return column(dew_point) + (100 - clamp(humidity, 40.0, 100.0)) / 5


def precip_risk(probability: ColumnOrName, coverage: ColumnOrName) -> Column:
    """Compute a score from 0 to 1: the probability of rain times the fraction of the day with rain."""
    return column(probability) * column(coverage) / 10000


def solar_efficiency(radiation: ColumnOrName, cloudcover: ColumnOrName) -> Column:
    """Return radiation per percentage point of clear sky, or the raw radiation if cloud cover is zero or null."""
    cloudcover = column(cloudcover)
    return when(cloudcover > 0, try_divide(radiation, 101 - cloudcover)).otherwise(
        column(radiation)
    )


def sky_flags(cloudcover: ColumnOrName) -> dict[str, Column]:
    """Return 0/1 indicator columns for clear and overcast skies. Both are 0 if cloud cover is null."""
    cloudcover = column(cloudcover)
    return {
        "is_clear_sky": flag(cloudcover < CLEAR_SKY_THRESHOLD),
        "is_overcast": flag(cloudcover > OVERCAST_THRESHOLD),
    }
