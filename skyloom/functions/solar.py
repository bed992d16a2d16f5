"""Solar position and day length."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    dayofyear,
    degrees,
    hour,
    isnotnull,
    minute,
    nanvl,
    radians,
    signum,
    sin,
    try_divide,
    when,
)

from skyloom.functions.basics import ColumnOrName, column, is_true
from skyloom.functions.calendar import hours_between, seconds_between


def day_length(
    sunrise: ColumnOrName = "sunrise", sunset: ColumnOrName = "sunset"
) -> Column:
    """Return the hours from sunrise to sunset."""
    return hours_between(sunrise, sunset)


def clock_hour(time: ColumnOrName) -> Column:
    """Return the time of day in fractional hours, with minute precision."""
    return hour(time) + minute(time) / 60


def declination(time: ColumnOrName) -> Column:
    """Compute the solar declination in degrees, taking day 81 as the March equinox."""
    return sin((dayofyear(time) - 81) * (2 * math.pi) / 365) * 23.45


def elevation(
    time: ColumnOrName, latitude: ColumnOrName, days_per_year: float = 365
) -> Column:
    """Compute the solar elevation in degrees, using Cooper's declination and taking 12:00 as solar noon."""
    declination_rad = radians(
        sin((dayofyear(time) + 284) * (2 * math.pi) / days_per_year) * 23.44
    )
    hour_angle = radians((hour(time) - 12) * 15.0)
    lat_rad = radians(latitude)
    sine = sin(lat_rad) * sin(declination_rad) + cos(lat_rad) * cos(
        declination_rad
    ) * cos(hour_angle)
    # At the zenith or nadir, rounding error can push the sine outside [-1, 1].
    return nanvl(degrees(asin(sine)), signum(sine) * 90)


def is_night(
    time: ColumnOrName,
    sunrise: ColumnOrName = "sunrise",
    sunset: ColumnOrName = "sunset",
) -> Column:
    """Check whether the time is before sunrise or after sunset. Returns false if either is null."""
    has_sun_times = isnotnull(sunrise) & isnotnull(sunset)
    return is_true(
        has_sun_times & ~column(time).between(column(sunrise), column(sunset))
    )


def sun_position(
    time: ColumnOrName,
    sunrise: ColumnOrName = "sunrise",
    sunset: ColumnOrName = "sunset",
) -> Column:
    """Scale the time linearly from 0 at sunrise to 1 at sunset, unclamped. Null unless sunset is after sunrise."""
    daylight_seconds = seconds_between(sunrise, sunset)
    return when(
        daylight_seconds > 0,
        try_divide(seconds_between(sunrise, time), daylight_seconds),
    )
