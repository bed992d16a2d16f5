"""Date and time arithmetic, cyclical encodings and seasons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    date_sub,
    dayofyear,
    format_string,
    lit,
    make_dt_interval,
    minute,
    month,
    sin,
    weekday,
    when,
)

from skyloom.functions.basics import ColumnOrName, column, flag

DAYS_PER_YEAR = 365.25

# Months in each season, for the hourly season flags.
FLAGGED_SEASONS = {
    "spring": (3, 4),
    "summer": (5, 6, 7, 8),
    "autumn": (9, 10, 11),
    "winter": (12, 1, 2),
}

# Months in each season, indexed by the daily season code: winter (0), spring, summer, autumn.
CODED_SEASONS = ((11, 12, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10))

# Months in each monsoon period.
SUMMER_MONSOON = (5, 6, 7, 8, 9)
WINTER_MONSOON = (11, 12, 1, 2, 3)
MONSOON_PERIODS = {
    "is_summer_monsoon_season": SUMMER_MONSOON,
    "is_winter_monsoon_season": WINTER_MONSOON,
    "is_transition_season": (4, 10),
    "is_peak_summer": (7, 8),
    "is_peak_winter": (1, 2),
    "is_rainiest_month": (7, 8, 9),
}


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional wall-clock seconds from ``start`` to ``end``. Dates are treated as midnight."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    return elapsed.cast("decimal(18, 6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional wall-clock hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    """Add ``hours`` to a wall-clock time. Dates are treated as midnight."""
    return column(time).cast("timestamp_ntz") + make_dt_interval(hours=lit(hours))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    day = column(time).cast("date")
    return date_sub(day, weekday(day))


def time_label(time: ColumnOrName) -> Column:
    """Format a time as ``HH:mm dd-MM``. Avoids ``date_format``, which would apply daylight saving time."""
    return format_string(
        "%02d:%02d %02d-%02d", F.hour(time), minute(time), F.day(time), month(time)
    )


def cyclical_features(prefix: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as ``{prefix}_sin`` and ``{prefix}_cos``, so it is continuous across periods."""
    angle = value * (2 * math.pi) / period
    return {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}


def day_of_year_features(prefix: str, time: ColumnOrName) -> dict[str, Column]:
    """Return the cyclical encoding of the day of the year."""
    return cyclical_features(prefix, dayofyear(time), DAYS_PER_YEAR)


def in_months(time: ColumnOrName, months: tuple[int, ...]) -> Column:
    """Check whether the time falls in one of the given months."""
    return month(time).isin(*months)


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 on Saturdays and Sundays, otherwise 0."""
    return flag(weekday(time) >= 5)


def season_flags(time: ColumnOrName) -> dict[str, Column]:
    """Return a 0/1 indicator column for each season."""
    return {
        f"season_{name}": flag(in_months(time, months))
        for name, months in FLAGGED_SEASONS.items()
    }


def season_code(time: ColumnOrName) -> Column:
    """Encode the season as 0 (winter), 1 (spring), 2 (summer) or 3 (autumn)."""
    return coalesce(
        *[
            when(in_months(time, months), code)
            for code, months in enumerate(CODED_SEASONS)
        ]
    )


def monsoon_period_flags(time: ColumnOrName) -> dict[str, Column]:
    """Return a 0/1 indicator column for each monsoon period."""
    return {
        name: flag(in_months(time, months)) for name, months in MONSOON_PERIODS.items()
    }


def day_part(time: ColumnOrName) -> Column:
    """Bucket a time into 'morning' (from 05:00), 'afternoon' (from 14:00) or 'night' (from 19:00)."""
    hour = F.hour(time)
    return (
        when(hour.between(5, 13), "morning")
        .when(hour.between(14, 18), "afternoon")
        .otherwise("night")
    )
