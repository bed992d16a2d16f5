"""Wind directions, wind vectors and monsoon indices. Directions indicate where the wind blows from."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    greatest,
    hypot,
    isnull,
    lit,
    pmod,
    radians,
    sin,
    when,
)

from skyloom.functions.basics import ColumnOrName, column, flag
from skyloom.functions.calendar import SUMMER_MONSOON, WINTER_MONSOON, in_months

# Inclusive sector bounds and the prevailing direction of each monsoon, in degrees.
NORTHEAST_MONSOON_SECTOR = (20, 80)
SOUTHWEST_MONSOON_SECTOR = (200, 260)
NORTHEAST_QUADRANT = (0, 90)
SOUTHWEST_QUADRANT = (180, 270)
WINTER_MONSOON_DIRECTION = 45
SUMMER_MONSOON_DIRECTION = 225

CALM_SPEED = 0.5


def normalize_angle(degrees: ColumnOrName) -> Column:
    """Normalize an angle to [0, 360)."""
    return F.abs(pmod(column(degrees), lit(360.0)))


def unit_vector(direction: ColumnOrName) -> tuple[Column, Column]:
    """Return the sine and cosine of a direction."""
    angle = radians(direction)
    return sin(angle), cos(angle)


def vector_direction(
    sine: ColumnOrName, cosine: ColumnOrName, decimals: int = 6
) -> Column:
    """Return a vector's direction in [0, 360). Rounds first so that north is not reported as 359.999..."""
    return normalize_angle(F.round(F.degrees(atan2(sine, cosine)), decimals))


def monsoon_zone(direction: ColumnOrName) -> Column:
    """Classify a direction as 'NE', 'SW' or 'Other', or 'Unknown' if it is null."""
    angle = normalize_angle(direction)
    return (
        when(isnull(angle), "Unknown")
        .when(angle.between(*NORTHEAST_MONSOON_SECTOR), "NE")
        .when(angle.between(*SOUTHWEST_MONSOON_SECTOR), "SW")
        .otherwise("Other")
    )


def wind_features(
    direction: ColumnOrName, speed: ColumnOrName, calm_speed: float = CALM_SPEED
) -> dict[str, Column]:
    """Return zone flags, the direction's sine and cosine, the downwind u/v components and a calm flag.

    A null speed is treated as calm. A null direction sets every feature except the calm flag to 0.
    """
    zero = lit(0.0)
    zone = monsoon_zone(direction)
    speed = coalesce(speed, zero)
    sine, cosine = (coalesce(component, zero) for component in unit_vector(direction))
    return {
        "monsoon_ne": flag(zone == "NE"),
        "monsoon_sw": flag(zone == "SW"),
        "monsoon_other": flag(zone == "Other"),
        "winddir_sin": sine,
        "winddir_cos": cosine,
        "u_wind": zero - speed * sine,
        "v_wind": zero - speed * cosine,
        "is_calm": flag(speed <= calm_speed),
    }


def monsoon_alignment(
    direction: ColumnOrName, time: ColumnOrName, circular: bool = False
) -> Column:
    """Score the wind's alignment with the seasonal monsoon from 0 to 1 (best). Transition months score 0.5.

    By default the deviation is an absolute difference that wraps around north only in winter, for
    directions above 180. With ``circular`` it is always the shortest angular distance.
    """
    direction = column(direction)
    if circular:
        summer_diff, winter_diff = (
            F.abs(normalize_angle(direction - monsoon_direction + 180) - 180)
            for monsoon_direction in (
                SUMMER_MONSOON_DIRECTION,
                WINTER_MONSOON_DIRECTION,
            )
        )
    else:
        summer_diff = F.abs(direction - SUMMER_MONSOON_DIRECTION)
        winter_diff = F.abs(
            direction
            - (when(direction > 180, 360).otherwise(0) + WINTER_MONSOON_DIRECTION)
        )
    deviation = when(in_months(time, SUMMER_MONSOON), summer_diff).otherwise(
        winter_diff
    )
    alignment = greatest(lit(0.0), 1 - deviation / 180)
    return when(in_months(time, SUMMER_MONSOON + WINTER_MONSOON), alignment).otherwise(
        0.5
    )


def monsoon_features(
    direction: ColumnOrName, speed: ColumnOrName, time: ColumnOrName
) -> dict[str, Column]:
    """Return the upwind vector, its zone and quadrant flags, and the monsoon alignment and intensities."""
    direction, speed = column(direction), column(speed)
    east, north = (speed * component for component in unit_vector(direction))
    alignment = monsoon_alignment(direction, time)
    return {
        "wind_u": east,
        "wind_v": north,
        "wind_magnitude": hypot(east, north),
        "monsoon_zone": monsoon_zone(direction),
        "is_northeast_wind": flag(direction.between(*NORTHEAST_QUADRANT)),
        "is_southwest_wind": flag(direction.between(*SOUTHWEST_QUADRANT)),
        "monsoon_alignment": alignment,
        "summer_monsoon_intensity": speed
        * alignment
        * flag(in_months(time, SUMMER_MONSOON)),
        "winter_monsoon_intensity": speed
        * alignment
        * flag(in_months(time, WINTER_MONSOON)),
    }
