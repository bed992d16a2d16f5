from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit

from skyloom.functions import basics, calendar, solar, weather, wind


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate_expression(
        expression: Column, values: list, data_type: str = "double"
    ) -> list:
        return [
            row[0]
            for row in frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_clamp_preserves_nulls_and_ignores_null_bounds(evaluate):
    assert evaluate(basics.clamp("x", 0.0, None), [-1.0, 5.0, None]) == [0.0, 5.0, None]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(
        basics.finite_or_null("x"), [1.5, float("nan"), float("-inf"), None]
    ) == [1.5, None, None, None]


def test_has_no_nulls_detects_null_array_elements(evaluate):
    assert evaluate(
        basics.has_no_nulls("x"), [[1.0], [1.0, None], []], "array<double>"
    ) == [True, False, True]


def test_monsoon_zone_wraps_out_of_range_directions(evaluate):
    zones = {20.0: "NE", 80.1: "Other", -135.0: "SW", 405.0: "NE", None: "Unknown"}
    assert evaluate(wind.monsoon_zone("x"), list(zones)) == list(zones.values())


def test_direction_round_trips_through_unit_vector(evaluate):
    assert evaluate(
        wind.vector_direction(*wind.unit_vector("x")), [0.0, 360.0, -30.0, 585.0]
    ) == [0, 0, 330, 225]


def test_monsoon_alignment_supports_circular_distance(evaluate):
    july = lit(date(2024, 7, 1))
    assert evaluate(wind.monsoon_alignment("x", july), [225.0, 0.0, None]) == [
        1.0,
        0.0,
        0.0,
    ]
    assert evaluate(wind.monsoon_alignment("x", july, circular=True), [225.0, 0.0]) == [
        1.0,
        0.25,
    ]


def test_solar_elevation_at_tropic_of_cancer_on_summer_solstice(evaluate):
    times = [datetime(2023, 6, 21, 12), datetime(2023, 6, 21, 0)]
    elevations = evaluate(solar.elevation("x", lit(23.44)), times, "timestamp_ntz")
    assert elevations == pytest.approx([90, -43.12], abs=0.01)


def test_heat_index_exceeds_temperature_at_high_humidity(evaluate):
    assert evaluate(weather.heat_index(lit(30.0), "x"), [70.0, None]) == [
        pytest.approx(41, abs=0.1),
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    skipped_hour = calendar.add_hours("x", 1)
    before_dst = session.sql("select timestamp_ntz'2024-03-10 01:30' as x")
    row = before_dst.select(
        calendar.time_label(skipped_hour), calendar.hours_between("x", skipped_hour)
    ).first()
    assert tuple(row) == ("02:30 10-03", 1.0)
