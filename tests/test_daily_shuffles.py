"""Check shuffle counts in daily preprocessing, using synthetic data."""

from datetime import date, datetime

from skyloom.cleaning.weather import fill_by_rule
from skyloom.operators import profiles
from skyloom.sources.tables import load_daily_series


def test_deduplication_and_gap_filling_share_one_shuffle_and_sort(spark, land, capsys):
    records = [
        {
            "location_id": 1,
            "datetime": date(2020, 1, day),
            "fetched_at": datetime(2021, 1, fetch_day),
            "precip": precip,
        }
        for day, fetch_day, precip in (
            (1, 1, 9.0),
            (1, 2, 1.0),
            (2, 1, None),
            (3, 1, 3.0),
            (3, 1, 3.0),
        )
    ]
    filled = fill_by_rule(
        *load_daily_series(spark, land("daily_obs", records), colocated=True)
    )
    filled.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert [row.precip for row in filled.orderBy("datetime").collect()] == [
        1.0,
        2.0,
        3.0,
    ]


def test_detects_constant_string_and_date_columns_without_hash_shuffle(frame, capsys):
    rows = [("a", "x", None, date(2020, 1, 1)), (None, "y", None, date(2020, 1, 1))]
    df = frame(rows, "same string, varied string, empty string, day date")
    profile = profiles.spreads(df, [], df.columns)
    profile.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    actual = {
        row.column_name: (row.n_rows, row.n_values, row.is_constant)
        for row in profile.collect()
    }
    assert actual == {
        "same": (2, 1, True),
        "varied": (2, 2, False),
        "empty": (2, 0, False),
        "day": (2, 2, True),
    }
