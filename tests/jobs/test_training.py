from pathlib import Path
from statistics import median

import numpy as np
import pandas as pd
import pytest
from skyloom.plans import training
from tests.brute_force import (
    ROW_KEY,
    assert_close,
    read_latest_observations,
    rmse,
    with_day_length,
    with_split,
)
from tests.jobs.runs import Run, parametrize_job_runs

HORIZONS = range(1, 6)
SPLIT_KEYS = ["location_id", "split"]
BASE_MEASURES = [
    "humidity",
    "windspeed",
    "precip",
    "solarradiation",
    "cloudcover",
    "precipcover",
    "daylength_hours",
]


def load_split_days(input_dir: Path) -> pd.DataFrame:
    return with_day_length(with_split(read_latest_observations(input_dir, "daily_obs")))


def build_lag_features(
    days: pd.DataFrame, keys: list[str], measures: list[str]
) -> pd.DataFrame:
    lagged = [
        days.groupby(keys)[measures].shift(lag).add_suffix(f"_lag{lag}")
        for lag in (1, 2, 3, 7)
    ]
    return pd.concat([days[measures], *lagged], axis=1)


def compute_mean_baseline_rmse(days: pd.DataFrame) -> float:
    return rmse(
        days.temp[days.split == "test"], days.temp[days.split == "train"].mean()
    )


def assert_predicts_next_rows(
    run: Run, eligible_rows: pd.DataFrame, max_rmse_ratio: float
) -> None:
    """Assert that each eligible row with all five targets is predicted at every horizon.

    The RMSE per horizon and split must be below ``max_rmse_ratio`` times that of the train-mean baseline.
    """
    targets = {
        h: eligible_rows.groupby(SPLIT_KEYS)[["datetime", "temp"]].shift(-h)
        for h in HORIZONS
    }
    has_targets = np.all([targets[h].temp.notna() for h in HORIZONS], axis=0)
    assert np.isfinite(run.rows.y_pred).all()
    for h in HORIZONS:
        rows = run.rows[run.rows.horizon == h]
        expected = pd.concat([eligible_rows[[*ROW_KEY, "split"]], targets[h]], axis=1)[
            has_targets
        ]
        assert (
            rows.drop(columns=["horizon", "y_pred"]).to_numpy().tolist()
            == expected.to_numpy().tolist()
        )
        train_mean = rows.y_true[rows.split == "train"].mean()
        for _, split_rows in rows.groupby("split"):
            assert rmse(split_rows.y_true, split_rows.y_pred) < max_rmse_ratio * rmse(
                split_rows.y_true, train_mean
            )


@parametrize_job_runs(training.next_hour_forecast)
def test_next_hour_forecast_is_plausible_for_every_location(run):
    latest = read_latest_observations(run.tables, "hourly_obs").drop_duplicates(
        "location_id", keep="last"
    )
    assert list(run.rows.base_time) == list(latest.datetime)
    assert (run.rows.forecast_time - run.rows.base_time == pd.Timedelta(hours=1)).all()
    assert_close(run.rows.base_temp, latest.temp)
    assert np.isfinite(run.rows.forecast_temp).all()
    assert 0 < (run.rows.forecast_temp - run.rows.base_temp).abs().median() < 3
