"""Naive reference implementations of the library's computations, for small datasets."""

import math
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

ROW_KEY = ["location_id", "datetime"]


def read_latest_observations(input_dir: Path, table_name: str) -> pd.DataFrame:
    """Read the latest version of each observation, sorted by location and time."""
    df = pd.read_parquet(input_dir / f"{table_name}.parquet").astype(
        {"datetime": "datetime64[ns]"}
    )
    return (
        df.sort_values([*ROW_KEY, "fetched_at"])
        .drop_duplicates(ROW_KEY, keep="last")
        .reset_index(drop=True)
    )


def with_split(df: pd.DataFrame, val_tenths: int = 0) -> pd.DataFrame:
    """Label the first 80% of each location's rows 'train', the next ``val_tenths`` tenths 'val' and the rest 'test'."""
    by_location = df.groupby("location_id")
    row_index = by_location.cumcount()
    row_count = by_location.datetime.transform("size")
    conditions = [
        row_index < row_count * 8 // 10,
        row_index < row_count * (8 + val_tenths) // 10,
    ]
    return df.assign(split=np.select(conditions, ["train", "val"], "test"))


def with_day_length(daily_df: pd.DataFrame) -> pd.DataFrame:
    return daily_df.assign(
        daylength_hours=(daily_df.sunset - daily_df.sunrise).dt.total_seconds() / 3600
    )


def build_hourly_grid(hourly_df: pd.DataFrame) -> pd.DataFrame:
    """Reindex each location and split to a complete hourly grid between its first and last observation."""
    group_grids = [
        group_df.assign(is_observed=1)
        .set_index("datetime")
        .asfreq("h")
        .assign(location_id=location_id, split=split)
        for (location_id, split), group_df in hourly_df.groupby(
            ["location_id", "split"]
        )
    ]
    grid_df = (
        pd.concat(group_grids).reset_index().sort_values(ROW_KEY, ignore_index=True)
    )
    return grid_df.assign(is_inserted=grid_df.is_observed.isna())


def interpolated(
    times: Sequence[float], values: Sequence[float], limit: float = 6
) -> list[float]:
    """Fill up to ``limit`` NaNs after each value by linear interpolation over ``times``, or forward fill at the end."""
    valid_indices = [
        index for index, value in enumerate(values) if not math.isnan(value)
    ]
    filled = list(values)
    for start, end in zip(valid_indices, [*valid_indices[1:], len(values)]):
        slope = (
            (values[end] - values[start]) / (times[end] - times[start])
            if end < len(values)
            else 0.0
        )
        for index in range(start + 1, end):
            if index - start <= limit:
                filled[index] = values[start] + slope * (times[index] - times[start])
    return filled


def interpolate_by_location(df: pd.DataFrame, values: pd.Series) -> pd.Series:
    """Apply ``interpolated`` to each location separately."""
    filled = values.copy()
    for _, location_df in df.groupby("location_id"):
        seconds = (location_df.datetime - location_df.datetime.min()).dt.total_seconds()
        filled[location_df.index] = interpolated(
            seconds.tolist(), values[location_df.index].tolist()
        )
    return filled


def solar_elevation(hourly_df: pd.DataFrame, input_dir: Path) -> pd.Series:
    latitudes = (
        pd.read_parquet(input_dir / "locations.parquet")
        .set_index("location_id")
        .latitude
    )
    lat_rad = np.radians(hourly_df.location_id.map(latitudes))
    declination = np.radians(
        23.44 * np.sin(2 * np.pi * (284 + hourly_df.datetime.dt.dayofyear) / 365)
    )
    hour_angle = np.radians(15 * (hourly_df.datetime.dt.hour - 12))
    return np.degrees(
        np.arcsin(
            np.sin(lat_rad) * np.sin(declination)
            + np.cos(lat_rad) * np.cos(declination) * np.cos(hour_angle)
        )
    )


def rmse(y_true: pd.Series, y_pred: pd.Series | float) -> float:
    return math.sqrt(((y_true - y_pred) ** 2).mean())


def assert_close(
    actual: Sequence[float], expected: Sequence[float], tolerance: float = 1e-8
) -> None:
    """Assert that the sequences match within ``tolerance`` and have missing values in the same positions."""
    actual = np.array(actual, dtype=float)
    expected = np.array(expected, dtype=float)
    np.testing.assert_allclose(
        actual, expected, rtol=tolerance, atol=tolerance, strict=True
    )
