"""Fixtures for small edge-case time series and for both timeline modes: whole-series and block-partitioned."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from skyloom.operators.timeline import Timeline


@pytest.fixture(scope="session")
def hours() -> pd.DataFrame:
    """Return four hourly series: long (with gaps, null runs and spikes), short, all-null and single-row."""
    rng = np.random.default_rng(7)
    location_dfs = []
    for location_id, length in enumerate([400, 30, 12, 1], start=1):
        hour_offsets = rng.choice(
            [1, 2, 9, 80], length, p=[0.85, 0.1, 0.04, 0.01]
        ).cumsum()
        values = rng.choice([0.0, 0.1, 0.1, 2.5, -7.0, 31.4, 5000.0], length)
        is_missing = np.repeat(rng.random(length) < 0.35, rng.integers(1, 12, length))[
            :length
        ]
        values[is_missing | (location_id == 3)] = np.nan
        timestamps = pd.Timestamp("1969-12-25") + pd.to_timedelta(
            hour_offsets, unit="h"
        )
        location_dfs.append(
            pd.DataFrame(
                {"location_id": location_id, "datetime": timestamps, "value": values}
            )
        )
    return pd.concat(location_dfs, ignore_index=True)


@pytest.fixture(scope="session")
def series(frame, hours: pd.DataFrame) -> DataFrame:
    """Return ``hours`` as a Spark DataFrame with the rows in random order."""
    shuffled = hours.sample(frac=1, random_state=1).astype(object)
    rows = shuffled.where(shuffled.notna(), None).itertuples(index=False)
    return frame(list(rows), "location_id bigint, datetime timestamp_ntz, value double")


@pytest.fixture(params=[None, 7], ids=["whole", "blocks"])
def timeline(request: pytest.FixtureRequest) -> Timeline:
    return Timeline("hour", block_steps=request.param)
