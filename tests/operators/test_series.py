"""Time series operators match pandas, with or without splitting a series into blocks."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyloom.errors import InputError
from skyloom.features.history import HistoryFeatures
from skyloom.operators import gaps, splits
from skyloom.operators.timeline import BLOCK_STEPS_SETTING, HOURLY, Timeline
from tests.brute_force import (
    ROW_KEY,
    assert_close,
    interpolated,
    interpolate_by_location,
)


def in_order(df: DataFrame, sort_cols: list[str] = ROW_KEY) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(coerce_temporal_nanoseconds=True)
        .sort_values(sort_cols, ignore_index=True)
    )


def test_timeline_is_bounded_only_after_sizing(spark, series):
    with pytest.raises(InputError):
        series.withColumn("previous", F.lag("value").over(HOURLY.window))
    assert HOURLY.sized_for(series).bounded
    session = spark.newSession()
    session.conf.set(BLOCK_STEPS_SETTING, "24")
    two_days = session.sql(
        "values (timestamp_ntz'2024-01-01'), (timestamp_ntz'2024-01-02') as hours(datetime)"
    )
    assert (
        HOURLY.sized_for(two_days.withColumn("location_id", lit(1))).on_grid.block_steps
        == 24
    )


@pytest.mark.parametrize(("n_hours", "block_steps"), [(2990, None), (3001, 3000)])
def test_long_series_enables_blocks_but_outlier_timestamp_does_not(
    spark, n_hours, block_steps
):
    session = spark.newSession()
    session.conf.set(BLOCK_STEPS_SETTING, "3000")
    readings = session.range(n_hours).selectExpr(
        "explode(array(1L, 1L, 2L)) as location_id",
        "if(id = 0, timestamp_ntz'1900-01-01', timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id))) as datetime",
    )
    timeline = HOURLY.sized_for(readings)
    assert (timeline.block_steps, timeline.on_grid.block_steps) == (block_steps, 3000)


def test_rows_are_numbered_within_their_series(series, hours, timeline):
    numbered = in_order(timeline.numbered(series))
    groups = hours.groupby("location_id")
    assert list(numbered.row_position) == list(groups.cumcount())
    assert list(numbered.series_rows) == list(groups.value.transform("size"))


def test_insert_missing_steps_completes_grid_and_flags_inserted_rows(
    series, hours, timeline
):
    grid = in_order(gaps.insert_missing_steps(series, timeline))
    assert set(grid.groupby("location_id").datetime.diff().dropna()) == {
        pd.Timedelta(hours=1)
    }
    assert grid[~grid.is_inserted][list(hours)].reset_index(drop=True).equals(hours)
    assert grid.value[grid.is_inserted].isna().all()


def test_insert_missing_steps_rejects_duplicate_timestamps(series):
    with pytest.raises(SparkRuntimeException, match="two rows in one step"):
        gaps.insert_missing_steps(
            series.unionByName(series), HOURLY.sized_for(series)
        ).collect()


def test_time_interpolation_fills_short_gaps_and_partially_fills_long_gaps(
    series, hours, timeline
):
    filled = in_order(gaps.interpolate(series, timeline, ["value"]))
    assert_close(filled.value, interpolate_by_location(hours, hours.value))


def test_interpolation_by_position_ignores_time_spacing(series, hours, timeline):
    filled = in_order(
        gaps.interpolate(series, timeline, ["value"], limit=None, by="position")
    )
    assert_close(
        filled.value,
        hours.groupby("location_id").value.transform(pd.Series.interpolate),
    )


def test_filtered_interpolation_ignores_excluded_rows(series, hours, timeline):
    filled = in_order(
        gaps.interpolate(
            series, timeline, ["value"], among={"value": "hour(datetime) < 12"}
        )
    )
    assert_close(
        filled.value,
        interpolate_by_location(hours[hours.datetime.dt.hour < 12], hours.value),
    )


def test_interpolation_handles_series_larger_than_window_buffer(spark):
    values = [np.nan if i % 37 < 9 else float(i * i % 101) for i in range(9000)]
    long_series = spark.range(len(values)).selectExpr(
        "1L as location_id",
        "timestamp_ntz'2020-01-01' + make_dt_interval(0, int(id)) as datetime",
        "if(id % 37 < 9, null, double(id * id % 101)) as value",
    )
    filled = in_order(
        gaps.interpolate(long_series, HOURLY.sized_for(long_series), ["value"])
    )
    assert_close(filled.value, interpolated(range(len(values)), values))


def test_nulls_are_forward_filled_then_backward_filled(series, hours, timeline):
    filled = in_order(gaps.forward_backward_fill(series, timeline, ["value"]))
    assert_close(
        filled.value,
        hours.groupby("location_id").value.transform(
            lambda values: values.ffill().bfill()
        ),
    )


def test_steps_are_counted_since_the_last_event(series, hours, timeline):
    result = in_order(
        gaps.with_steps_since(series, timeline, col("value") > 100, "since", never=-1.0)
    )
    last_event = (
        hours.datetime.where(hours.value > 100).groupby(hours.location_id).ffill()
    )
    assert_close(
        result.since, ((hours.datetime - last_event) / pd.Timedelta(hours=1)).fillna(-1)
    )


@pytest.mark.parametrize(
    ("whole_windows", "include_current"), [(True, True), (False, False)]
)
def test_lags_and_rolling_statistics_match_brute_force(
    series, hours, timeline, whole_windows, include_current
):
    statistics = {
        "mean": np.mean,
        "std": lambda v: pd.Series(v).std(),
        "min": np.min,
        "max": np.max,
        "sum": np.sum,
    }
    history = HistoryFeatures(
        ["value"],
        (1, 20),
        (1, 3, 25),
        tuple(statistics),
        whole_windows,
        include_current,
    )
    features = in_order(history.add_columns(series, timeline))
    values = hours.groupby("location_id").value
    for lag in history.lags:
        assert_close(features[f"value_lag{lag}"], values.shift(lag))
    for size in history.windows:
        shifted = values.shift(0 if include_current else 1).groupby(hours.location_id)
        windows = [
            window.dropna().to_numpy()
            for _, group in shifted
            for window in group.rolling(size)
        ]
        for name, statistic in statistics.items():
            expected = [
                statistic(v) if len(v) >= (size if whole_windows else 1) else np.nan
                for v in windows
            ]
            assert_close(features[f"value_roll{size}d_{name}"], expected)


def test_rolling_statistics_span_arrow_batches_and_stay_exact_after_spike(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    spike_df = session.range(40).selectExpr(
        "1L as location_id",
        "timestamp_ntz'2020-01-01' + make_dt_interval(0, int(id)) as datetime",
        "if(id = 5, 1e12d, 0.1d) as value",
    )
    features = in_order(
        HistoryFeatures(["value"], windows=[10]).add_columns(
            spike_df, HOURLY.sized_for(spike_df)
        )
    )
    assert (features.value_roll10d_std[5:15] > 1e11).all()
    assert set(features.value_roll10d_std[15:]) == {0.0} and set(
        features.value_roll10d_mean[15:]
    ) == {0.1}


def test_timeline_supports_custom_key_and_time_columns(frame):
    rows = [
        ("tank", datetime(2024, 1, 1, hour), level)
        for hour, level in {0: 1.0, 2: 3.0}.items()
    ]
    readings = frame(rows, "sensor string, at timestamp_ntz, level double")
    timeline = Timeline("hour", keys=("sensor",), time="at").sized_for(readings)
    filled = gaps.interpolate(
        gaps.insert_missing_steps(readings, timeline), timeline, ["level"]
    )
    features = in_order(
        HistoryFeatures(["level"], (1,), (2,), window_unit="h").add_columns(
            filled, timeline
        ),
        ["at"],
    )
    assert_close(
        features[["level_lag1", "level_roll2h_mean"]], [[np.nan, 1], [1, 1.5], [2, 2.5]]
    )


def test_row_based_and_time_based_targets_match_pandas(series, hours, timeline):
    row_based = in_order(splits.with_lead_columns(series, timeline, ["value"], [1, 9]))
    time_based = in_order(
        splits.with_time_based_targets(series, timeline, "value", [1, 9])
    )
    for horizon in (1, 9):
        future = (
            hours[ROW_KEY]
            .assign(datetime=hours.datetime + pd.Timedelta(hours=horizon))
            .merge(hours, how="left")
        )
        assert_close(
            row_based[f"value_h{horizon}"],
            hours.groupby("location_id").value.shift(-horizon),
        )
        assert_close(time_based[f"value_h{horizon}"], future.value)


@pytest.fixture(scope="module")
def probes(frame, series) -> DataFrame:
    """Lookup ranges before, within and after the series; a third target location 1, some an unknown location."""
    rng = np.random.default_rng(3)
    rows = []
    for probe_id, location_id in enumerate(
        rng.choice([1, 1, 2, 3, 4, 99], 300).tolist()
    ):
        start = datetime(1969, 12, 23) + pd.Timedelta(
            minutes=int(rng.integers(0, 300) ** 2)
        )
        rows.append(
            (
                probe_id,
                location_id,
                start,
                start + pd.Timedelta(hours=int(rng.integers(0, 40) ** 2)),
            )
        )
    probes_df = frame(
        rows, "probe int, location_id bigint, start timestamp_ntz, end timestamp_ntz"
    )
    return HOURLY.with_spans(probes_df, series)
