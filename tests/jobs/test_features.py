from datetime import date, datetime

import pyarrow.parquet as pq
from skyloom.plans import features
from skyloom.sources.sinks import read_csv
from tests.brute_force import (
    ROW_KEY,
    assert_close,
    read_latest_observations,
    with_split,
)
from tests.jobs.runs import parametrize_job_runs

PULL_METADATA = {"location_id": 1, "fetched_at": datetime(2024, 6, 1)}


@parametrize_job_runs(features.wide_daily_feature_table)
def test_wide_table_has_no_nulls_and_computes_windows_within_each_split(run):
    days = with_split(read_latest_observations(run.tables, "daily_obs"), val_tenths=1)
    by_split = days.groupby(["location_id", "split"])
    expected = days[[*ROW_KEY, "split"]].assign(
        humidity_lag_1=by_split.humidity.shift(),
        precip_sum_7=by_split.precip.transform(lambda precip: precip.rolling(7).sum()),
        pressure_change_3d=by_split.sealevelpressure.diff(3).fillna(0),
    )
    expected = run.rows[ROW_KEY].merge(expected)

    assert not run.rows.isna().any(axis=None) and len(run.rows) > len(days) / 3
    assert run.rows.split.equals(expected.split)
    assert_close(run.rows[expected.columns[3:]], expected[expected.columns[3:]])
    assert (
        run.rows[run.rows.split == "train"].drop(columns=[*ROW_KEY, "split"]).nunique()
        > 1
    ).all()


def test_wide_table_drops_columns_that_are_constant_after_row_filtering(
    spark, sample, land
):
    observations = pq.read_table(sample / "daily_obs.parquet").drop_columns(
        "severerisk"
    )
    (base_row,) = observations.drop_null().slice(0, 1).to_pylist()
    days = [
        base_row | {"datetime": date(2024, 1, day), "dew": day, "snow": 0}
        for day in range(1, 31)
    ]
    days[15] |= {"dew": None, "snow": 5}
    table = (
        features.wide_daily_feature_table(spark, land("daily_obs", days))
        .where("split = 'train'")
        .toPandas()
    )
    assert (
        "dew" in table
        and (table.drop(columns=[*ROW_KEY, "split", "temp"]).nunique() > 1).all()
    )
