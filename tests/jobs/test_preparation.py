import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array

from skyloom.cleaning.daily import DailyPreprocessor
from skyloom.cleaning.hourly import HourlyPreprocessor
from skyloom.errors import NotFittedError
from skyloom.operators.scaling import Scaler
from skyloom.operators.splits import with_split as spark_split
from skyloom.plans import preparation
from skyloom.sources.tables import load_daily_series, hourly_rows, load_hourly_series
from tests.brute_force import (
    ROW_KEY,
    assert_close,
    read_latest_observations,
    interpolated,
    interpolate_by_location,
    with_split,
)
from tests.comparison import assert_same_rows
from tests.jobs.runs import parametrize_job_runs

PHYSICAL_BOUNDS = {
    "solarradiation": (0, 1400),
    "precip": (0, 50),
    "winddir": (0, 360),
    "sealevelpressure": (950, 1050),
    "humidity": (0, 100),
}


def clip_and_impute(series: pd.DataFrame) -> pd.DataFrame:
    """Apply every preprocessing step except wind gust imputation to one location's hourly rows."""
    series, train = series.copy(), series[series.split == "train"]
    bounds = PHYSICAL_BOUNDS | {
        name: (0, train[name].quantile(0.99)) for name in ("windspeed", "windgust")
    }
    for name in ("dew", "precipprob", "cloudcover", "visibility"):
        low, high = train[name].quantile([0.25, 0.75])
        bounds[name] = (low - 1.5 * (high - low), high + 1.5 * (high - low))
    for name, (low, high) in bounds.items():
        series[name] = series[name].clip(low, high)

    median = series.precip[train.index].quantile(0.5)
    series["precip"] = (
        series.precip.mask(series.precip.isna() & (series.precipprob == 0), 0)
        .fillna(median)
        .fillna(0)
    )
    for _, split_rows in series.groupby("split"):
        ffill_columns = ["visibility", "windspeed", "winddir", "sealevelpressure"]
        series.loc[split_rows.index, ffill_columns] = (
            split_rows[ffill_columns].ffill().bfill()
        )
        radiation = interpolated(
            range(len(split_rows)), split_rows.solarradiation.tolist(), limit=np.inf
        )
        series.loc[split_rows.index, "solarradiation"] = np.nan_to_num(radiation)
    return series


@parametrize_job_runs(preparation.preprocess_hourly)
def test_hourly_preprocessing_clips_and_imputes_with_per_location_train_statistics(run):
    hours = with_split(read_latest_observations(run.tables, "hourly_obs"), val_tenths=1)
    expected = pd.concat(
        clip_and_impute(series) for _, series in hours.groupby("location_id")
    )

    assert run.rows[[*ROW_KEY, "split", "icon"]].equals(
        expected[[*ROW_KEY, "split", "icon"]]
    )
    for name in run.rows.select_dtypes(float).columns.drop("windgust"):
        assert_close(run.rows[name], expected[name])
    donors = expected.windgust.where(expected.split == "train").groupby(
        expected.location_id
    )
    gusts = run.rows.windgust
    is_missing = expected.windgust.isna()
    in_donor_range = gusts.between(
        donors.transform("min") - 1e-9, donors.transform("max") + 1e-9
    )
    assert_close(gusts[~is_missing], expected.windgust.dropna())
    assert (in_donor_range | (gusts.isna() & (donors.transform("count") == 0)))[
        is_missing
    ].all()


@parametrize_job_runs(preparation.preprocess_hourly)
def test_hourly_preprocessing_writes_pruned_splits_and_reports_changes(run):
    changes = run.document("changes")
    assert {"stations", "conditions", "severerisk"} <= changes["dropped_columns"].keys()
    assert changes["dropped_columns"]["solarenergy"] == "correlated with solarradiation"
    hours = read_latest_observations(run.tables, "hourly_obs")
    assert (
        changes["clipped_values"]["humidity"]
        == ((hours.humidity < 0) | (hours.humidity > 100)).sum()
    )
    assert changes["nulls_before"]["precip"] == hours.precip.isna().sum()
    assert changes["nulls_after"]["precip"] == 0
    for split, n_rows in run.rows.split.value_counts().items():
        written = run.csv(split)
        assert len(written) == n_rows
        assert "temp" in written and not changes["dropped_columns"].keys() & set(
            written
        )


@parametrize_job_runs(preparation.preprocess_hourly)
def test_saved_hourly_preprocessor_transforms_test_split_in_isolation(spark, run):
    hours, timeline = load_hourly_series(spark, run.tables)
    test_split = spark_split(hours, timeline, 0.8, 0.1).where("split = 'test'")
    transformed = HourlyPreprocessor.load(
        spark, f"{run.folder}/preprocessor"
    ).transform(test_split, timeline)
    common_columns = [
        name for name in run.result.column_names if name in transformed.columns
    ]
    assert_same_rows(
        transformed.select(*common_columns),
        run.result.filter(pc.field("split") == "test").select(common_columns),
    )


@parametrize_job_runs(preparation.preprocess_daily)
def test_daily_preprocessing_imputes_all_nulls_and_records_fill_source(run):
    days = read_latest_observations(run.tables, "daily_obs")
    rows = run.rows
    zero_filled = days.precip.mask(days.precip.isna() & (days.precipprob == 0), 0.0)
    sine, cosine = (
        interpolate_by_location(days, trig_fn(np.radians(days.winddir)))
        for trig_fn in (np.sin, np.cos)
    )
    rule_imputed = {
        "precip": interpolate_by_location(days, zero_filled),
        "winddir": np.degrees(np.arctan2(sine, cosine)),
        "solarradiation": interpolate_by_location(days, days.solarradiation),
    }
    for name, expected in rule_imputed.items():
        source_masks = [
            days[name].notna(),
            zero_filled.notna() & (name == "precip"),
            expected.notna(),
        ]
        assert list(rows[f"{name}_source"]) == list(
            np.select(source_masks, ["observed", "zero", "interpolated"], "estimated")
        )
        if name == "winddir":
            assert rows.winddir.between(0, 360, inclusive="left").all()
            assert (
                abs((rows.winddir - expected + 180) % 360 - 180).dropna() < 1e-6
            ).all()
        else:
            assert rows[name].between(days[name].min(), days[name].max()).all()
            assert_close(rows[name][expected.notna()], expected.dropna())
    assert rows[["temp", "conditions"]].equals(days[["temp", "conditions"]])


@parametrize_job_runs(preparation.preprocess_daily)
def test_saved_daily_preprocessor_reproduces_output_table(spark, run):
    written = spark.read.parquet(f"{run.folder}/prepared")
    transformed = DailyPreprocessor.load(spark, f"{run.folder}/preprocessor").transform(
        *load_daily_series(spark, run.tables)
    )
    assert_same_rows(transformed, written, tolerance=1e-6)
    one_hot_columns = [
        name for name in written.columns if name.startswith("conditions")
    ]
    assert len(one_hot_columns) == run.rows.conditions.nunique(dropna=False) - 1
    assert all(name.isidentifier() and name.isascii() for name in written.columns)


@pytest.mark.parametrize(
    "preprocessor", [DailyPreprocessor(), HourlyPreprocessor()], ids=["daily", "hourly"]
)
def test_preprocessor_transform_raises_when_not_fitted(spark, sample, preprocessor):
    with pytest.raises(NotFittedError):
        preprocessor.transform(*load_daily_series(spark, sample))


@parametrize_job_runs(preparation.standardize_measures)
def test_saved_scaler_scales_rows_without_refitting(spark, run):
    scaled = Scaler.load(spark, f"{run.folder}/scaler").transform(
        hourly_rows(spark, run.tables)
    )
    expected = run.result.drop_columns("split")
    assert_same_rows(scaled.select(*expected.column_names), expected)


@parametrize_job_runs(preparation.scaled_train_test_export)
def test_exported_splits_match_job_result(spark, run):
    train, test = (
        spark.read.parquet(f"{run.folder}/{split}") for split in ("train", "test")
    )
    assert train.schema == test.schema
    one_hot = array(*[name for name in train.columns if name.startswith("conditions_")])
    combined = train.unionByName(test).withColumn("conditions_onehot", one_hot)
    assert_same_rows(combined.select(*run.result.column_names), run.result)


@parametrize_job_runs(preparation.encode_conditions)
def test_one_hot_columns_are_unique_and_match_label_codes(run):
    one_hot = (
        run.parquet("one_hot")
        .sort_values(ROW_KEY, ignore_index=True)
        .filter(like="conditions_")
    )
    assert (
        len({name.lower() for name in one_hot})
        == one_hot.shape[1]
        == run.rows.label_code.max()
    )
    assert list(one_hot.to_numpy() @ np.arange(1, one_hot.shape[1] + 1)) == list(
        run.rows.label_code.clip(lower=0)
    )
