import numpy as np
import pandas as pd

from skyloom.cleaning.chained import ChainedImputer
from skyloom.plans import imputation
from skyloom.sources.tables import daily_rows
from tests.brute_force import (
    ROW_KEY,
    assert_close,
    read_latest_observations,
    interpolate_by_location,
    solar_elevation,
)
from tests.comparison import assert_same_rows
from tests.jobs.runs import parametrize_job_runs

RELATED_MEASURES = [
    "solarradiation",
    "cloudcover",
    "uvindex",
    "solarenergy",
    "humidity",
]


def assert_imputes_remaining_nulls(original: pd.Series, imputed: pd.Series) -> None:
    estimates = imputed[original.isna()]
    assert_close(imputed[original.notna()], original.dropna())
    assert estimates.between(original.min(), original.max()).all()
    assert len(estimates) < 10 or estimates.nunique() > 1


@parametrize_job_runs(imputation.impute_precipitation)
def test_precipitation_is_imputed_by_zero_fill_then_interpolation_then_estimation(run):
    hours = read_latest_observations(run.tables, "hourly_obs")
    zero_filled = hours.precip.mask(hours.precip.isna() & (hours.precipprob == 0), 0.0)
    rule_imputed = interpolate_by_location(hours, zero_filled)
    source_masks = [hours.precip.notna(), zero_filled.notna(), rule_imputed.notna()]

    assert run.rows[ROW_KEY].equals(hours[ROW_KEY])
    assert_close(run.rows.precip_rule, rule_imputed)
    assert list(run.rows.fill_source) == list(
        np.select(source_masks, ["observed", "zero", "interpolated"], "estimated")
    )
    assert_imputes_remaining_nulls(rule_imputed, run.rows.precip_filled)


@parametrize_job_runs(imputation.impute_solar_by_elevation)
def test_radiation_is_zero_at_night_and_interpolated_among_daytime_rows(run):
    hours = read_latest_observations(run.tables, "hourly_obs")
    elevation = solar_elevation(hours, run.tables)
    is_night = elevation <= 1e-9
    rule_imputed = interpolate_by_location(hours[~is_night], hours.solarradiation).mask(
        is_night, 0.0
    )
    source_masks = [is_night, hours.solarradiation.notna(), rule_imputed.notna()]

    assert_close(run.rows.solar_elev, elevation)
    assert_close(run.rows.solar_rule, rule_imputed)
    assert list(run.rows.fill_source) == list(
        np.select(source_masks, ["night", "observed", "interpolated"], "estimated")
    )
    assert_imputes_remaining_nulls(rule_imputed, run.rows.solar_filled)


@parametrize_job_runs(imputation.chained_imputation)
def test_chained_imputation_preserves_observations_and_correlates_with_related_measures(
    run,
):
    days = read_latest_observations(run.tables, "daily_obs")
    for name in RELATED_MEASURES:
        assert_imputes_remaining_nulls(days[name], run.rows[name])
    assert list(run.rows.n_imputed) == list(days[RELATED_MEASURES].isna().sum(axis=1))
    assert run.rows.n_rounds.nunique() == 1 and 1 <= run.rows.n_rounds[0] <= 10
    imputed_with_energy = run.rows[
        days.solarradiation.isna() & days.solarenergy.notna()
    ]
    assert (
        len(imputed_with_energy) < 30
        or imputed_with_energy.solarradiation.corr(imputed_with_energy.solarenergy)
        > 0.8
    )


@parametrize_job_runs(imputation.chained_imputation)
def test_saved_imputer_reproduces_estimates_without_refitting(spark, run):
    imputer = ChainedImputer.load(spark, f"{run.folder}/imputer")
    imputed = imputer.transform(daily_rows(spark, run.tables, *RELATED_MEASURES))
    assert_same_rows(imputed, run.result.select([*ROW_KEY, *RELATED_MEASURES]))
