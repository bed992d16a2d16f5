import pandas as pd

from skyloom.plans import profiling, splitting
from tests.brute_force import read_latest_observations
from tests.jobs.runs import parametrize_job_runs


@parametrize_job_runs(profiling.approximate_distinct_counts)
def test_approximate_distinct_counts_are_within_five_percent(run):
    observations = pd.read_parquet(run.tables / "hourly_obs.parquet")
    assert sorted(run.rows.column_name) == sorted(observations)
    for row in run.rows.itertuples():
        exact_distinct = observations[row.column_name].nunique()
        assert row.n_values == observations[row.column_name].count()
        assert abs(row.approx_distinct - exact_distinct) <= max(
            2, 0.05 * exact_distinct
        )


@parametrize_job_runs(profiling.approximate_quantiles)
def test_approximate_quantiles_are_observed_values_within_one_percent_rank_error(run):
    observations = (
        pd.read_parquet(run.tables / "hourly_obs.parquet")
        .set_index("location_id")
        .select_dtypes(float)
    )
    groups = (
        observations.melt(ignore_index=False)
        .dropna()
        .groupby(["location_id", "variable"])
        .value
    )
    assert len(run.rows) == groups.ngroups
    for row in run.rows.itertuples():
        values = groups.get_group((row.location_id, row.column_name)).to_numpy()
        assert row.n_values == len(values)
        for q, estimate in {
            0.25: row.q25,
            0.5: row.q50,
            0.75: row.q75,
            0.99: row.q99,
        }.items():
            assert estimate in values
            assert (values < estimate).sum() <= (q + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.01) * len(values) - 1


@parametrize_job_runs(profiling.correlated_column_pruning)
def test_pruning_keeps_all_latest_rows_and_drops_flagged_columns(run):
    hours = read_latest_observations(run.tables, "hourly_obs")
    pruned = run.parquet("pruned")
    assert list(pruned) == list(
        hours.drop(columns=run.rows.column_name[run.rows.is_dropped])
    )
    assert len(pruned) == len(hours) and run.rows.is_dropped.any()


@parametrize_job_runs(splitting.chronological_splits)
def test_output_is_partitioned_by_split_and_keeps_all_columns(run):
    for split, n_rows in run.rows.three_way.value_counts().items():
        written = run.parquet(f"splits/three_way={split}")
        assert len(written) == n_rows and set(
            read_latest_observations(run.tables, "hourly_obs")
        ) <= set(written)


@parametrize_job_runs(
    splitting.walk_forward_folds_hourly, splitting.expanding_time_folds
)
def test_written_fold_rows_match_reported_counts_per_role(run):
    expected_counts = {
        name.removeprefix("n_"): n_rows
        for name, n_rows in run.rows.filter(regex="^n_").sum().items()
        if n_rows
    }
    assert (
        run.parquet("fold_rows").fold_role.value_counts().to_dict() == expected_counts
    )
