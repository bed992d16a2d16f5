"""Check the physical plans that the jobs rely on at scale."""

import pytest

from skyloom.operators.residuals import compute_sigma_bands
from skyloom.plans import evaluation, features, imputation, profiling, serving
from skyloom.sources.tables import hourly_rows


@pytest.fixture
def plan_of(spark, sample, capsys):
    """Return a helper that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(job, *args) -> str:
        job(session, str(sample), *args).explain()
        return capsys.readouterr().out

    return explain


def test_hourly_rows_deduplicates_before_shuffle_and_prunes_columns(plan_of):
    pre_shuffle_plan = plan_of(hourly_rows, "temp").split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "temp:double>" in pre_shuffle_plan and "humidity" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        features.seasonal_anomalies,
        imputation.regular_grid_interpolation,
        profiling.box_plot_table,
        profiling.cramers_v_matrix,
    ],
)
def test_series_jobs_shuffle_once_after_deduplication(plan_of, job):
    assert plan_of(job).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "job",
    [
        serving.asof_hourly_lookup,
        serving.request_context_windows,
        serving.history_range_summary,
    ],
)
def test_lookups_are_partitioned_equi_joins(plan_of, job):
    plan = plan_of(job)
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Broadcast", "SinglePartition")
        if node in plan
    ]


def test_skewed_join_is_split_even_when_followed_by_aggregation(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    scored = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, 1) as run", "sin(id) as residual"
    )
    bands = compute_sigma_bands(scored, ["run"])
    assert sum(row.n_samples for row in bands.collect()) == 50_000
    bands.explain()
    assert "skew=true" in capsys.readouterr().out


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(dataset,test)" in plan_of(evaluation.prediction_head_and_tail)
