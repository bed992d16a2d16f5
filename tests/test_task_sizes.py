"""Tests for jobs that choose partition counts and export compression based on row count."""

import pytest

from skyloom.operators import groups
from skyloom.plans import features, ingest, preparation, profiling, splitting
from skyloom.sources.sinks import read_csv
from tests.comparison import assert_same_rows


@pytest.fixture
def in_small_tasks(spark, sample, monkeypatch):
    """Return a helper that runs a job with a given VALUES_PER_TASK and asserts its rows match a default run."""

    def run(job, values_per_task: int):
        expected_df = job(spark, str(sample))
        monkeypatch.setattr(groups, "VALUES_PER_TASK", values_per_task)
        result_df = job(spark, str(sample))
        assert_same_rows(result_df, expected_df)
        return result_df

    return run


def test_wide_table_partitions_scale_with_row_count(in_small_tasks):
    assert (
        in_small_tasks(features.wide_daily_feature_table, 5000).rdd.getNumPartitions()
        > 8
    )


def test_deduplication_partitions_scale_with_row_count(in_small_tasks):
    assert in_small_tasks(ingest.drop_repeated_rows, 4000).rdd.getNumPartitions() > 8


def test_chronological_split_partitions_scale_with_row_count(in_small_tasks):
    assert len(in_small_tasks(splitting.chronological_splits, 4000).inputFiles()) > 8


def test_box_plot_partitions_scale_with_row_count(in_small_tasks):
    assert in_small_tasks(profiling.box_plot_table, 1500).rdd.getNumPartitions() > 8


def test_box_plot_sorts_run_after_explicit_repartition(
    spark, sample, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "VALUES_PER_TASK", 1500)
    profiling.box_plot_table(spark, str(sample)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
        and "Sort" not in plan.split("Exchange")[-1]
    )


def test_large_hourly_splits_are_exported_as_gzip_without_row_loss(
    spark, sample, tmp_path
):
    hourly_df = preparation.preprocess_hourly(
        spark, str(sample), str(tmp_path), max_plain_rows=100
    )
    for split, count in hourly_df.groupBy("split").count().collect():
        assert {part.suffix for part in (tmp_path / split).glob("part-*")} == {".gz"}
        assert read_csv(spark, str(tmp_path / split)).count() == count
