import json
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, trunc

from skyloom import streaming
from skyloom.sources import files
from tests.comparison import assert_same_rows
from tests.jobs.runs import parametrize_job_runs


def make_observation(
    hour: int, fetched_on: int, temp: float | None, month: int = 1
) -> dict:
    timestamps = {
        "datetime": datetime(2024, month, 1, hour),
        "fetched_at": datetime(2024, 6, fetched_on),
    }
    return {"location_id": 1, **timestamps, "temp": temp}


def make_pull(pull_id: int, fetched_on: int, temps: dict[int, float]) -> dict:
    hours = [
        {"datetime": f"{hour:02d}:00:00", "temp": temp} for hour, temp in temps.items()
    ]
    body = json.dumps({"days": [{"datetime": "2024-01-01", "hours": hours}]})
    return {
        "pull_id": pull_id,
        "location_id": 1,
        "fetched_at": datetime(2024, 6, fetched_on),
        "body": body,
    }


@parametrize_job_runs(
    streaming.stream_payload_upsert,
    streaming.stream_daily_aggregates,
    streaming.stream_forecast_errors,
)
def test_input_is_processed_in_multiple_micro_batches(run):
    assert len(list((run.folder / "progress" / "commits").glob("[0-9]*"))) > 1


def test_empty_source_produces_empty_table(spark, land):
    assert (
        streaming.stream_daily_aggregates(spark, land("hourly_obs", [])).collect() == []
    )


def test_late_pull_inserts_missing_rows_without_overwriting_newer_rows(
    spark, land, tmp_path
):
    def process_batch(batch_name: str, pulls: list[dict]) -> list[tuple]:
        table = streaming.stream_payload_upsert(
            spark, land("api_payloads", pulls, batch_name), tmp_path
        )
        return [
            (row.datetime.hour, row.temp) for row in table.orderBy("datetime").collect()
        ]

    newer_pull = make_pull(1, fetched_on=5, temps={0: 10.0})
    # The error response is synthetic.
    failed_pull = {**newer_pull, "pull_id": 3, "body": "Service unavailable"}
    assert process_batch("first", [newer_pull]) == [(0, 10.0)]
    assert process_batch(
        "second",
        [make_pull(2, fetched_on=1, temps={0: 1.0, 1: 2.0}), newer_pull, failed_pull],
    ) == [(0, 10.0), (1, 2.0)]
    assert list(pd.read_parquet(tmp_path / "quarantine").content) == [
        "Service unavailable"
    ]


def test_partially_failed_batch_is_replayed_without_double_counting(
    spark, land, tmp_path, monkeypatch
):
    input_dir = land(
        "hourly_obs",
        [make_observation(0, 1, 30.0), make_observation(0, 1, 5.0, month=2)],
        "first",
    )
    streaming.stream_daily_aggregates(spark, input_dir, tmp_path)
    land(
        "hourly_obs",
        [
            make_observation(0, 2, 10.0),
            make_observation(1, 2, 20.0),
            make_observation(1, 2, 20.0),
        ],
        "second",
    )
    original_publish = files.publish_document

    def fail_between_table_commits(session, path, content):
        if path.startswith(f"{tmp_path}/daily/"):
            raise OSError("lost the storage")
        original_publish(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the storage"
    ):
        patch.setattr(files, "publish_document", fail_between_table_commits)
        streaming.stream_daily_aggregates(spark, input_dir, tmp_path)
    days = (
        streaming.stream_daily_aggregates(spark, input_dir, tmp_path)
        .orderBy("obs_date")
        .collect()
    )
    assert [(day.n_hours, day.temp_mean, day.temp_max) for day in days] == [
        (2, 15.0, 20.0),
        (1, 5.0, 5.0),
    ]


def test_forecast_errors_are_updated_on_correction_and_retracted_on_null(
    spark, land, tmp_path
):
    base_forecast = {
        "location_id": 1,
        "issued_at": datetime(2024, 1, 1),
        "base_time": datetime(2024, 1, 1),
        "temp_pred": 10.0,
    }
    land(
        "issued_forecasts",
        [
            {**base_forecast, "forecast_id": horizon, "horizon": horizon}
            for horizon in (1, 2, 2)
        ],
    )

    def process_batch(batch_name: str, hours: list[dict]) -> dict[int, tuple]:
        errors = streaming.stream_forecast_errors(
            spark, land("hourly_obs", hours, batch_name), tmp_path
        )
        return {row.horizon: (row.n_scored, row.bias) for row in errors.collect()}

    assert process_batch(
        "first", [make_observation(1, 1, 11.0), make_observation(2, 1, 12.0)]
    ) == {1: (1, 1.0), 2: (1, 2.0)}
    assert process_batch(
        "second", [make_observation(1, 2, 7.0), make_observation(2, 2, None)]
    ) == {1: (1, -3.0)}


@pytest.mark.parametrize(
    "layout", [["location_id"], ["fetch_month", "location_id"]], ids="-".join
)
@parametrize_job_runs(
    streaming.stream_payload_upsert,
    streaming.stream_daily_aggregates,
    streaming.stream_forecast_errors,
)
def test_partitioned_input_produces_same_result_across_restarts(
    spark, run, tmp_path, layout
):
    table_name = (
        "api_payloads" if run.job is streaming.stream_payload_upsert else "hourly_obs"
    )
    table = spark.read.parquet(f"{run.tables}/{table_name}.parquet").withColumn(
        "fetch_month", trunc("fetched_at", "month")
    )
    (tmp_path / "issued_forecasts.parquet").symlink_to(
        run.tables / "issued_forecasts.parquet"
    )
    for bucket in (0, 1):
        batch = table.where(pmod(F.hash("fetched_at"), 2) == bucket)
        batch.write.mode("append").partitionBy(*layout).parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
        result = run.job(spark, tmp_path, tmp_path / "out")
    assert_same_rows(result, run.result)


def test_null_key_fails_streaming_query(spark, land):
    input_dir = land(
        "hourly_obs", [make_observation(0, 1, 5.0) | {"location_id": None}], "first"
    )
    with pytest.raises(StreamingQueryException, match="has no location_id"):
        streaming.stream_daily_aggregates(spark, input_dir)


def test_late_row_writes_only_one_row_per_table(spark, land, tmp_path):
    def count_rows_by_file() -> dict:
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/data/*/*/*.parquet")
        }

    history = [
        make_observation(hour, 1, 5.0) | {"location_id": location_id}
        for location_id in range(1, 50)
        for hour in range(24)
    ]
    streaming.stream_daily_aggregates(
        spark, land("hourly_obs", history, "history"), tmp_path
    )
    counts_before = count_rows_by_file()
    days = streaming.stream_daily_aggregates(
        spark, land("hourly_obs", [make_observation(3, 2, 29.0)], "late"), tmp_path
    )
    assert [
        n_rows
        for path, n_rows in count_rows_by_file().items()
        if path not in counts_before
    ] == [1, 1]
    assert [day.temp_mean for day in sorted(days.collect())] == [6.0] + [5.0] * 48
