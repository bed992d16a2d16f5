"""Starts the job runs that the selected tests ask for, a few at a time, and hands them out."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyloom.catalog import Job
from skyloom.operators.timeline import BLOCK_STEPS_SETTING
from tests.comparison import connect
from tests.jobs.runs import Run

# The columns of each table that are never null, and the tables in which no row repeats.
POPULATED_TABLE_KEYS = {
    "locations": "location_id",
    "hourly_obs": "location_id, datetime, fetched_at",
    "daily_obs": "location_id, datetime, fetched_at",
    "api_payloads": "pull_id, location_id, fetched_at",
    "daily_csv_lines": "file_id, line_no, location_id, line",
    "forecast_requests": "request_id, location_id, requested_at",
    "history_requests": "query_id, location_id, requested_at",
    "issued_forecasts": "forecast_id, location_id, issued_at, base_time, horizon",
    "model_runs": "run_id, location_id, model, started_at",
    "backtests": "run_id, location_id, model, dataset, horizon, feature_time",
    "trial_scores": "run_id, trial, step, horizon, fold",
}
TABLES_WITHOUT_DUPLICATES = (
    "locations",
    "daily_csv_lines",
    "forecast_requests",
    "history_requests",
    "model_runs",
)


@pytest.fixture(scope="session")
def rough_tables(sample: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """The sample tables with one in fifty optional values erased and one in ten rows repeated."""
    folder = tmp_path_factory.mktemp("rough")
    with connect(sample) as database:
        for name, filled in POPULATED_TABLE_KEYS.items():
            columns = ", ".join(
                (
                    column
                    if column in filled.split(", ")
                    else f"if(hash({filled}, '{column}') % 50 > 0, {column}, null)"
                )
                for column in database.table(name).columns
            )
            copies = (
                "false"
                if name in TABLES_WITHOUT_DUPLICATES
                else f"hash({filled}) % 10 = 0"
            )
            database.execute(f"CREATE TABLE rough_{name} AS FROM {name} LIMIT 0")
            for chosen in ("true", copies):
                database.execute(
                    f"INSERT INTO rough_{name} SELECT {columns} FROM {name} WHERE {chosen}"
                )
            database.execute(f"COPY rough_{name} TO '{folder / name}.parquet'")
    return folder


@pytest.fixture(scope="session")
def started_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    sample: Path,
    rough_tables: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[Job, bool], Future[Run]]]:
    outputs = tmp_path_factory.mktemp("outputs")
    rough_spark = spark.newSession()
    rough_spark.conf.set(BLOCK_STEPS_SETTING, "200")
    rough_spark.conf.set("spark.sql.session.timeZone", "America/New_York")

    def execute(job: Job, rough: bool) -> Run:
        session, tables = (rough_spark, rough_tables) if rough else (spark, sample)
        folder = outputs / tables.name / job.__name__
        writes = (
            {"output_dir": str(folder)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(job, tables, folder, job(session, str(tables), **writes).toArrow())

    wanted = [
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(execute, *key) for key in dict.fromkeys(wanted)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(
    request: pytest.FixtureRequest, started_runs: dict[tuple[Job, bool], Future[Run]]
) -> Run:
    return started_runs[request.param].result()
