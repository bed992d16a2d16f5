"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyloom.operators.reshape import create_small_dataframe
from skyloom.session import build_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder inside TEST_DATA_DIR that jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that treats small tables as large, with auto-broadcast disabled and a 1 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def split_joins(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Provide a helper that runs a query and returns the plan lines of joins whose skewed partitions AQE split."""

    def explain_skew_joins(df: DataFrame) -> str:
        df.toArrow()
        df.explain()
        return "\n".join(
            line for line in capsys.readouterr().out.splitlines() if "skew=true" in line
        )

    return explain_skew_joins


@pytest.fixture(scope="session")
def sample(request: pytest.FixtureRequest) -> Path:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Provide a helper that builds a DataFrame from tuples and a DDL schema string."""

    def create_dataframe(rows: list[tuple], schema: str) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        return create_small_dataframe(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return create_dataframe


@pytest.fixture
def land(sample: Path, tmp_path: Path) -> Callable[..., str]:
    """Provide a helper that writes an input table, with nulls for omitted values, and returns the input directory.

    If ``delivery`` is set, the table is a directory and each call adds one file with that name.
    """

    def write_input_table(
        name: str,
        rows: list[dict],
        delivery: str | None = None,
        without: tuple[str, ...] = (),
    ) -> str:
        table = pa.Table.from_pylist(
            rows, pq.read_schema(sample / f"{name}.parquet")
        ).drop_columns(list(without))
        path = tmp_path / "input" / f"{name}.parquet"
        path = path / f"{delivery}.parquet" if delivery else path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path)
        return str(tmp_path / "input")

    return write_input_table
