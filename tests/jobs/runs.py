"""End-to-end job runs with default settings, shared across tests."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from skyloom.catalog import Job


@dataclass
class Run:
    """A job's result, along with its input directory (``tables``) and output directory (``folder``)."""

    job: Job
    tables: Path
    folder: Path
    result: pa.Table

    @cached_property
    def rows(self) -> pd.DataFrame:
        """The result as a pandas DataFrame, sorted by its first two columns, with dates as timestamps."""
        df = self.result.to_pandas(
            date_as_object=False, coerce_temporal_nanoseconds=True
        )
        return df.sort_values(list(df.columns[:2]), ignore_index=True)

    def document(self, name: str) -> dict | list:
        return json.loads((self.folder / f"{name}.json").read_text(encoding="utf-8"))

    def csv(self, name: str) -> pd.DataFrame:
        return pd.concat(
            [
                pd.read_csv(part_file, dtype=str)
                for part_file in (self.folder / name).glob("*.csv")
            ]
        )

    def parquet(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / name)

    def records(self, name: str) -> list[dict]:
        part_files = (self.folder / name).glob("*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]


def parametrize_job_runs(*jobs: Job, rough: bool = False) -> pytest.MarkDecorator:
    """Parametrize a test with the ``run`` of each job on the sample tables.

    A ``rough`` run adds nulls and duplicate rows to the input, splits every series into short blocks, and uses a
    time zone with daylight saving time.
    """
    job_names = [job.__name__ for job in jobs]
    return pytest.mark.parametrize(
        "run", [(job, rough) for job in jobs], ids=job_names, indirect=True
    )
