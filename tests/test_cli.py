import inspect
from datetime import date

import pandas as pd
import pytest

from skyloom import catalog, cli


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_a_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in catalog.get_jobs().items():
        arguments = vars(parser.parse_args([name, "in", "out"]))
        assert (
            inspect.getfullargspec(job).kwonlydefaults or {}
        ).items() <= arguments.items()
        assert name in parser.format_help()


def test_job_writes_result_and_side_outputs(main, sample, tmp_path):
    assert main("recent_days_extract", sample, tmp_path, "--days", 0) == 0
    assert pd.read_parquet(tmp_path / "result").datetime.dt.date.nunique() == 1
    assert any((tmp_path / "extract").glob("*.csv"))
