import json
from datetime import date, datetime

import pandas as pd
import pytest

from skyloom.errors import InputError
from skyloom.plans import ingest
from skyloom.sources import files
from skyloom.sources.sinks import read_csv
from tests.comparison import assert_same_rows
from tests.jobs.runs import parametrize_job_runs

# Synthetic response bodies, most of them intentionally invalid.
EXPECTED_STATUS_BY_BODY = {
    None: "empty",
    " \n\t": "empty",
    '{"days": [{"datetime": "2024-01-01"}': "malformed",
    '{"days": []} and more': "malformed",
    '{"days": []}, {"days": []}': "malformed",
    '[{"days": []}]': "malformed",
    '{"days":[]}],"x":[1': "malformed",
    '{"days":[]},{}],"x":[1': "malformed",
    "{'days': []}": "malformed",
    "null": "malformed",
    "Too many requests": "malformed",
    "{}": "no_days",
    '{"days": null}': "no_days",
    '\n{"other": [1, {}],\n"days": []}\n': "ok",
}


def make_pull(pull_id: int, days: list[dict], fetched_on: int = 1) -> dict:
    fetched_at = datetime(2024, 6, fetched_on)
    return {
        "pull_id": pull_id,
        "location_id": 1,
        "fetched_at": fetched_at,
        "body": json.dumps({"days": days}),
    }


def test_invalid_payloads_are_classified_and_quarantined_unchanged(
    spark, land, tmp_path
):
    pulls = [
        {**make_pull(pull_id, []), "body": body}
        for pull_id, body in enumerate(EXPECTED_STATUS_BY_BODY)
    ]
    report = ingest.validate_payloads(spark, land("api_payloads", pulls * 2), tmp_path)
    assert [row.status for row in report.orderBy("pull_id").collect()] == list(
        EXPECTED_STATUS_BY_BODY.values()
    )
    quarantined = pd.read_parquet(tmp_path / "quarantine").sort_values("pull_id")
    assert list(quarantined.content) == [
        body for body, status in EXPECTED_STATUS_BY_BODY.items() if status != "ok"
    ]


def test_hours_with_invalid_timestamps_are_quarantined_with_reason(
    spark, land, tmp_path
):
    days = [
        {
            "datetime": "2024-02-29",
            "hours": [
                {"datetime": "23:00:00", "temp": 1},
                {"datetime": "24:00:00"},
                None,
            ],
        },
        {"datetime": "2023-02-29", "hours": [{"datetime": "01:00:00"}]},
    ]
    (hour,) = ingest.collect_hourly_table(
        spark, land("api_payloads", [make_pull(1, days)]), tmp_path
    ).collect()
    assert (hour.full_datetime, hour.temp) == (datetime(2024, 2, 29, 23), 1.0)
    quarantined = pd.read_parquet(tmp_path / "quarantine").sort_values(
        ["day_index", "hour_index"]
    )
    assert list(quarantined.reason) == ["bad_time", "bad_time", "bad_date"]


def test_daily_csv_preserves_special_characters_and_is_overwritten_on_rerun(
    spark, land, tmp_path
):
    text = ' Mưa "rào",\nthen sun '
    days = [{"datetime": "2024-01-01", "description": text}, {"datetime": "2024-1-2"}]
    input_dir = land("api_payloads", [make_pull(1, days)])
    for _ in range(2):
        ingest.collect_daily_table(spark, input_dir, tmp_path)
    assert [
        row.description for row in read_csv(spark, f"{tmp_path}/daily").collect()
    ] == [text]
    assert list(pd.read_parquet(tmp_path / "quarantine").reason) == ["bad_date"]


def test_reads_payloads_from_one_json_file_per_pull(spark, tmp_path):
    partition_dir = tmp_path / "api_payloads" / "location_id=7"
    partition_dir.mkdir(parents=True)
    (partition_dir / "42.json").write_text(
        json.dumps({"days": [{"datetime": "2024-01-01", "temp": 3.5}]}, indent=2)
    )
    (day,) = ingest.collect_daily_table(spark, tmp_path).collect()
    assert (day.pull_id, day.location_id, day.temp) == (42, 7, 3.5)


def test_csv_lines_are_parsed_coerced_or_quarantined(spark, land, tmp_path):
    # Synthetic, intentionally malformed CSV lines.
    lines = [
        "\N{BYTE ORDER MARK}datetime,temp",
        '2024-01-01, 1e1 ,NaN,1d,,,,,,,,2024-01-01T06:00:00,6pm," Rain, ""heavy"""\r',
        "",
        "2024-02-30" + "," * 13,
        "2024-01-02,1,2",
    ]
    rows = [
        {"file_id": 1, "line_no": line_no, "location_id": 1, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    valid, *invalid = (
        ingest.load_daily_csv(spark, land("daily_csv_lines", rows), tmp_path)
        .orderBy("line_no")
        .collect()
    )
    assert (valid.temp, valid.dew, valid.humidity, valid.sunset, valid.n_coerced) == (
        10.0,
        None,
        None,
        None,
        3,
    )
    assert valid.conditions == ' Rain, "heavy"'
    assert [row.status for row in invalid] == ["bad_date", "bad_shape"]
    assert sorted(pd.read_parquet(tmp_path / "quarantine").line) == sorted(lines[3:])
    assert len(pd.read_parquet(tmp_path / "daily")) == 1


def test_missing_input_raises_error_with_path(spark, tmp_path):
    with pytest.raises(InputError, match="daily_csv_lines.parquet does not exist"):
        ingest.load_daily_csv(spark, tmp_path)


@parametrize_job_runs(ingest.merge_overlapping_pulls)
def test_merge_is_idempotent(spark, run):
    assert_same_rows(
        ingest.merge_overlapping_pulls(spark, run.tables, run.folder), run.result
    )


def test_merge_can_be_retried_after_failure_before_commit(
    spark, land, tmp_path, monkeypatch
):
    base_row = {"location_id": 1, "fetched_at": datetime(2024, 6, 2), "temp": 0.0}
    land("daily_obs", [{**base_row, "datetime": date(2024, 1, day)} for day in (1, 2)])
    older_pull = make_pull(
        1,
        [{"datetime": "2024-01-01", "temp": 1}, {"datetime": "2024-01-03", "temp": 3}],
    )
    input_dir = land(
        "api_payloads",
        [older_pull, make_pull(2, [{"datetime": "2024-01-02"}], fetched_on=2)],
    )
    original_publish = files.publish_document

    def fail_on_upsert_commit(session, path, content):
        if path == f"{tmp_path}/history/versions/2.json":
            raise OSError("lost the storage")
        original_publish(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_document", fail_on_upsert_commit)
        ingest.merge_overlapping_pulls(spark, input_dir, tmp_path)
    merged = (
        ingest.merge_overlapping_pulls(spark, input_dir, tmp_path)
        .orderBy("datetime")
        .collect()
    )
    assert [(row.action, row.temp) for row in merged] == [
        ("kept", 0.0),
        ("updated", None),
        ("inserted", 3.0),
    ]


def test_extract_filters_by_date_range_and_overwrites_previous_output(
    spark, land, tmp_path
):
    pull_metadata = {"location_id": 1, "fetched_at": datetime(2024, 6, 1)}
    input_dir = land(
        "hourly_obs",
        [
            {**pull_metadata, "datetime": datetime(2024, 1, day, 23)}
            for day in range(1, 11)
        ],
    )
    assert ingest.recent_days_extract(spark, input_dir, tmp_path, days=3).count() == 4
    ingest.recent_days_extract(
        spark, input_dir, tmp_path, start=date(2024, 1, 2), end=date(2024, 1, 3)
    )
    written = read_csv(spark, f"{tmp_path}/extract").collect()
    assert sorted(row.datetime[:10] for row in written) == ["2024-01-02", "2024-01-03"]


@parametrize_job_runs(ingest.validate_physical_ranges)
def test_violations_are_reported_per_column(run):
    counts = {
        name: count for name, count in run.document("violations").items() if count
    }
    assert counts == run.rows.column_name.value_counts().to_dict()


@parametrize_job_runs(ingest.drop_repeated_rows)
def test_deduplication_reports_kept_and_removed_counts(run):
    n_input_rows = len(pd.read_parquet(run.tables / "hourly_obs.parquet"))
    assert run.document("repeats") == {
        "rows_kept": len(run.rows),
        "rows_removed": n_input_rows - len(run.rows),
    }
