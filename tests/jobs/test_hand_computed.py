"""Small edge cases for each definition, with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

from pytest import approx

from skyloom.plans import evaluation, monitoring, preparation, profiling

MONDAY = datetime(2024, 1, 1)
PULL_METADATA = {"location_id": 1, "fetched_at": datetime(2025, 1, 1)}


def days(start=MONDAY.date(), **columns):
    rows = enumerate(zip(*columns.values()))
    return [
        {
            **PULL_METADATA,
            "datetime": start + timedelta(n),
            **dict(zip(columns, values)),
        }
        for n, values in rows
    ]


def hours(temps, after_days=0):
    return [
        {
            **PULL_METADATA,
            "datetime": MONDAY + timedelta(after_days, hours=n),
            "temp": temp,
        }
        for n, temp in enumerate(temps)
    ]


def backtests(pairs, dataset="test"):
    run_metadata = {
        "run_id": 1,
        "location_id": 1,
        "model": "ridge",
        "horizon": 1,
        "feature_time": MONDAY.date(),
    }
    return [
        {**run_metadata, "dataset": dataset, "y_true": y_true, "y_pred": y_pred}
        for y_true, y_pred in pairs
    ]


def test_cramers_v_applies_yates_correction_only_to_2x2_tables(spark, land):
    input_dir = land(
        "daily_obs",
        days(
            conditions="aaaabbbb",
            description="xxxyxyyy",
            icon="ppqqrrrr",
            stations="s" * 8,
        ),
    )
    pairs = profiling.cramers_v_matrix(spark, input_dir).filter(
        "column_a = 'conditions'"
    )
    actual = {row.column_b: (row.chi2, row.cramers_v) for row in pairs.collect()}
    assert actual == {
        "description": approx((0.5, 0.25)),
        "icon": approx((8, 1)),
        "stations": (0, 0),
    }


def test_correlation_ratio_is_between_group_share_of_variance(spark, land):
    input_dir = land("daily_obs", days(icon="aabb", temp=[1, 3, 5, 7], dew=[2] * 4))
    ratios = profiling.correlation_ratio_matrix(spark, input_dir).filter(
        "category_column = 'icon'"
    )
    actual = dict(ratios.select("numeric_column", "eta_squared").collect())
    assert (actual["temp"], actual["dew"], actual["snow"]) == (approx(16 / 20), 0, None)


def test_contingency_table_includes_empty_cells_and_handles_high_cardinality(
    spark, land
):
    labelled_rows = [
        dict(row, conditions="wet" if n else "dry", icon=str(n))
        for n, row in enumerate(hours([0] * 10_001))
    ]
    table = profiling.contingency_table(
        spark, land("hourly_obs", labelled_rows)
    ).collect()
    actual = {row.conditions: row[2:] for row in table if row.icon == "0"}
    assert len(table) == 20_002
    assert actual == {
        "dry": approx((1, 1, 1, 1 / 10_001)),
        "wet": approx((0, 10_000, 1, 10_000 / 10_001)),
    }


def test_label_encoding_handles_high_cardinality(spark, land):
    input_dir = land("daily_obs", days(conditions=[f"{n:04}" for n in range(7000)]))
    encoded = (
        preparation.encode_conditions(spark, input_dir, one_hot=False)
        .orderBy("datetime")
        .collect()
    )
    assert [row.label_code for row in encoded] == [*range(5600), *[-1] * 1400]


def test_box_plot_value_on_tukey_fence_is_not_an_outlier(spark, land):
    (box,) = profiling.box_plot_table(
        spark, land("daily_obs", days(temp=[-2, 2, 3, 4, 7]))
    ).collect()
    assert box[2:] == (5, 2, 3, 4, 2, 7, 1, 0)


def test_value_histogram_last_bin_includes_upper_edge(spark, land):
    bins = profiling.value_histograms(
        spark, land("hourly_obs", hours([0, 1.9, 2, 100]))
    ).collect()
    assert len(bins) == 50 and {
        row.bin: row.density for row in bins if row.n_values
    } == {0: 0.25, 1: 0.125, 49: 0.125}


def test_z_score_flags_single_outlier_among_eleven_readings(spark, land):
    (outlier,) = profiling.outlier_flags(
        spark, land("hourly_obs", hours([0] * 10 + [11]))
    ).collect()
    assert outlier[3:] == (11, approx(10 / math.sqrt(11)), True, True)


def test_seasonal_decomposition_separates_linear_trend_from_yearly_spike(spark, land):
    temps = [n / 100 + 365 * (n % 365 == 200) for n in range(730)]
    input_dir = land("daily_obs", days(date(2021, 1, 1), temp=temps))
    rows = sorted(profiling.seasonal_decomposition(spark, input_dir).collect())
    assert rows[200][3:] == approx((3, 364, 0), abs=1e-9) and rows[182][3:] == approx(
        (2.82, -1, 0), abs=1e-9
    )
    assert rows[181].trend is None and rows[548].trend is None


def test_hours_with_null_visibility_or_snow_are_incomplete(spark, land):
    (row,) = profiling.incomplete_hours(
        spark, land("hourly_obs", hours([20]))
    ).collect()
    assert {"visibility", "snow", "snowdepth"} < set(row.missing_columns)
    assert not {"temp", "severerisk"} & set(row.missing_columns)


def test_residual_normality_matches_published_cholesterol_example(spark, land):
    # Worked example from D'Agostino, Belanger and D'Agostino (1990).
    values = """167 184 192 198 200 202 210 211 212 215 216 217 218 220 225 225 226 230 230 230 230 231 232 232 232 234
        234 236 236 238 240 243 246 247 248 254 254 254 256 256 258 263 264 267 267 267 268 270 270 272 278 278 283
        285 300 300 308 327 334 336 353 393""".split()
    (row,) = evaluation.residual_normality(
        spark, land("backtests", backtests((int(n), 0) for n in values))
    ).collect()
    assert (
        row[2:6] == approx((62, 1.02, 4.58, 14.75), abs=0.006) and not row.looks_normal
    )


def test_maximum_is_included_in_residual_histogram_but_excluded_from_error_ranges(
    spark, land
):
    input_dir = land("backtests", backtests([(0, 25), (10, -15)]))
    bins = sorted(evaluation.residual_histogram(spark, input_dir).collect())
    assert [row.n_samples for row in bins] == [1, *[0] * 48, 1]
    assert bins[25].normal_density == approx(
        math.exp(-(0.02**2) / 2) / 25 / math.sqrt(2 * math.pi)
    )
    ranges = sorted(evaluation.error_by_temperature_range(spark, input_dir).collect())
    assert [(row.n_samples, row.mae) for row in ranges] == [(1, 25), *[(0, 0)] * 9]


def test_drift_metrics_handle_duplicate_bin_edges_and_ties(spark, land):
    input_dir = land("hourly_obs", hours([1] * 10) + hours([1, 1, 0, 2], after_days=20))
    (psi_row,) = monitoring.psi_drift(spark, input_dir).collect()
    assert psi_row.psi == approx(-0.25 * math.log(0.75) + 0.2499 * math.log(2500))
    assert monitoring.ks_drift(spark, input_dir).filter(
        "feature_name = 'temp'"
    ).first()[1:] == (10, 4, approx(0.25))


def test_tying_a_record_temperature_does_not_trigger_an_alert(spark, land):
    alerts = monitoring.record_temperature_alerts(
        spark, land("hourly_obs", hours([5, 5, None, 8, 8, 4, 6]))
    )
    assert [row[2:] for row in sorted(alerts.collect())] == [
        (8, "high", 5, 5, 2, 3),
        (4, "low", 5, 8, 4, 1),
    ]


def test_missing_day_ends_event_and_heat_and_cold_events_can_overlap(spark, land):
    rows = days(
        tempmax=[40, 42, 42, 41, 41, *[20] * 6],
        tempmin=[9, 9, 9, 9, 5.4, None, *[9] * 5],
    )
    events = sorted(
        monitoring.extreme_weather_events(
            spark, land("daily_obs", rows[:3] + rows[4:])
        ).collect()
    )
    actual = [
        (e.kind, e.start_date.day, e.n_days, e.peak_value, e.peak_date.day, e.is_alert)
        for e in events
    ]
    assert actual == [
        ("cold", 5, 1, 5.4, 5, True),
        ("heat", 1, 3, 42, 2, False),
        ("heat", 5, 1, 41, 5, True),
    ]
