"""Check rankings, quantiles, correlations and column profiles against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from skyloom.errors import NotFittedError
from skyloom.operators import distributions, groups, profiles
from skyloom.operators.encoding import OneHotCategoryEncoder
from skyloom.operators.scaling import Scaler, ScalingSpec
from tests.brute_force import assert_close

MEASURES = ["value", "echo", "offset", "patchy", "tiny", "level", "empty"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Data with a skewed key and collinear, large-offset, sparse, near-constant, constant and all-null columns."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=900).round(1)
    columns = {
        "id": range(900),
        "key": rng.choice([1, 2, 3], 900, p=[0.9, 0.097, 0.003]),
        "value": values,
        "echo": 1 - 2 * values,
        "offset": 1e9 + rng.normal(size=900),
        "patchy": np.where(values == 0, rng.normal(size=900), np.nan),
        "tiny": rng.normal(scale=0.01, size=900),
        "level": 0.1,
        "empty": np.nan,
        "label": [f"station {i % 60}" for i in range(900)],
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def rows(frame, table) -> DataFrame:
    schema = f"id int, key int, {', '.join(f'{name} double' for name in MEASURES)}, label string"
    return frame(
        list(table.astype(object).where(table.notna(), None).itertuples(index=False)),
        schema,
    )


@pytest.fixture(scope="module")
def sliced_rows(spark, rows) -> DataFrame:
    """``rows`` in a session with AQE coalescing disabled, so the large group spans several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.createDataFrame(rows.toArrow())


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole table", "per key"])
def test_ranking_is_exact_across_partitions(sliced_rows, table, keys):
    ranked = (
        groups.with_row_number(sliced_rows, keys, ["value", "id"], size="size")
        .toPandas()
        .sort_values("id")
    )
    ordered = (
        table.assign(whole=0).sort_values(["value", "id"]).groupby(keys or "whole")
    )
    assert list(ranked.place) == list(ordered.cumcount().sort_index() + 1)
    assert list(ranked["size"]) == list(ordered.id.transform("size").sort_index())


@pytest.mark.parametrize("bounded", [True, False], ids=["window", "slices"])
def test_quantiles_are_exact(sliced_rows, table, bounded):
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    actual = (
        distributions.compute_quantiles(sliced_rows, ["key"], quantiles, bounded)
        .toPandas()
        .sort_values("key")
    )
    assert_close(
        actual[list(quantiles)],
        table.groupby("key").value.quantile(list(quantiles.values())).unstack(),
    )


def test_broadcast_hint_applies_only_to_small_fixed_width_tables(rows):
    numeric_df = rows.drop("label")
    assert groups.broadcast_if_small(numeric_df, 900) is not numeric_df
    assert groups.broadcast_if_small(numeric_df, 10**7) is numeric_df
    assert groups.broadcast_if_small(rows, 900) is rows


def test_count_missing_reports_every_column_of_empty_table(rows):
    profile = profiles.count_missing(rows.where("id < 0")).collect()
    assert sorted(row.column_name for row in profile) == sorted(rows.columns)
    assert {(row.n_rows, row.n_missing, row.pct_missing) for row in profile} == {
        (0, 0, None)
    }


def test_finds_duplicate_columns_beyond_first_bitmask_word(spark):
    columns = [f"double(id + {i}) as c{i}" for i in range(62)]
    wide_df = spark.range(3).selectExpr(
        *columns, "double(id + 61) as late", "if(id = 1, null, double(id)) as almost"
    )
    assert [
        tuple(row)
        for row in profiles.find_duplicate_columns(
            wide_df, [], wide_df.columns
        ).collect()
    ] == [("late", "c61", 3)]


def test_scaler_uses_training_statistics_and_unit_scale_for_constants(frame):
    schema = "key int, value double"
    scaler = Scaler(
        [
            ScalingSpec("z", "value", "standard"),
            ScalingSpec("unit", "value", "min_max"),
        ],
        ["key"],
    )
    scaler.fit(
        frame([(1, 0.0), (1, 4.0), (1, None), (2, 0.1), (2, 0.1), (2, 0.1)], schema)
    )
    scaled = (
        scaler.transform(frame([(1, 8.0), (2, 2.1), (3, 1.0)], schema))
        .toPandas()
        .sort_values("key")
    )
    assert_close(scaled[["z", "unit"]], [[3, 2], [2, 2], [np.nan, np.nan]])


def test_one_hot_encoder_resolves_name_collisions_and_ignores_unseen_categories(frame):
    labels = ["Rain", "a b", "a,b", "rain", None]
    encoder = OneHotCategoryEncoder("sky")
    with pytest.raises(NotFittedError):
        encoder.transform(frame([], "sky string"))
    encoder.fit(frame([(label,) for label in reversed(labels)], "sky string"))
    encoded = encoder.transform(
        frame(list(enumerate([*labels, "hail"])), "id int, sky string")
    ).orderBy("id")
    assert encoded.columns[2:] == [
        "sky_Rain",
        "sky_a_b",
        "sky_a_b_2",
        "sky_rain_2",
        "sky_nan",
    ]
    assert_close([row[2:] for row in encoded.collect()], np.eye(6, 5))
