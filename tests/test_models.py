from dataclasses import replace

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql.functions import expr

from skyloom.cleaning.chained import DEFAULT_FOREST_SETTINGS, ChainedImputer
from skyloom.errors import InputError
from skyloom.models.boosting import BinnedDataset, FitSpec
from skyloom.models.forecaster import Forecaster
from skyloom.models.learners import FeatureVectorizer, TreeSettings, require_finite
from skyloom.operators import groups
from tests.comparison import assert_same_rows


def test_vectorizer_drops_constants_fills_nulls_and_selects_columns_by_name(frame):
    train = frame(
        [(1.0, 5.0, -2, 0.0), (3.0, 5.0, -4, 0.0)],
        "a double, level double, b int, label double",
    )
    vectorizer = FeatureVectorizer(["a", "level", "b"], "label").fit(train)
    examples = vectorizer.transform(
        frame([(0, None, float("nan"))], "b int, a double, label double"), "label"
    )
    assert list(examples.first().features) == [0.0, 3.0]
    with pytest.raises(InputError, match="missing or infinite"):
        require_finite(examples)
    with pytest.raises(InputError, match=r"\['b'\] are missing"):
        vectorizer.transform(train.drop("b"))


def test_forecaster_corrects_baseline_only_for_horizons_with_targets(spark):
    df = spark.range(60).selectExpr(
        "id",
        "id % 2 as odd",
        "double(id) as first_guess",
        "id + 10d * odd as temp_h1",
        "double(null) as temp_h2",
    )
    train = df.where("id < 40")
    holdout = df.where("id >= 40")
    forecaster = Forecaster(["odd"], horizons=(1, 2)).fit_inputs(train)
    forecaster.fit(
        forecaster.examples(train, ["id"]),
        TreeSettings(max_trees=1, learning_rate=1.0, l2=0.0),
    )
    for row in forecaster.predict(holdout, "first_guess", "temp_h1").collect():
        assert (row.forecast_h1, row.forecast_h2) == (row.temp_h1, row.first_guess)
    assert forecaster.alignment(["even"]) == {"missing": ["odd"], "extra": ["even"]}
    with pytest.raises(InputError, match="no model for horizon 3"):
        forecaster.predict(holdout, horizons=[3])


def test_chained_imputer_recovers_masked_values_across_partitionings(spark):
    ground_truth = spark.range(2000).selectExpr(
        "id", "double(id * 37 % 1000) as hidden"
    )
    df = ground_truth.selectExpr(
        "id",
        "if(id % 7 = 0, null, hidden) as sun",
        "if(id % 45 = 1, null, hidden / 9) as heat",
        "double(null) as snow",
    )
    first, second = (
        ChainedImputer(["sun", "heat", "snow"]).fit_transform(df.repartition(n))
        for n in (1, 5)
    )
    assert_same_rows(first, second)
    (mae,) = (
        first.join(ground_truth, "id")
        .where("id % 7 = 0")
        .agg(expr("avg(abs(sun - hidden))"))
        .first()
    )
    assert mae < 50
    assert first.where("heat is null or not snow <=> 0").isEmpty()


def test_chained_imputer_mae_is_comparable_to_spark_ml_forest(spark):
    ground_truth = spark.range(4000).selectExpr(
        "id", "exp(id * 37 % 1000 / 200d) as heat", "9 * sqrt(heat) as label"
    )
    df = ground_truth.withColumn("sun", expr("if(id % 7 = 0, null, label)"))
    examples = FeatureVectorizer(["heat"], "label").fit(df).transform(df, "id", "label")
    baseline = (
        DEFAULT_FOREST_SETTINGS.forest()
        .fit(examples.where("id % 7 > 0"))
        .transform(examples)
        .withColumnRenamed("prediction", "sun")
    )
    chained = ChainedImputer(["sun"], ["heat"]).fit_transform(df)
    errors = [
        result.where("id % 7 = 0").agg(expr("avg(abs(sun - label))")).first()[0]
        for result in (chained, baseline)
    ]
    assert errors[0] < 1.1 * errors[1]


@pytest.fixture(scope="module")
def noisy(frame):
    """Dataset with a noisy sine-plus-step label; fold 0 holds out every fourth row for validation."""
    rng = np.random.default_rng(0)
    a = rng.integers(0, 12, 1200)
    b = rng.integers(0, 5, 1200)
    noise = rng.normal(size=(2, 1200))
    columns = [range(1200), a, b, noise[0], np.sin(a) + 2 * (b > 2) + noise[1] / 2]
    df = frame(
        list(zip(*columns)), "id long, a long, b long, c double, label double"
    ).repartition(3)
    roles = expr("array(if(id % 4 = 0, 'val', 'train'), 'train') as roles")
    features_df = (
        FeatureVectorizer(["a", "b", "c"], "label")
        .fit(df)
        .transform(df, "id", "b", "label", roles)
    )
    return BinnedDataset(features_df, ["id"], ["label"], "roles")


def test_single_stump_predicts_leaf_means_of_best_split(noisy):
    ((model, _),) = noisy.fit(
        [
            FitSpec(
                TreeSettings(1, learning_rate=1.0, max_depth=1, l2=0.0), "label", fold=1
            )
        ]
    )
    pdf = model.transform(noisy.rows).drop("features").toPandas()
    assert list(pdf.prediction) == pytest.approx(
        list(pdf.label.groupby(pdf.b > 2).transform("mean")), abs=1e-4
    )
    assert model.importances == [0, 1, 0]


def test_early_stopping_tolerates_plateau_and_keeps_best_iteration(noisy):
    ((model, errors),) = noisy.fit(
        [FitSpec(TreeSettings(500, max_depth=3, feature_share=0.34), "label")],
        patience=25,
    )
    assert model.n_trees == np.argmin(errors) + 1 == len(errors) - 25
    assert (np.diff(errors[: model.n_trees]) > 0).any()
    sse_df = (
        model.transform(noisy.rows)
        .where("id % 4 = 0")
        .agg(expr("sum(pow(label - prediction, 2))"))
    )
    assert (
        sse_df.first()[0] == pytest.approx(min(errors), rel=1e-4)
        and min(errors) / 300 < 0.33
    )


def test_broadcast_and_distributed_training_match_and_respect_tree_count(
    noisy, monkeypatch
):
    specs = [
        FitSpec(
            TreeSettings(size, max_depth=3, subsample=0.7, l1=1.0), "label", size % 2
        )
        for size in (2, 5)
    ]
    expected = noisy.fit(specs)
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    assert noisy.fit(specs) == expected and [
        model.n_trees for model, _ in expected
    ] == [2, 5]
