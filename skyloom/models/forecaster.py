"""One boosted-tree model per forecast horizon."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from skyloom.cleaning.weather import WeatherImputer
from skyloom.errors import require
from skyloom.functions.wind import CALM_SPEED
from skyloom.models.boosting import Booster, BinnedDataset, FitSpec, predict_ensembles
from skyloom.models.learners import FeatureVectorizer, TreeSettings
from skyloom.operators.encoding import OneHotCategoryEncoder
from skyloom.operators.fitted import Step, learned
from skyloom.operators.splits import HORIZONS, horizon_column_name

log = logging.getLogger(__name__)

BASELINE_COLUMN = "first_guess"
FORECAST_COLUMN = "forecast"

# Used when a forecaster is fitted without a hyperparameter search.
DEFAULT_TREE_SETTINGS = TreeSettings(
    max_trees=150, learning_rate=0.1, max_depth=4, min_leaf_rows=10, feature_share=0.5
)


@dataclass
class Forecaster(Step):
    """Predicts ``{target}_h{h}`` for every horizon h from the same features, with shared hyperparameters.

    Boosting starts from the baseline prediction in the ``first_guess`` column. The trees learn only the residual, so
    one model suits both cold and warm locations. The preprocessing state is stored with the models so that serving
    matches training: the category ``encoder``, the measurement ``imputer``, and the ``calm_speed`` threshold up to
    which wind counts as calm.

    Fitting is split into three calls so that a search can reuse the dataset: ``fit_inputs``, ``examples``, ``fit``.
    """

    features: Sequence[str]
    horizons: Sequence[int] = HORIZONS
    target: str = "temp"
    encoder: OneHotCategoryEncoder | None = None
    imputer: WeatherImputer | None = None
    calm_speed: float = CALM_SPEED
    vector: FeatureVectorizer = learned()
    models: dict[str, Booster] = learned()

    @property
    def labels(self) -> dict[int, str]:
        """The label column in ``examples`` for each horizon."""
        return {h: horizon_column_name("correction", h) for h in self.horizons}

    def fit_inputs(self, train_df: DataFrame) -> Self:
        """Select the non-constant features and learn the fill values for missing features and baselines."""
        self.vector = FeatureVectorizer(
            self.features, horizon_column_name(self.target, self.horizons[0])
        ).fit(train_df)
        return self

    def examples(
        self, df: DataFrame, row_key: Sequence[str], roles: str | None = None
    ) -> BinnedDataset:
        """Build the binned dataset used by hyperparameter searches and ``fit``."""
        labels = [
            (col(horizon_column_name(self.target, h)) - self._guess()).alias(name)
            for h, name in self.labels.items()
        ]
        features_df = self.vector.transform(
            df, *row_key, *([roles] if roles else []), *labels, as_array=True
        )
        return BinnedDataset(
            features_df,
            row_key,
            list(self.labels.values()),
            roles,
            self.vector.train_rows,
        )

    def fit(self, dataset: BinnedDataset, settings: TreeSettings) -> Self:
        """Fit all horizons in parallel, each on the rows of fold 0 where its target is present."""
        results = dataset.fit(
            [FitSpec(settings, label) for label in self.labels.values()]
        )
        self.models = {
            f"h{h}": result.model for h, result in zip(self.horizons, results)
        }
        for name, model in self.models.items():
            if not model.n_trees:
                log.warning(
                    "no train row has a target for %s; its forecast is the first guess",
                    name,
                )
        return self

    def fit_rows(
        self, train_df: DataFrame, row_key: Sequence[str], settings: TreeSettings
    ) -> Self:
        """Run ``fit_inputs``, ``examples`` and ``fit`` on a materialized DataFrame."""
        return self.fit_inputs(train_df).fit(self.examples(train_df, row_key), settings)

    def predict(
        self, df: DataFrame, *keep_cols: str, horizons: Sequence[int] | None = None
    ) -> DataFrame:
        """Return ``keep_cols`` and a ``forecast_h{h}`` column for each of ``horizons`` (default: all)."""
        self.require_fitted()
        horizons = horizons or self.horizons
        for h in horizons:
            require(
                f"h{h}" in self.models,
                f"there is no model for horizon {h}, only for {list(self.horizons)}",
            )
        corrections = predict_ensembles(
            [self.models[f"h{h}"] for h in horizons], col("features")
        )
        forecasts = [
            expr(
                f"_guess + _corrections[{i}] as {horizon_column_name(FORECAST_COLUMN, h)}"
            )
            for i, h in enumerate(horizons)
        ]
        features_df = self.vector.transform(
            self.encoded(df), *keep_cols, self._guess().alias("_guess"), as_array=True
        )
        return features_df.withColumn("_corrections", corrections).select(
            *keep_cols, *forecasts
        )

    def encoded(self, df: DataFrame) -> DataFrame:
        """Add the one-hot columns used in training, if needed."""
        if (
            self.encoder is None
            or self.encoder.label not in df.columns
            or {*self.features} <= {*df.columns}
        ):
            return df
        return self.encoder.transform(df)

    def alignment(self, available_features: Sequence[str]) -> dict[str, list[str]]:
        """Compare ``available_features`` with the model's features and return the ``missing`` and ``extra`` ones."""
        expected = set(self.vector.columns)
        actual = set(available_features)
        return {
            "missing": sorted(expected - actual),
            "extra": sorted(actual - expected),
        }

    def model_paths(self, folder: str) -> dict[str, str]:
        """Return the path where ``save`` writes each horizon's model."""
        return {name: f"{folder}/models/{name}" for name in self.models}

    def _guess(self) -> Column:
        return coalesce(BASELINE_COLUMN, lit(self.vector.target_mean))
