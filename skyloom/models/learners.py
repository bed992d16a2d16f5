"""Tree ensemble hyperparameters, Spark ML random forests and ridge regression, and feature vector assembly."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, stddev_pop

from skyloom.errors import require
from skyloom.functions.basics import ColumnOrName, is_finite, quoted
from skyloom.operators.fitted import Step, learned
from skyloom.operators.profiles import describe_columns
from skyloom.operators.reshape import create_small_dataframe
from skyloom.workspace import materialize

IMPORTANCE_SCHEMA = "feature_name string, importance double, place int"

# Each task gets enough values to amortize its startup cost. Once there are _SMALL_FIT_TASKS tasks, they grow up to a
# size that is still cheap to cache.
_MIN_VALUES_PER_TASK = 500_000
_MAX_VALUES_PER_TASK = 16_000_000
_SMALL_FIT_TASKS = 8


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a tree ensemble.

    ``subsample`` is the fraction of rows sampled per tree. ``feature_share`` applies per tree in boosting and per node
    in a forest. The ``l1`` and ``l2`` penalties on leaf values apply to boosting only.
    """

    max_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 4
    min_leaf_rows: int = 3
    subsample: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        require(
            min(self.max_trees, self.max_depth, self.min_leaf_rows) >= 1,
            f"tree sizes must be positive: {self}",
        )
        require(
            min(self.min_gain, self.l1, self.l2, self.seed) >= 0,
            f"no penalty or seed may be negative: {self}",
        )
        fractions = (self.learning_rate, self.subsample, self.feature_share)
        require(
            all(0 < fraction <= 1 for fraction in fractions),
            f"rate and shares must lie in (0, 1]: {self}",
        )

    def forest(self) -> RandomForestRegressor:
        """Build a random forest estimator for the ``features`` and ``label`` columns."""
        return RandomForestRegressor(
            numTrees=self.max_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            seed=self.seed,
        )


@dataclass
class FeatureVectorizer(Step):
    """Assembles the ``candidates`` that are not constant in the training data into a ``features`` vector.

    Features are centred on their training means, so filling nulls with 0 is equivalent to mean imputation.
    """

    candidates: Sequence[str]
    target: str
    means: dict[str, float] = learned()
    target_mean: float = learned()
    train_rows: int = learned()

    @property
    def columns(self) -> list[str]:
        """The feature names, in vector order."""
        self.require_fitted()
        return list(self.means)

    @property
    def train_values(self) -> int:
        """The number of values in the training matrix."""
        return self.train_rows * len(self.columns)

    def fit(self, train_df: DataFrame) -> Self:
        """Compute the feature and target means in one pass."""
        stats = describe_columns(train_df, [*self.candidates, self.target])
        non_constant_cols = [name for name in self.candidates if stats[name].deviation]
        self.means = {name: stats[name].mean for name in non_constant_cols}
        self.target_mean, self.train_rows = (
            stats[self.target].mean,
            stats[self.target].n_rows,
        )
        return self

    def transform(
        self, df: DataFrame, *keep_cols: ColumnOrName, as_array: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and ``features``, assembled by column name. Raise if a feature column is missing.

        Only Spark ML needs a vector. Other models use ``as_array``, which avoids two conversions.
        """
        missing = sorted(set(self.columns) - set(df.columns))
        require(not missing, f"the model's features {missing} are missing")
        exprs = [
            f"coalesce({quoted(name)} - ({mean!r}d), 0d)"
            for name, mean in self.means.items()
        ] or ["0d"]
        # Store the vector size in the metadata so Spark ML does not run a job to infer it.
        metadata = {"ml_attr": {"num_attrs": len(exprs)}}
        array = expr(f"array({', '.join(exprs)})")
        return df.select(
            *keep_cols,
            (array if as_array else array_to_vector(array)).alias(
                "features", metadata=metadata
            ),
        )


def require_finite(df: DataFrame) -> None:
    """Raise if any ``label`` or element of ``features`` is not a finite number."""
    features = vector_to_array(col("features"))
    # NaN sorts above all numbers, so checking the min and max catches every non-finite value.
    is_valid = (
        is_finite("label")
        & is_finite(array_min(features))
        & is_finite(array_max(features))
    )
    require(
        df.filter(~is_valid).isEmpty(),
        "the model inputs hold missing or infinite values",
    )


def repartition_for_training(
    df: DataFrame, row_key: Sequence[str], n_values: int
) -> DataFrame:
    """Materialize ``df`` in balanced partitions, sized for a fit that processes ``n_values`` values per pass.

    Spark ML samples per partition. The partition count depends only on the data, and a row's partition and position
    only on its key, so a given seed produces the same samples on any cluster.
    """
    n_partitions = max(
        1,
        min(_SMALL_FIT_TASKS, n_values // _MIN_VALUES_PER_TASK),
        math.ceil(n_values / _MAX_VALUES_PER_TASK),
    )
    return materialize(
        df.repartition(n_partitions, *row_key).sortWithinPartitions(*row_key)
    )


def fit_ridge(train_df: DataFrame, alpha: float = 1.0) -> LinearRegressionModel:
    """Fit an exact ridge regression: minimize the sum of squared errors plus ``alpha`` times the squared L2 norm."""
    count, label_stddev = train_df.agg(F.count("label"), stddev_pop("label")).first()
    require(count > 0, "there are no rows to fit a ridge regression on")
    # Spark averages the errors and divides the penalty by the label's standard deviation.
    reg_param = alpha * label_stddev / count
    return LinearRegression(
        solver="normal", standardization=False, regParam=reg_param
    ).fit(train_df)


def rank_feature_importances(
    importances: Sequence[float], vectorizer: FeatureVectorizer
) -> list[dict]:
    """Return each candidate feature's fraction of a tree ensemble's error reduction, and its rank as ``place``."""
    scores = dict.fromkeys(vectorizer.candidates, 0.0) | dict(
        zip(vectorizer.columns, map(float, importances))
    )
    return [
        {"feature_name": name, "importance": scores[name], "place": rank}
        for rank, name in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name)), start=1
        )
    ]


def build_importance_table(
    spark: SparkSession, importances: Sequence[float], vectorizer: FeatureVectorizer
) -> DataFrame:
    """Return the result of ``rank_feature_importances`` as a DataFrame."""
    return create_small_dataframe(
        spark, rank_feature_importances(importances, vectorizer), IMPORTANCE_SCHEMA
    )
