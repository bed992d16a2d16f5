"""Imputation by chained regressions: each column is iteratively predicted from the others."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, get, isnull, lit, when

from skyloom.cleaning import binned_sweeps
from skyloom.concurrency import parallel_map
from skyloom.errors import require
from skyloom.functions.basics import clamp, column, double_array, quoted
from skyloom.models.boosting import BinnedDataset
from skyloom.models.forests import Forest, should_use_binned_training, train_forests
from skyloom.models.learners import TreeSettings, repartition_for_training
from skyloom.operators.fitted import Step, learned
from skyloom.operators.profiles import ColumnStats, describe_columns
from skyloom.operators.reshape import get_existing_columns
from skyloom.workspace import materialize

# More trees do not improve accuracy on held-out values. The minimum leaf size avoids imputing a faulty reading.
DEFAULT_FOREST_SETTINGS = TreeSettings(max_trees=25, max_depth=5, min_leaf_rows=20)
MAX_ITERATIONS = 5


def _guess(name: str) -> str:
    return f"_guess_{name}"


def _previous_column_name(name: str) -> str:
    return f"_previous_{name}"


@dataclass
class ChainedImputer(Step):
    """Imputes nulls in ``targets`` with random forests trained on the other targets and the ``inputs``.

    Nulls are initialized to the column mean. Each iteration (sweep) re-imputes the inputs in parallel and then the
    targets sequentially, fewest nulls first. A column's forest is fitted on all rows where it was observed.
    Iteration stops when no target's estimates change by more than ``tolerance`` standard deviations. Only the
    targets are modified in the output; an all-null target is filled with 0. The ``row_key`` columns, if present,
    help distribute rows with identical measures across partitions.

    A large table is binned once for all forests; only the bins of missing values are updated between fits.
    """

    targets: Sequence[str]
    inputs: Sequence[str] = ()
    forest: TreeSettings = DEFAULT_FOREST_SETTINGS
    max_sweeps: int = MAX_ITERATIONS
    tolerance: float = 0.1
    row_key: Sequence[str] = ("location_id", "datetime")
    described: dict[str, ColumnStats] = learned()
    sweeps: list[dict[str, RandomForestRegressionModel | Forest]] = learned()

    def fit(self, train_df: DataFrame) -> Self:
        """Fit the forests on a materialized DataFrame."""
        self._fit_sweeps(
            train_df.select(
                *map(
                    column,
                    [
                        *get_existing_columns(train_df, self.row_key),
                        *self.inputs,
                        *self.targets,
                    ],
                )
            )
        )
        return self

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit and transform ``df``, reusing the imputed values produced by fitting."""
        return self._filled(self._fit_sweeps(df), df.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the targets by applying the fitted forests in training order. Requires no shuffle."""
        self.require_fitted()
        return self._filled(self._replayed(df), df.columns)

    def _replayed(self, df: DataFrame) -> DataFrame:
        names = list(self.described)
        means = [stats.mean for stats in self.described.values()]
        ordered_forests = [
            (names.index(name), forest)
            for forests in self.sweeps
            for name, forest in forests.items()
        ]
        if ordered_forests and isinstance(ordered_forests[0][1], Forest):
            imputed_array = binned_sweeps.apply_imputation_forests(
                double_array(names),
                ordered_forests,
                means,
                list(map(names.index, self.targets)),
            )
            imputed_columns = {
                _guess(name): get("_replayed", i) for i, name in enumerate(self.targets)
            }
            return df.withColumn("_replayed", imputed_array).withColumns(
                imputed_columns
            )
        imputed_df = self._with_means(df)
        for forests in self.sweeps:
            imputed_df = self._reestimated(imputed_df, forests)
        return imputed_df

    def _fit_sweeps(self, train_df: DataFrame) -> DataFrame:
        require(self.max_sweeps >= 1, "at least one sweep is needed")
        self.described, self.sweeps = (
            describe_columns(train_df, [*self.inputs, *self.targets]),
            [],
        )
        imputed_df = self._with_means(train_df)
        if any(
            should_use_binned_training(stats.n_rows)
            for stats in self.described.values()
        ):
            self._fit_binned(imputed_df)
            return self._replayed(train_df)
        while True:
            imputed_df = self._sweep(imputed_df)
            if len(self.sweeps) == self.max_sweeps:
                return imputed_df
            imputed_df = materialize(imputed_df)
            if self._has_settled(imputed_df):
                return imputed_df

    def _fit_binned(self, df: DataFrame) -> None:
        names = list(self.described)
        means = [stats.mean for stats in self.described.values()]
        predictor_indices = {
            name: [i for i, other in enumerate(names) if other != name]
            for name in names
        }
        key_columns = [
            quoted(name) for name in get_existing_columns(df, [*self.row_key, *names])
        ]
        features_df = df.withColumn("features", double_array(map(_guess, names)))
        dataset = BinnedDataset(
            features_df, key_columns, names, n_train=self.described[names[0]].n_rows
        )
        with dataset.cached() as blocks:
            while len(self.sweeps) < self.max_sweeps:
                self.sweeps.append({})
                for stage in filter(None, self._stages()):
                    features = {
                        names.index(name): predictor_indices[name] for name in stage
                    }
                    forests = train_forests(
                        blocks, dataset.edges, self.forest, features
                    )
                    self.sweeps[-1] |= {
                        names[index]: forest for index, forest in forests.items()
                    }
                    blocks.update(
                        functools.partial(
                            binned_sweeps.reestimated, list(forests.items()), means
                        )
                    )
                change_totals = blocks.total(
                    functools.partial(
                        binned_sweeps.moves, list(map(names.index, self.targets))
                    )
                )
                if self._are_small(
                    [
                        sum_squares / max(count, 1)
                        for sum_squares, count in change_totals
                    ]
                ):
                    return

    def _sweep(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {_previous_column_name(name): column(_guess(name)) for name in self.targets}
        )
        self.sweeps.append({})
        for stage in self._stages():
            models = parallel_map(
                df.sparkSession, functools.partial(self._fit_forest, df), stage
            )
            forests = dict(zip(stage, models))
            self.sweeps[-1] |= forests
            df = self._reestimated(df, forests)
        return df

    def _stages(self) -> list[list[str]]:
        """Group the columns of one iteration into stages; forests within a stage are fitted in parallel."""
        null_counts = {
            name: stats.n_rows - stats.n_values
            for name, stats in self.described.items()
            if stats.n_values
        }
        inputs = [name for name in self.inputs if null_counts.get(name)]
        targets = sorted(
            (name for name in self.targets if name in null_counts), key=null_counts.get
        )
        return (
            [inputs, *([name] for name in targets)] if len(self.described) > 1 else []
        )

    def _fit_forest(self, df: DataFrame, name: str) -> RandomForestRegressionModel:
        sort_columns = [
            *get_existing_columns(df, self.row_key),
            *self._predictors(name),
            "label",
        ]
        observed_df = (
            df.withColumn("label", column(name))
            .filter("label is not null")
            .select(*sort_columns)
        )
        n_values = self.described[name].n_values * self.forest.max_trees
        return self.forest.forest().fit(
            self._with_features(
                repartition_for_training(observed_df, sort_columns, n_values), name
            )
        )

    def _predictors(self, name: str) -> list[str]:
        return [_guess(other) for other in self.described if other != name]

    def _with_means(self, df: DataFrame) -> DataFrame:
        initial_values = {
            _guess(name): coalesce(column(name), lit(stats.mean))
            for name, stats in self.described.items()
        }
        return df.withColumns(initial_values)

    def _with_features(self, df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(
            "features", array_to_vector(double_array(self._predictors(name)))
        )

    def _reestimated(
        self, df: DataFrame, forests: Mapping[str, RandomForestRegressionModel]
    ) -> DataFrame:
        for name, forest in forests.items():
            predictions_df = forest.transform(self._with_features(df, name))
            imputed_value = coalesce(column(name), "prediction")
            df = predictions_df.withColumn(_guess(name), imputed_value).drop(
                "features", "prediction"
            )
        return df

    def _filled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        imputed_columns = {}
        for name in self.targets:
            estimate = clamp(
                _guess(name), self.described[name].low, self.described[name].high
            )
            imputed_columns[name] = coalesce(column(name), estimate)
        return df.withColumns(imputed_columns).selectExpr(*map(quoted, columns))

    def _has_settled(self, df: DataFrame) -> bool:
        def mean_squared_change(name: str) -> Column:
            return avg(
                when(
                    isnull(column(name)),
                    (column(_guess(name)) - column(_previous_column_name(name))) ** 2,
                )
            )

        return self._are_small(df.agg(*map(mean_squared_change, self.targets)).first())

    def _are_small(self, mean_squared_changes: Sequence[float | None]) -> bool:
        thresholds = [
            (self.tolerance * self.described[name].deviation) ** 2
            for name in self.targets
        ]
        return all(
            (change or 0.0) <= threshold
            for change, threshold in zip(mean_squared_changes, thresholds)
        )
