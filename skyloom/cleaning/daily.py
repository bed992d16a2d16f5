"""End-to-end preprocessing of daily observations."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyloom.cleaning.weather import IMPUTED_MEASURES, WeatherImputer, fill_by_rule
from skyloom.concurrency import run_concurrently
from skyloom.functions.basics import column
from skyloom.operators.encoding import OneHotCategoryEncoder
from skyloom.operators.fitted import Step, learned
from skyloom.operators.selection import ColumnPruner
from skyloom.operators.timeline import Timeline
from skyloom.workspace import materialize


@dataclass
class DailyPreprocessor(Step):
    """Imputes precipitation, wind direction and radiation, drops constant columns and one-hot encodes the label."""

    label: str = "conditions"
    target: str = "temp"
    pruner: ColumnPruner = learned()
    imputer: WeatherImputer = learned()
    encoder: OneHotCategoryEncoder = learned()

    def fit(self, train_df: DataFrame, timeline: Timeline) -> Self:
        """Fit on a DataFrame with one row per series and day."""
        self.fit_impute(train_df, timeline)
        return self

    def fit_impute(self, train_df: DataFrame, timeline: Timeline) -> DataFrame:
        """Fit all steps and return the imputed training data."""
        # Pruning uses the raw values. Keeping copies of them lets all steps share one materialized table.
        backup_names = {name: f"_observed_{name}" for name in IMPUTED_MEASURES}
        with_backups_df = train_df.withColumns(
            {backup: col(name) for name, backup in backup_names.items()}
        )
        rule_filled_df = materialize(fill_by_rule(with_backups_df, timeline))
        imputer = WeatherImputer()
        raw_df = rule_filled_df.select(
            *[
                column(backup_names.get(name, name)).alias(name)
                for name in train_df.columns
            ]
        )
        imputed_df, self.pruner, self.encoder = run_concurrently(
            train_df.sparkSession,
            lambda: imputer.fit_complete(
                rule_filled_df.drop(*backup_names.values()), lit(True)
            ),
            lambda: ColumnPruner(keep=[*timeline.row_key, self.target, self.label]).fit(
                raw_df
            ),
            lambda: OneHotCategoryEncoder(self.label, drop_first=True).fit(raw_df),
        )
        self.imputer = imputer
        return imputed_df

    def encode(self, imputed_df: DataFrame) -> DataFrame:
        """Prune columns and one-hot encode the label of an already imputed DataFrame."""
        self.require_fitted()
        return self.encoder.transform(self.pruner.transform(imputed_df)).drop(
            self.label
        )

    def transform(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Apply the fitted preprocessing steps to ``df``."""
        self.require_fitted()
        return self.encode(self.imputer.transform(df, timeline))
