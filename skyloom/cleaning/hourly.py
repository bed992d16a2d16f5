"""End-to-end preprocessing of hourly observations."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyloom.cleaning.donors import NearestNeighborImputer
from skyloom.cleaning.weather import (
    fill_zero_probability_precip,
    fill_solar_measures,
    build_gust_imputer,
)
from skyloom.concurrency import run_concurrently
from skyloom.functions.basics import clamp
from skyloom.operators.distributions import compute_quantiles
from skyloom.operators.fitted import Step, learned
from skyloom.operators.gaps import forward_backward_fill
from skyloom.operators.groups import with_group_statistics
from skyloom.operators.outliers import OutlierClipper
from skyloom.operators.reshape import get_measure_columns, get_existing_columns
from skyloom.operators.selection import MAX_CORRELATION, MAX_LABELS, ColumnPruner
from skyloom.operators.timeline import Timeline
from skyloom.workspace import materialize, materialize_as_parquet

# Fixed bounds that apply to every location.
CLIP_RANGES = {
    "solarradiation": (0, 1400),
    "precip": (0, 50),
    "winddir": (0, 360),
    "sealevelpressure": (950, 1050),
    "humidity": (0, 100),
}
LONG_TAILED_COLUMNS = ("windspeed", "windgust")
SLOWLY_CHANGING_COLUMNS = ("visibility", "windspeed", "winddir", "sealevelpressure")
EXCLUDED_COLUMNS = ("stations", "conditions", "severerisk")


@dataclass
class HourlyPreprocessor(Step):
    """Prunes columns, clips outliers and imputes missing values.

    Columns are pruned across all series; clipping bounds, medians and gust donors are fitted per series.
    The target is never modified.
    """

    max_correlation: float = MAX_CORRELATION
    max_labels: int = MAX_LABELS
    target: str = "temp"
    pruner: ColumnPruner = learned()
    clipper: OutlierClipper = learned()
    precip_medians: DataFrame = learned()
    gusts: NearestNeighborImputer = learned()

    def fit(self, train_df: DataFrame, timeline: Timeline) -> Self:
        """Fit on a materialized DataFrame with one row per series and hour."""
        pruner = ColumnPruner(
            keep=[*timeline.row_key, self.target, "split"],
            listed=EXCLUDED_COLUMNS,
            max_correlation=self.max_correlation,
            max_labels=self.max_labels,
        )
        clipper = OutlierClipper(
            get_measure_columns(train_df.drop(self.target, *EXCLUDED_COLUMNS)),
            CLIP_RANGES,
            LONG_TAILED_COLUMNS,
        )
        precip_df = train_df.withColumn(
            "value", clamp("precip", *CLIP_RANGES["precip"])
        ).dropna(subset="value")

        def fit_clipper_and_gust_imputer() -> NearestNeighborImputer:
            clipped_df = clipper.fit(train_df, timeline).transform(train_df)
            return build_gust_imputer(timeline.keys).fit(clipped_df)

        self.pruner, self.precip_medians, self.gusts = run_concurrently(
            train_df.sparkSession,
            lambda: pruner.fit(train_df),
            lambda: materialize(
                compute_quantiles(
                    precip_df, timeline.keys, {"_median": 0.5}, timeline.bounded
                )
            ),
            fit_clipper_and_gust_imputer,
        )
        self.clipper = clipper
        return self

    def clean(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Clip outliers, impute nulls and add the clipper's ``clipped`` column. Only ``EXCLUDED_COLUMNS`` are dropped.

        Values are never filled across the series of ``timeline``; partition it by split to avoid data leakage.
        """
        self.require_fitted()
        df = df.drop(*EXCLUDED_COLUMNS)
        clipped_df = with_group_statistics(
            self.clipper.transform(df), self.precip_medians, self.clipper.keys
        )
        precip = coalesce(fill_zero_probability_precip(df), "_median", lit(0.0))
        filled_df = clipped_df.withColumn("precip", precip).drop("_median")
        filled_df = forward_backward_fill(
            filled_df, timeline, get_existing_columns(df, SLOWLY_CHANGING_COLUMNS)
        )
        is_night = (
            col("is_night").cast("boolean") if "is_night" in df.columns else lit(False)
        )
        return self.gusts.transform(
            materialize_as_parquet(fill_solar_measures(filled_df, timeline, is_night))
        ).drop("n_donors")

    def transform(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Apply the fitted preprocessing steps to ``df``."""
        cleaned_df = self.clean(df, timeline)
        return self.pruner.transform(cleaned_df).drop("clipped")
