"""Build training and test datasets from current observations.

Series are split first, and all later steps run within a split. This prevents leakage: features, imputed
values and targets are never derived from neighbouring rows across the train/test boundary.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from skyloom.cleaning.weather import WeatherImputer
from skyloom.features.daily import (
    DAILY_HISTORY,
    estimate_temp_from_moisture,
    with_daily_features,
)
from skyloom.features.history import HistoryFeatures
from skyloom.features.hourly import HOURLY_HISTORY, recent_temp, with_hourly_features
from skyloom.functions.wind import CALM_SPEED
from skyloom.models.forecaster import BASELINE_COLUMN, Forecaster
from skyloom.operators.encoding import OneHotCategoryEncoder
from skyloom.operators.gaps import insert_missing_steps
from skyloom.operators.reshape import get_columns_of_type
from skyloom.operators.splits import (
    HORIZONS,
    TRAIN_RATIO,
    horizon_column_name,
    train_rows,
    with_lead_columns,
    with_split,
)
from skyloom.operators.timeline import Timeline
from skyloom.sources.schemas import HOURLY_MEASURES
from skyloom.workspace import materialize

TARGET = "temp"
TARGETS = tuple(horizon_column_name(TARGET, h) for h in HORIZONS)

# Input measures for hourly models. Severe weather risk is excluded because it is missing too often.
MODEL_MEASURES = tuple(name for name in HOURLY_MEASURES if name != "severerisk")
HOURLY_INPUTS = (*MODEL_MEASURES, "icon")


def get_feature_columns(df: DataFrame, timeline: Timeline) -> list[str]:
    """Return the numeric columns, excluding keys, the temperature, the baseline prediction and the targets."""
    excluded = {*timeline.row_key, TARGET, BASELINE_COLUMN, *TARGETS}
    return [
        name for name in get_columns_of_type(df, NumericType) if name not in excluded
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Materialized examples with a ``split`` and one column per feature, plus their fitted preprocessors."""

    rows: DataFrame
    timeline: Timeline
    encoder: OneHotCategoryEncoder
    imputer: WeatherImputer | None = None
    calm_speed: float = CALM_SPEED

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        timeline: Timeline,
        history: HistoryFeatures,
        encoder: OneHotCategoryEncoder,
    ) -> Self:
        """Materialize ``features_df``, fit the encoder on the train split and encode all rows."""
        df = materialize(history.spread(features_df))
        return cls(encoder.fit(train_rows(df)).transform(df), timeline, encoder)

    @property
    def features(self) -> list[str]:
        """Names of the model input columns in ``rows``."""
        return get_feature_columns(self.rows, self.timeline)

    @property
    def targets(self) -> list[str]:
        """Names of the lead columns: the temperature and time at each forecast horizon."""
        return [
            horizon_column_name(name, h)
            for h in HORIZONS
            for name in (TARGET, self.timeline.time)
        ]

    def forecaster(self) -> Forecaster:
        """Create an unfitted forecaster with this training set's features and fitted preprocessors."""
        return Forecaster(
            self.features,
            encoder=self.encoder,
            imputer=self.imputer,
            calm_speed=self.calm_speed,
        )

    def with_first_guess(self) -> DataFrame:
        """Return ``rows`` with the forecaster's baseline prediction added."""
        baseline = (
            estimate_temp_from_moisture()
            if self.timeline.step == "day"
            else recent_temp()
        )
        return self.rows.withColumn(BASELINE_COLUMN, baseline)


def build_daily_training_set(
    daily_df: DataFrame, timeline: Timeline, calm_speed: float = CALM_SPEED
) -> TrainingSet:
    """Build a training set from days with complete features, using the next five such days as targets."""
    split_timeline = timeline.within("split")
    features_df = with_daily_features(
        with_split(daily_df, timeline), split_timeline, calm_speed=calm_speed
    )
    complete_df = DAILY_HISTORY.complete(features_df).dropna(
        subset=[TARGET, "sealevelpressure"]
    )
    labelled_df = with_lead_columns(
        complete_df, split_timeline, [TARGET, timeline.time]
    ).dropna(subset=TARGETS)
    encoder = OneHotCategoryEncoder("conditions", drop_first=True)
    return replace(
        TrainingSet.of(labelled_df, timeline, DAILY_HISTORY, encoder),
        calm_speed=calm_speed,
    )


def build_imputed_hourly_grid(
    split_df: DataFrame, timeline: Timeline, latitudes_df: DataFrame
) -> tuple[DataFrame, WeatherImputer]:
    """Impute rain, wind direction and radiation; return each split's full hourly grid and the train-fitted imputer."""
    split_timeline = timeline.within("split")
    imputer = WeatherImputer(timeline.keys)
    joined_df = split_df.join(latitudes_df, "location_id", "left")
    imputed_df = imputer.fit_transform(
        joined_df, split_timeline, col("split") == "train"
    )
    return (
        insert_missing_steps(imputed_df.select(*split_df.columns), split_timeline),
        imputer,
    )


def build_hourly_training_set(
    hourly_df: DataFrame,
    timeline: Timeline,
    latitudes_df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
) -> TrainingSet:
    """Build a training set from all hours, observed or not, whose targets (the next five temperatures) are non-null."""
    split_timeline = timeline.on_grid.within("split")
    grid_df, imputer = build_imputed_hourly_grid(
        with_split(hourly_df, timeline, train_ratio), timeline, latitudes_df
    )
    features_df = with_hourly_features(
        with_lead_columns(grid_df, split_timeline, [TARGET]),
        split_timeline,
        latitudes_df,
    )
    labelled_df = features_df.dropna(subset=TARGETS)
    examples_df = labelled_df.withColumns(
        {
            horizon_column_name(timeline.time, h): timeline.advance(timeline.time, h)
            for h in HORIZONS
        }
    )
    return replace(
        TrainingSet.of(
            examples_df, timeline, HOURLY_HISTORY, OneHotCategoryEncoder("icon")
        ),
        imputer=imputer,
    )


def with_daily_inference_features(
    daily_df: DataFrame, timeline: Timeline, calm_speed: float = CALM_SPEED
) -> DataFrame:
    """Add features and a baseline prediction for every day, even if its history is short or has gaps."""
    partial_history = replace(DAILY_HISTORY, whole_windows=False)
    features_df = partial_history.spread(
        with_daily_features(daily_df, timeline, partial_history, calm_speed)
    )
    return features_df.withColumn(BASELINE_COLUMN, estimate_temp_from_moisture())


def with_hourly_inference_features(
    hourly_df: DataFrame,
    timeline: Timeline,
    latitudes_df: DataFrame,
    imputer: WeatherImputer | None = None,
) -> DataFrame:
    """Add features and a baseline prediction for every observed hour, using only that hour and earlier ones.

    Pass the forecaster's ``imputer`` to match the preprocessing used in training. The imputer looks ahead to the
    next value to interpolate short gaps, but never modifies the temperature.
    """
    hourly_df = (
        impute_hourly_weather(hourly_df, timeline, latitudes_df, imputer)
        if imputer
        else hourly_df
    )
    features_df = with_hourly_features(
        insert_missing_steps(hourly_df, timeline), timeline.on_grid, latitudes_df
    )
    return HOURLY_HISTORY.spread(features_df.filter("not is_inserted")).withColumn(
        BASELINE_COLUMN, recent_temp()
    )


def impute_hourly_weather(
    hourly_df: DataFrame,
    timeline: Timeline,
    latitudes_df: DataFrame,
    imputer: WeatherImputer,
) -> DataFrame:
    """Impute missing rain, wind direction and radiation values with a fitted imputer."""
    return imputer.transform(
        hourly_df.join(latitudes_df, "location_id", "left"), timeline
    ).select(*hourly_df.columns)
