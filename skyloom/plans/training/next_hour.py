"""A lightweight one-hour-ahead temperature forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit

from skyloom.features.history import HistoryFeatures
from skyloom.functions import calendar
from skyloom.functions.basics import alias_columns
from skyloom.models.learners import FeatureVectorizer, fit_ridge
from skyloom.operators.gaps import insert_missing_steps
from skyloom.operators.splits import with_lead_columns
from skyloom.sources.tables import ROW_KEY, load_hourly_series
from skyloom.workspace import materialize

TEMP_LAG_FEATURES = HistoryFeatures(["temp"], lags=(1, 2, 3, 12, 23, 24), lag_unit="h")


def next_hour_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the hour after each location's last observation.

    A single ridge regression over all locations predicts the change from the last known temperature. Its features
    are the time of day and the differences between that temperature and lagged values from the previous 24 hours.
    """
    hourly_df, timeline = load_hourly_series(spark, input_dir, "temp")
    timeline = timeline.on_grid
    grid_df = timeline.running(
        insert_missing_steps(hourly_df, timeline), {"known": ("last", col("temp"))}
    )
    lagged_df = TEMP_LAG_FEATURES.add_columns(
        with_lead_columns(grid_df, timeline, ["temp", "datetime"], [1]), timeline
    )
    features = {
        **calendar.cyclical_features("day", hour("datetime"), 24),
        **calendar.cyclical_features("half_day", hour("datetime"), 12),
        **{
            f"{name}_change": col("known") - col(name)
            for name in TEMP_LAG_FEATURES.names()
        },
    }
    observed_df = lagged_df.filter("not is_inserted")
    features_df = materialize(
        observed_df.select(
            *ROW_KEY,
            "temp",
            "known",
            "temp_h1",
            "datetime_h1",
            *alias_columns(features),
        )
    )

    train_df = features_df.dropna(subset="temp_h1")
    vectorizer = FeatureVectorizer(list(features), "temp_h1").fit(train_df)
    baseline = coalesce("known", lit(vectorizer.target_mean))
    latest_df = vectorizer.transform(
        features_df.filter("datetime_h1 is null"), *ROW_KEY, "temp", "known"
    )
    if vectorizer.train_rows:
        latest_df = fit_ridge(
            vectorizer.transform(train_df, (col("temp_h1") - baseline).alias("label"))
        ).transform(latest_df)
    forecast_columns = {
        "base_time": col("datetime"),
        "base_temp": col("temp"),
        "forecast_time": timeline.advance("datetime", 1),
        "forecast_temp": (
            baseline + col("prediction") if vectorizer.train_rows else baseline
        ),
    }
    return latest_df.select("location_id", *alias_columns(forecast_columns))
