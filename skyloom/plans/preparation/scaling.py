"""Scale numeric measures and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.concurrency import run_concurrently
from skyloom.operators.encoding import (
    MAX_ONE_HOT_COLUMNS,
    OneHotCategoryEncoder,
    LabelEncoder,
)
from skyloom.operators.scaling import Scaler, ScalingSpec
from skyloom.operators.splits import train_rows, with_split
from skyloom.sources.sinks import write_parquet, write_splits
from skyloom.sources.tables import ROW_KEY, load_daily_series, load_hourly_series
from skyloom.workspace import materialize, resolve_output_dir

DAILY_SCALINGS = (
    ScalingSpec("precip_scale__precip", "precip", "log"),
    ScalingSpec("solar_scale__solarradiation", "solarradiation", "log_max"),
    ScalingSpec("scale_num__windspeed", "windspeed", "min_max"),
    ScalingSpec("minmax_num__precipprob", "precipprob", "min_max"),
    ScalingSpec("minmax_num__cloudcover", "cloudcover", "min_max"),
    ScalingSpec("minmax_num__precipcover", "precipcover", "min_max"),
    ScalingSpec("humidity_scale__humidity", "humidity", "percent"),
)
HOURLY_SCALINGS = (
    *(
        ScalingSpec(f"{name}_z", name, "standard")
        for name in ("temp", "windspeed", "sealevelpressure")
    ),
    *(
        ScalingSpec(f"{name}_unit", name, "min_max")
        for name in ("humidity", "cloudcover", "precipprob")
    ),
)

_UNSCALED_COLUMNS = ("temp", "sunrise", "sunset", "winddir")


def scaled_train_test_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale and encode the daily data, fitting on the training rows pooled across all locations.

    Writes the ``train`` and ``test`` tables with one column per weather category instead of the one-hot array.
    """
    daily_df, timeline = load_daily_series(
        spark,
        input_dir,
        "conditions",
        *_UNSCALED_COLUMNS,
        *(spec.source for spec in DAILY_SCALINGS),
    )
    split_df = materialize(with_split(daily_df, timeline))
    scaler, encoder = run_concurrently(
        spark,
        lambda: Scaler(DAILY_SCALINGS).fit(train_rows(split_df)),
        lambda: OneHotCategoryEncoder("conditions").fit(train_rows(split_df)),
    )
    leading_columns = [*ROW_KEY, "split", *(spec.output for spec in DAILY_SCALINGS)]
    scaled_df = scaler.transform(split_df).select(
        *leading_columns, "conditions", *_UNSCALED_COLUMNS
    )
    output_path = resolve_output_dir(spark, output_dir, "scaled_train_test_export")
    write_splits(
        encoder.transform(scaled_df).drop("conditions"),
        output_path,
        ("train", "test"),
        write_parquet,
    )
    return encoder.with_one_hot_array(scaled_df, "conditions_onehot").select(
        *leading_columns, "conditions_onehot", *_UNSCALED_COLUMNS
    )


def encode_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_hot: bool = True,
    max_columns: int = MAX_ONE_HOT_COLUMNS,
) -> DataFrame:
    """Map daily ``conditions`` to a label code and one-hot column name, fitting categories on the training split.

    The result has no cardinality limit. If ``one_hot`` is set, one-hot columns are also written to ``one_hot``, which
    fails above ``max_columns``. Column names that collide after sanitizing, or differ only in case, are numbered there.
    """
    daily_df, timeline = load_daily_series(spark, input_dir, "conditions")
    split_df = materialize(
        with_split(daily_df, timeline).select(*ROW_KEY, "split", "conditions")
    )
    label_encoder = LabelEncoder("conditions").fit(train_rows(split_df))
    if one_hot:
        one_hot_encoder = OneHotCategoryEncoder(
            "conditions", drop_first=True, max_columns=max_columns
        ).fit(label_encoder.codes)
        write_parquet(
            one_hot_encoder.transform(split_df),
            f"{resolve_output_dir(spark, output_dir, 'encode_conditions')}/one_hot",
        )
    return label_encoder.with_dummy_names(split_df)


def standardize_measures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize or min-max scale hourly measures using per-location training statistics.

    Saves the fitted ``Scaler`` to ``scaler`` for reuse on new data.
    """
    hourly_df, timeline = load_hourly_series(
        spark, input_dir, *(spec.source for spec in HOURLY_SCALINGS)
    )
    split_df = materialize(with_split(hourly_df, timeline))
    scaler = Scaler(HOURLY_SCALINGS, timeline.keys).fit(train_rows(split_df))
    scaler.save(
        spark, f"{resolve_output_dir(spark, output_dir, 'standardize_measures')}/scaler"
    )
    return scaler.transform(split_df).select(
        *ROW_KEY, "split", *(spec.output for spec in HOURLY_SCALINGS)
    )
