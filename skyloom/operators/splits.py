"""Chronological train/validation/test splits and forecast targets."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lead, lit, struct, when

from skyloom.errors import require
from skyloom.functions.calendar import hours_between
from skyloom.operators.timeline import Timeline

TRAIN_RATIO = 0.8
HORIZONS = (1, 2, 3, 4, 5)


def split_row_count(*ratios: float) -> Column:
    """Return ``series_rows`` times the sum of the ratios, rounded down using exact arithmetic."""
    total_ratio = sum(Fraction(ratio).limit_denominator(100_000) for ratio in ratios)
    require(
        min(ratios) >= 0 and 0 < total_ratio <= 1,
        f"ratios must add up to between 0 and 1, not {ratios}",
    )
    return expr(
        f"bigint(series_rows) * {total_ratio.numerator} div {total_ratio.denominator}"
    )


def split_label(
    train_ratio: float = TRAIN_RATIO, val_ratio: float = 0.0, embargo_rows: int = 0
) -> Column:
    """Label each row 'train', 'val' or 'test' based on ``row_position`` and ``series_rows``.

    The last ``embargo_rows`` rows of the training split are labelled 'embargo' instead.
    """
    position = col("row_position")
    train_end = split_row_count(train_ratio)
    return (
        when(position < train_end - embargo_rows, "train")
        .when(position < train_end, "embargo")
        .when(position < split_row_count(train_ratio, val_ratio), "val")
        .otherwise("test")
    )


def with_split(
    df: DataFrame,
    timeline: Timeline,
    train_ratio: float = TRAIN_RATIO,
    val_ratio: float = 0.0,
) -> DataFrame:
    """Add a ``split`` column that assigns the earliest rows of each series to train and the latest to test."""
    split_df = timeline.numbered(df).withColumn(
        "split", split_label(train_ratio, val_ratio)
    )
    return split_df.drop("row_position", "series_rows")


def split_with_embargo(
    df: DataFrame, timeline: Timeline, embargo_hours: int
) -> DataFrame:
    """Apply ``with_split`` and drop training rows within ``embargo_hours`` of their series' first test row."""
    test_start = F.min(when(col("split") == "test", col(timeline.time)))
    split_df = timeline.with_totals(
        with_split(df, timeline), {"_test_start": test_start}
    )
    is_before_embargo = hours_between(timeline.time, "_test_start") > embargo_hours
    return split_df.filter((col("split") == "test") | is_before_embargo).drop(
        "_test_start"
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training split. Fit only on these rows to avoid data leakage."""
    return df.filter("split = 'train'")


def horizon_column_name(name: str, horizon: int) -> str:
    """Return the column name for the value of ``name`` at ``horizon`` rows or time steps ahead."""
    return f"{name}_h{horizon}"


def with_lead_columns(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Add row-based leads of ``columns`` per horizon, ignoring time gaps. Leads past the end of a series are null."""

    def build_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            horizon_column_name(name, h): lead(name, h).over(window)
            for h in horizons
            for name in columns
        }

    return timeline.with_windowed(df, build_leads, ahead=max(horizons))


def with_time_based_targets(
    df: DataFrame,
    timeline: Timeline,
    target: str = "temp",
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """For each horizon, add the target exactly that many time steps ahead, or null if that step has no row."""
    offsets = range(1, max(horizons) + 1)
    observation = struct(timeline.tick().alias("tick"), col(target).alias("value"))
    leads_df = timeline.with_windowed(
        df.withColumns({"_now": observation}),
        lambda window: {f"_next{n}": lead("_now", n).over(window) for n in offsets},
        ahead=max(horizons),
    )

    def get_target_at(steps: int) -> Column:
        cases = " ".join(
            f"when _next{n}.tick then _next{n}.value" for n in offsets[:steps]
        )
        return expr(f"case _now.tick + {steps} {cases} end")

    targets = {horizon_column_name(target, h): get_target_at(h) for h in horizons}
    return leads_df.withColumns(targets).drop("_now", *[f"_next{n}" for n in offsets])


def explode_horizons(horizons: Sequence[int], **fields: str) -> Column:
    """Return a generator expression that unpivots per-horizon columns into one row per ``horizon``.

    ``fields`` maps each output field to the base name of its per-horizon columns.
    """
    structs = [
        struct(
            lit(h).alias("horizon"),
            *[
                col(horizon_column_name(name, h)).alias(field)
                for field, name in fields.items()
            ],
        )
        for h in horizons
    ]
    return inline(array(*structs))
