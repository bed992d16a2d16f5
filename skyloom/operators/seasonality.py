"""Classical additive decomposition of daily time series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofyear,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from skyloom.functions.basics import column
from skyloom.operators.timeline import Timeline

DAYS_PER_CYCLE = 365

_HALF_CYCLE = DAYS_PER_CYCLE // 2


def _with_trend(daily_df: DataFrame, timeline: Timeline, value: Column) -> DataFrame:
    def compute_trend(window: WindowSpec) -> dict[str, Column]:
        day_window = window.orderBy("_day")

        # Subtract two expanding frames: each costs one update per row, whereas a sliding frame would cost 365.
        def agg_over_year(agg_expr: Column) -> Column:
            through_end = agg_expr.over(
                day_window.rangeBetween(Window.unboundedPreceding, _HALF_CYCLE)
            )
            before_start = agg_expr.over(
                day_window.rangeBetween(Window.unboundedPreceding, -_HALF_CYCLE - 1)
            )
            return through_end - coalesce(before_start, lit(0))

        has_full_year = expr(
            f"_day - {_HALF_CYCLE} >= _first_day and _day + {_HALF_CYCLE} <= _last_day"
        )
        return {
            "trend": when(
                has_full_year,
                try_divide(agg_over_year(F.sum(value)), agg_over_year(count(value))),
            )
        }

    bounds = {"_first_day": F.min("_day"), "_last_day": F.max("_day")}
    with_bounds_df = timeline.with_totals(
        daily_df.withColumn("_day", timeline.tick()), bounds
    )
    return timeline.with_windowed(
        with_bounds_df, compute_trend, behind=_HALF_CYCLE, ahead=_HALF_CYCLE
    )


def decompose_yearly_seasonality(
    daily_df: DataFrame, timeline: Timeline, measure: str
) -> DataFrame:
    """Decompose ``measure`` into ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred one-year moving average, defined only where the series spans the full window. The
    seasonal component is the mean detrended value for each day of the year, centred to average 0 over the year.
    """
    value = column(measure)
    detrended = value - col("trend")
    phase = least(dayofyear(timeline.time), lit(DAYS_PER_CYCLE))
    trend_df = _with_trend(daily_df, timeline, value).withColumn("_phase", phase)
    effects_df = timeline.within("_phase").with_totals(
        trend_df, {"_effect": avg(detrended), "_size": count("*")}
    )
    # Weight each row by the inverse of its phase's row count so that all phases contribute equally.
    sums = {
        "_effects": expr("sum(_effect / _size)"),
        "_phases": expr("sum(nvl2(_effect, 1d / _size, null))"),
    }
    seasonal = expr("_effect - _effects / _phases")
    return timeline.with_totals(effects_df, sums).select(
        *timeline.row_key,
        value,
        "trend",
        seasonal.alias("seasonal"),
        (detrended - seasonal).alias("residual"),
    )
