"""Detect and fill gaps in time series: missing time steps and missing values."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lead, lit, when

from skyloom.errors import require
from skyloom.functions.basics import quoted
from skyloom.operators.timeline import Timeline

SHORT_GAP_ROWS = 6


def insert_missing_steps(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Insert missing time steps between the first and last row of each series, flagged with ``is_inserted``.

    Each row is exploded to fill the gap after it, which avoids a calendar join. The job fails if a series
    has two rows in the same step. Downstream operations should use ``timeline.on_grid``.
    """
    next_tick = lead(timeline.tick())
    gaps_df = timeline.with_windowed(
        df, lambda window: {"_steps": next_tick.over(window) - timeline.tick()}, ahead=1
    )
    offsets = expr(
        "explode(sequence(0, if(_steps = 0, raise_error('a series has two rows in one step'), "
        "coalesce(_steps - 1, 0))))"
    )
    value_columns = [name for name in df.columns if name not in timeline.row_key]
    grid_exprs = {
        name: expr(f"if(_offset = 0, {quoted(name)}, null)") for name in value_columns
    }
    grid_exprs[timeline.time] = timeline.advance(timeline.time, col("_offset"))
    grid_exprs["is_inserted"] = expr("_offset > 0")
    return (
        gaps_df.withColumn("_offset", offsets)
        .withColumns(grid_exprs)
        .drop("_steps", "_offset")
    )


def interpolate(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    *,
    limit: int | None = SHORT_GAP_ROWS,
    by: Literal["time", "position"] = "time",
    among: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill nulls by linear interpolation, falling back to forward fill at the end of a series.

    Only the first ``limit`` rows of a gap are filled, using the slope across the whole gap. Leading nulls
    are left unfilled. ``among`` optionally maps a column to a SQL predicate; rows that do not match it
    are ignored when interpolating that column.
    """
    require(by in ("time", "position"), f"cannot interpolate by {by!r}")
    conditions = {name: (among or {}).get(name, "true") for name in columns}
    rank_columns = {
        condition: f"_rank{index}"
        for index, condition in enumerate(dict.fromkeys(conditions.values()))
    }
    running_counts = {
        rank: ("sum", expr(f"if({condition}, 1, 0)"))
        for condition, rank in rank_columns.items()
    }

    anchors, fill_exprs = {}, {}
    for index, (name, condition) in enumerate(conditions.items()):
        value, rank, anchor = quoted(name), rank_columns[condition], f"_anchor{index}"
        x = "_tick" if by == "time" else rank
        start = f"{anchor}_before"
        end = f"{anchor}_after"
        point = f"struct({value} as y, {x} as x, {rank} as rank)"
        anchors[anchor] = f"if(({condition}) and {value} is not null, {point}, null)"
        delta_y = f"try_divide(({end}.y - {start}.y) * ({x} - {start}.x), {end}.x - {start}.x)"
        within_limit = "true" if limit is None else f"{rank} - {start}.rank <= {limit}"
        estimate = f"if(({condition}) and {within_limit}, {start}.y + coalesce({delta_y}, 0d), null)"
        fill_exprs[name] = expr(f"coalesce({value}, {estimate})")

    ranked_df = timeline.running(
        df.withColumn("_tick", timeline.tick()), running_counts
    )
    return (
        timeline.with_nearest(ranked_df, anchors)
        .withColumns(fill_exprs)
        .selectExpr(*map(quoted, df.columns))
    )


def forward_backward_fill(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, then backward-fill any leading nulls."""
    nearest_df = timeline.with_nearest(
        df, {f"_value{index}": quoted(name) for index, name in enumerate(columns)}
    )
    fill_exprs = {
        name: expr(
            f"coalesce({quoted(name)}, _value{index}_before, _value{index}_after)"
        )
        for index, name in enumerate(columns)
    }
    return nearest_df.withColumns(fill_exprs).selectExpr(*map(quoted, df.columns))


def with_steps_since(
    df: DataFrame, timeline: Timeline, event: Column, name: str, never: float
) -> DataFrame:
    """Add the number of steps since ``event`` was last true: 0 while true, ``never`` before it first occurs."""
    last_event_df = timeline.running(df, {name: ("max", when(event, timeline.tick()))})
    return last_event_df.withColumn(
        name, coalesce((timeline.tick() - col(name)).cast("double"), lit(never))
    )
