"""Window operations over many time series that never send an unbounded series to a single task.

A series has at most one row per time step, so a block of ``block_steps`` steps bounds the work per task
regardless of key skew. Longer series are partitioned into such blocks: cumulative aggregates are carried
across blocks through a small summary table, and finite windows use rows replicated from adjacent blocks.
``Timeline.sized_for`` profiles a table and skips block partitioning if every series fits in one block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    unix_date,
    when,
)

from skyloom.errors import require
from skyloom.functions.basics import ColumnOrName, column, alias_columns, quoted
from skyloom.functions.calendar import add_hours
from skyloom.operators import groups
from skyloom.workspace import materialize

BLOCK_STEPS_SETTING = "spark.skyloom.blockSteps"
DEFAULT_BLOCK_STEPS = 100_000

_INTERVALS_PER_BLOCK = 1000

Accumulation = tuple[Literal["sum", "min", "max", "last"], Column]

_AGGREGATES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": lambda value: last(value, ignorenulls=True),
}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
    "last": coalesce,
}


@dataclass(frozen=True)
class Timeline:
    """Defines a set of time series by their frequency, key columns and time column. The columns must be non-null."""

    step: Literal["hour", "day"]
    keys: tuple[str, ...] = ("location_id",)
    time: str = "datetime"
    block_steps: int | None = DEFAULT_BLOCK_STEPS
    grid_block_steps: int | None = None
    n_rows: int = field(default=0, compare=False)

    @property
    def bounded(self) -> bool:
        """Whether every series is known to fit in one task."""
        return self.block_steps is None

    @property
    def on_grid(self) -> Self:
        """The timeline to use after inserting missing time steps, which may make a series too large for one task."""
        return replace(self, block_steps=self.block_steps or self.grid_block_steps)

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def window(self) -> WindowSpec:
        """A time-ordered window over each series. Requires a bounded timeline, as supplied by ``with_neighbours``."""
        require(
            self.bounded, "a window over whole series needs a timeline of checked size"
        )
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def window_sql(self) -> str:
        """``window`` as the body of an SQL ``over`` clause."""
        require(
            self.bounded, "a window over whole series needs a timeline of checked size"
        )
        return f"partition by {', '.join(map(quoted, self.keys))} order by {quoted(self.time)}"

    def sized_for(self, df: DataFrame) -> Self:
        """Return a copy that uses block partitioning only if a series in ``df`` requires it.

        The table's overall time span is usually enough to decide. If it is too wide, e.g. because of an outlier
        timestamp, a second pass counts the non-empty time buckets of each series.
        """
        limit = int(
            df.sparkSession.conf.get(BLOCK_STEPS_SETTING, str(DEFAULT_BLOCK_STEPS))
        )
        span, n_rows = df.agg(
            self.tick(F.max(self.time)) - self.tick(F.min(self.time)), count("*")
        ).first()
        timeline = replace(self, n_rows=n_rows)
        if (span or 0) < limit:
            return replace(timeline, block_steps=None, grid_block_steps=None)
        bucket_size = max(1, limit // _INTERVALS_PER_BLOCK)
        buckets_df = df.select(*self.keys, floor(self.tick() / bucket_size)).distinct()
        (max_buckets,) = (
            buckets_df.groupBy(*self.keys)
            .agg(count("*").alias("_n"))
            .agg(F.max("_n"))
            .first()
        )
        return replace(
            timeline,
            block_steps=None if max_buckets * bucket_size <= limit else limit,
            grid_block_steps=limit,
        )

    def within(self, *keys: str) -> Self:
        """Return a copy with additional partition keys, such as the split column."""
        return replace(self, keys=(*self.keys, *keys))

    def tick(self, time: ColumnOrName | None = None) -> Column:
        """Return the number of whole time steps from the Unix epoch to ``time`` (default: the time column)."""
        time = column(self.time if time is None else time)
        epoch_days = unix_date(time.cast("date"))
        return epoch_days if self.step == "day" else epoch_days * 24 + hour(time)

    def advance(self, time: ColumnOrName, steps: Column | int) -> Column:
        """Add ``steps`` time steps to ``time``."""
        return date_add(time, steps) if self.step == "day" else add_hours(time, steps)

    def spans(self, df: DataFrame) -> DataFrame:
        """Return one row per series with its ``first_time`` and ``last_time``."""
        bounds = {"first_time": F.min(self.time), "last_time": F.max(self.time)}
        return df.groupBy(*self.keys).agg(*alias_columns(bounds))

    def with_spans(
        self, df: DataFrame, series_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join the ``first_time`` and ``last_time`` of each series in ``series_df`` onto ``df``."""
        return groups.join_skewed_groups(df, self.spans(series_df), self.keys, how)

    def colocated(self, df: DataFrame, row_width: int | None = None) -> DataFrame:
        """Repartition by series key if the timeline is bounded, so later per-series operations avoid a shuffle.

        The partition count is estimated from the measured row count and the expected final ``row_width``.
        """
        return (
            groups.repartition_by_keys(
                df,
                self.keys,
                groups.estimate_num_partitions(df, self.n_rows, row_width),
            )
            if self.bounded
            else df
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to every row."""
        return groups.with_totals(df, self.keys, aggregates, self.bounded)

    def with_position(self, df: DataFrame, name: str = "row_position") -> DataFrame:
        """Add a zero-based row number within each series, ordered by time."""
        if self.bounded:
            return df.withColumn(name, row_number().over(self.window).cast("long") - 1)
        return self.running(df, {name: ("sum", lit(1))}).withColumn(name, col(name) - 1)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_position`` and ``series_rows``, the row count of the series."""
        if self.bounded:
            full_window = self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            position = row_number().over(self.window).cast("long") - 1
            return df.withColumns(
                {"row_position": position, "series_rows": count("*").over(full_window)}
            )
        return self.with_totals(self.with_position(df), {"series_rows": count("*")})

    def running(
        self,
        df: DataFrame,
        accumulations: Mapping[str, Accumulation],
        *,
        include_current: bool = True,
    ) -> DataFrame:
        """Add cumulative aggregates per series. Nulls are ignored, so "last" is the latest non-null value."""

        def build_expanding_window(
            partition_by: Sequence[str], order_by: str, end: int
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(order_by)
            return window.rowsBetween(Window.unboundedPreceding, end)

        block_keys = [*self.keys] if self.bounded else [*self.keys, "_block"]
        frame = build_expanding_window(
            block_keys, self.time, 0 if include_current else -1
        )
        block_cols = {
            name: _AGGREGATES[kind](value).over(frame)
            for name, (kind, value) in accumulations.items()
        }
        if self.bounded:
            return df.withColumns(block_cols)

        block_aggs, carry_cols, merged_cols = {}, {}, {}
        for name, (kind, value) in accumulations.items():
            carry_name = f"_carried_{name}"
            if kind == "last":
                block_aggs[carry_name] = max_by(
                    value, when(isnotnull(value), col(self.time))
                )
            else:
                block_aggs[carry_name] = _AGGREGATES[kind](value)
            carry_cols[carry_name] = _AGGREGATES[kind](carry_name).over(
                build_expanding_window(self.keys, "_block", -1)
            )
            merged_cols[name] = _MERGE_FUNCTIONS[kind](col(name), col(carry_name))
        blocks_df = self._in_blocks(df)
        carry_df = (
            blocks_df.groupBy(*block_keys)
            .agg(*alias_columns(block_aggs))
            .withColumns(carry_cols)
        )
        return (
            blocks_df.withColumns(block_cols)
            .join(carry_df, block_keys)
            .withColumns(merged_cols)
            .drop("_block", *carry_cols)
        )

    def with_nearest(self, df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
        """Add ``{name}_before`` and ``{name}_after``: the previous and next non-null value of each SQL expression."""
        series_timeline = replace(self, block_steps=None)
        block_timeline = (
            series_timeline if self.bounded else series_timeline.within("_block")
        )
        cross_block_sql = replace(series_timeline, time="_block").window_sql
        block_cols = {}
        block_aggs = {}
        carry_cols = {}
        merged_cols = {}
        # Both directions share one sort, because ``lead`` can ignore nulls without reversing the sort order.
        for prefix, expr in expressions.items():
            for suffix, offset_fn, agg_fn in (
                ("before", "lag", "max_by"),
                ("after", "lead", "min_by"),
            ):
                name = f"{prefix}_{suffix}"
                carry_name = f"_carried_{prefix}_{suffix}"
                block_cols[name] = F.expr(
                    f"{offset_fn}({expr}) ignore nulls over ({block_timeline.window_sql})"
                )
                block_aggs[carry_name] = F.expr(
                    f"{agg_fn}({expr}, if(({expr}) is null, null, {quoted(self.time)}))"
                )
                carry_cols[carry_name] = F.expr(
                    f"{offset_fn}({quoted(carry_name)}) ignore nulls over ({cross_block_sql})"
                )
                merged_cols[name] = coalesce(name, carry_name)
        if self.bounded:
            return df.withColumns(block_cols)
        blocks_df = self._in_blocks(df)
        carry_df = (
            blocks_df.groupBy(*block_timeline.keys)
            .agg(*alias_columns(block_aggs))
            .withColumns(carry_cols)
        )
        return (
            blocks_df.withColumns(block_cols)
            .join(carry_df, list(block_timeline.keys))
            .withColumns(merged_cols)
            .drop("_block", *carry_cols)
        )

    def with_neighbours(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, Self], DataFrame],
        *,
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Apply ``transform``, which may read up to ``behind`` preceding and ``ahead`` following rows per row.

        ``transform`` receives a DataFrame and a bounded timeline for it, and must preserve all input columns.
        """
        if self.bounded:
            return transform(df, self)

        def get_block_id(offset: int) -> Column:
            return floor(greatest(col("_serial") + offset, lit(0)) / self.block_steps)

        target_blocks = explode(sequence(get_block_id(-ahead), get_block_id(behind)))
        replicated_df = self.with_position(df, "_serial").withColumn(
            "_reader", target_blocks
        )
        result_df = transform(
            replicated_df, replace(self.within("_reader"), block_steps=None)
        )
        return result_df.filter(col("_reader") == get_block_id(0)).drop(
            "_serial", "_reader"
        )

    def with_windowed(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Add the columns that ``build_columns`` defines over a time-ordered window.

        They may read up to ``behind`` preceding and ``ahead`` following rows.
        """
        return self.with_neighbours(
            df,
            lambda block_df, timeline: block_df.withColumns(
                dict(build_columns(timeline.window))
            ),
            behind=behind,
            ahead=ahead,
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return materialize(
            df.withColumn("_block", floor(self.tick() / self.block_steps))
        )


HOURLY = Timeline("hour")
DAILY = Timeline("day")
