"""Outlier detection and clipping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
    when,
)

from skyloom.functions.basics import is_true, alias_columns, quoted
from skyloom.operators import distributions
from skyloom.operators.distributions import (
    iqr_outlier_flags,
    compute_cumulative_counts,
    iqr_bounds,
    quantile,
)
from skyloom.operators.fitted import Step, learned
from skyloom.operators.reshape import COLUMN_INDEX, melt, with_column_names
from skyloom.operators.timeline import Timeline
from skyloom.workspace import materialize

Range = tuple[float | None, float | None]


def find_range_violations(
    df: DataFrame, row_key: Sequence[str], ranges: Mapping[str, Range]
) -> DataFrame:
    """Return one row per ``reading`` outside its column's range, with ``side`` set to 'low' or 'high'."""
    low, high = (
        lit(list(bounds)).cast("array<double>")[col(COLUMN_INDEX)]
        for bounds in zip(*ranges.values())
    )
    side = when(col("value") < low, "low").when(col("value") > high, "high")
    long_df = melt(df, row_key, list(ranges))
    flagged_df = long_df.select(
        *row_key, COLUMN_INDEX, col("value").alias("reading"), side.alias("side")
    )
    return with_column_names(flagged_df.filter("side is not null"), list(ranges))


def _compute_series_stats(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the output of ``compute_cumulative_counts`` per series and ``column_index``."""
    group_keys = [*timeline.keys, COLUMN_INDEX]
    long_df = melt(timeline.colocated(df), timeline.keys, columns)
    return (
        compute_cumulative_counts(long_df, group_keys, timeline.bounded)
        .groupBy(*group_keys)
        .agg(*alias_columns(aggregates))
    )


def find_statistical_outliers(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], max_z: float
) -> DataFrame:
    """Return one row per ``reading`` outside its series' IQR bounds or with an absolute z-score above ``max_z``."""
    aggregates = {
        "q25": quantile(0.25),
        "q75": quantile(0.75),
        "mean": distributions.mean(),
        "deviation": distributions.sample_stddev(),
    }
    # Collect the stats into a map keyed by column index so the join can run before unpivoting.
    stats_map = map_from_entries(
        collect_list(struct(COLUMN_INDEX, struct(*aggregates)))
    )
    stats_df = (
        _compute_series_stats(df, timeline, columns, aggregates)
        .groupBy(*timeline.keys)
        .agg(stats_map.alias("norms"))
    )
    long_df = melt(
        df.join(stats_df, list(timeline.keys)), [*timeline.row_key, "norms"], columns
    )

    too_low, too_high = iqr_outlier_flags(
        col("value"), col("norm.q25"), col("norm.q75")
    )
    z_score = expr("try_divide(value - norm.mean, norm.deviation)")
    outlier_exprs = {
        "reading": col("value"),
        "z_score": z_score,
        "iqr_outlier": too_low | too_high,
        "z_outlier": is_true(F.abs(z_score) > max_z),
    }
    enriched_df = long_df.withColumn("norm", col("norms")[col(COLUMN_INDEX)])
    flagged_df = enriched_df.select(
        *timeline.row_key, COLUMN_INDEX, *alias_columns(outlier_exprs)
    )
    return with_column_names(flagged_df.filter("iqr_outlier or z_outlier"), columns)


@dataclass
class OutlierClipper(Step):
    """Clip measure columns to bounds fitted per series.

    Columns in ``fixed`` use the given bounds, columns in ``long_tailed`` are clipped between 0 and their 99th
    percentile, and all others use IQR bounds. A bound that cannot be fitted is not applied.
    """

    columns: Sequence[str]
    fixed: dict[str, Range] = field(default_factory=dict)
    long_tailed: Sequence[str] = ()
    keys: list[str] = learned()
    bounds: DataFrame = learned()

    def fit(self, train_df: DataFrame, timeline: Timeline) -> Self:
        """Compute the IQR bounds and 99th percentile of each column without fixed bounds."""
        fit_columns = [name for name in self.columns if name not in self.fixed] or list(
            self.columns
        )
        low, high = iqr_bounds(quantile(0.25), quantile(0.75))
        aggregates = {"low": low, "high": high, "q99": quantile(0.99)}
        stats_df = with_column_names(
            _compute_series_stats(train_df, timeline, fit_columns, aggregates),
            fit_columns,
        )
        self.keys = list(timeline.keys)
        pivoted = stats_df.groupBy(*self.keys).pivot("column_name", fit_columns)
        self.bounds = materialize(
            pivoted.agg(*[F.max(name).alias(f"_{name}") for name in aggregates])
        )
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip the columns and add ``clipped``, an array of per-column flags marking the changed values."""
        self.require_fitted()
        clip_exprs, clip_flags = {}, []
        for name in self.columns:
            value, (low, high) = quoted(name), self._bounds_sql(name)
            clip_exprs[name] = expr(
                f"if({value} is null, null, least(greatest({value}, {low}), {high}))"
            )
            clip_flags.append(f"({value} < {low} or {value} > {high}) is true")
        joined_df = df.join(self.bounds, self.keys, "left")
        clipped_df = joined_df.withColumns(
            {**clip_exprs, "clipped": expr(f"array({', '.join(clip_flags)})")}
        )
        return clipped_df.selectExpr(*map(quoted, df.columns), "clipped")

    def change_counts(self) -> list[Column]:
        """Return aggregates that count the clipped values per column in the output of ``transform``."""
        return [
            count_if(get("clipped", index)).alias(name)
            for index, name in enumerate(self.columns)
        ]

    def _bounds_sql(self, name: str) -> tuple[str, ...]:
        if name in self.fixed:
            return tuple(
                f"double({'null' if bound is None else bound})"
                for bound in self.fixed[name]
            )
        if name in self.long_tailed:
            return "0d", quoted(f"{name}__q99")
        return quoted(f"{name}__low"), quoted(f"{name}__high")
