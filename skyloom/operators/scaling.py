"""Feature scaling with statistics fitted on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, log1p, try_divide, when

from skyloom.functions.basics import column, quoted
from skyloom.operators.fitted import Step, learned
from skyloom.operators.groups import with_group_statistics
from skyloom.workspace import materialize


def _safe_divisor(stats: Column, scale: Column) -> Column:
    return when(stats.min == stats.max, 1.0).otherwise(scale)


# Each method takes a value and its column's training statistics, and returns the scaled value.
_METHODS = {
    "standard": lambda value, stats: try_divide(
        value - stats.mean, _safe_divisor(stats, stats.stddev_pop)
    ),
    "min_max": lambda value, stats: try_divide(
        value - stats.min, _safe_divisor(stats, stats.max - stats.min)
    ),
    "log_max": lambda value, stats: try_divide(log1p(value), log1p(stats.max)),
    "log": lambda value, _: log1p(value),
    "percent": lambda value, _: value / 100,
}


@dataclass(frozen=True)
class ScalingSpec:
    """Specifies that column ``source`` is scaled with ``method`` and written to ``output``."""

    output: str
    source: str
    method: Literal["standard", "min_max", "log_max", "log", "percent"]


@dataclass
class Scaler(Step):
    """Scales multiple columns, either grouped by ``keys`` or globally.

    Values outside the training range are not clipped, and a constant column is divided by 1.
    """

    scalings: Sequence[ScalingSpec]
    keys: Sequence[str] = ()
    statistics: DataFrame = learned()

    def fit(self, train_df: DataFrame) -> Self:
        """Compute the mean, standard deviation, min and max of every source column in one pass."""
        agg_exprs = []
        for name in dict.fromkeys(spec.source for spec in self.scalings):
            stats_sql = ", ".join(
                f"{stat}({quoted(name)}) as {stat}"
                for stat in ("mean", "stddev_pop", "min", "max")
            )
            agg_exprs.append(expr(f"struct({stats_sql})").alias(f"_train_{name}"))
        self.statistics = materialize(train_df.groupBy(*self.keys).agg(*agg_exprs))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns. Methods that need statistics return null for groups with no training values."""
        self.require_fitted()
        df = with_group_statistics(df, self.statistics, self.keys)
        scaled_columns = {
            spec.output: _METHODS[spec.method](
                column(spec.source), column(f"_train_{spec.source}")
            )
            for spec in self.scalings
        }
        return df.withColumns(scaled_columns).drop(
            *self.statistics.drop(*self.keys).columns
        )
