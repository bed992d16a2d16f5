"""Lag and rolling-window features for time series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyloom.errors import require
from skyloom.functions.basics import double_array, has_no_nulls, quoted
from skyloom.operators.rolling import RollingSpec, Statistic, with_rolling
from skyloom.operators.timeline import Timeline


@dataclass(frozen=True)
class HistoryFeatures:
    """Builds the features ``{X}_lag{L}{lag_unit}`` and ``{X}_roll{W}{window_unit}_{statistic}`` for each measure X.

    Features are stored in the array columns ``lags`` and ``roll_{statistic}s`` to keep query plans and rows compact;
    ``spread`` expands them into named columns. With ``whole_windows``, a statistic is null unless its window is
    full and has no nulls. If ``include_current`` is false, windows end at the previous row.
    """

    measures: Sequence[str]
    lags: Sequence[int] = ()
    windows: Sequence[int] = ()
    statistics: Sequence[Statistic] = ("mean", "std")
    whole_windows: bool = False
    include_current: bool = True
    undefined_std: float | None = None
    lag_unit: str = ""
    window_unit: str = "d"

    def __post_init__(self) -> None:
        require(
            all(size >= 1 for size in (*self.lags, *self.windows)),
            "lags and windows must be positive",
        )

    @property
    def reach(self) -> int:
        """Maximum lookback: the number of preceding rows needed to compute a row's features."""
        return max(
            [0, *self.lags, *(size - self.include_current for size in self.windows)]
        )

    def arrays(self) -> dict[str, dict[str, RollingSpec]]:
        """Return the feature specs for each array column, ordered by measure and then by lag or window."""
        lags = {
            f"{measure}_lag{lag}{self.lag_unit}": RollingSpec(
                measure, "max", size=1, skip=lag
            )
            for measure in self.measures
            for lag in self.lags
        }
        return {
            "lags": lags,
            **{
                f"roll_{statistic}s": self._rolling(statistic)
                for statistic in self.statistics
            },
        }

    def names(self) -> list[str]:
        """Return all feature names: lags first, then rolling statistics grouped by measure and window."""
        lags, *rolling = self.arrays().values()
        return [
            *lags,
            *(name for window_features in zip(*rolling) for name in window_features),
        ]

    def add_arrays(
        self,
        df: DataFrame,
        timeline: Timeline,
        extra_arrays: Mapping[str, Sequence[RollingSpec]] | None = None,
    ) -> DataFrame:
        """Add the feature arrays and any ``extra_arrays``, using one shuffle and one sort regardless of their size."""
        missing = sorted(set(self.measures) - set(df.columns))
        require(
            not missing,
            f"cannot build lags and rolling statistics of the missing columns {missing}",
        )
        arrays = {
            name: list(specs.values()) for name, specs in self.arrays().items()
        } | dict(extra_arrays or {})
        non_empty = {name: specs for name, specs in arrays.items() if specs}
        if non_empty.keys() == {"lags"}:
            df = timeline.with_windowed(df, self._lags_alone, behind=self.reach)
        elif non_empty:
            df = with_rolling(df, timeline, non_empty)
        return df.withColumns(
            {
                name: F.array().cast("array<double>")
                for name in arrays
                if name not in non_empty
            }
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replace the feature arrays with one column per feature."""
        arrays = self.arrays()
        exprs = {
            name: f"get({array}, {i})"
            for array, specs in arrays.items()
            for i, name in enumerate(specs)
        }
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in arrays
        ]
        return df.selectExpr(
            *passthrough_columns,
            *[f"{exprs[name]} as {quoted(name)}" for name in self.names()],
        )

    def packed(self) -> list[Column]:
        """Return expressions that pack the individual feature columns back into arrays."""
        return [
            double_array(specs).alias(array) for array, specs in self.arrays().items()
        ]

    def add_columns(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Add one column per feature."""
        return self.spread(self.add_arrays(df, timeline))

    def complete(self, df: DataFrame) -> DataFrame:
        """Keep only rows whose feature arrays contain no nulls."""
        for name in self.arrays():
            df = df.filter(has_no_nulls(name))
        return df

    def _rolling(self, statistic: Statistic) -> dict[str, RollingSpec]:
        return {
            f"{measure}_roll{size}{self.window_unit}_{statistic}": RollingSpec(
                measure,
                statistic,
                size,
                min_values=size if self.whole_windows else 1,
                skip=0 if self.include_current else 1,
                default=self.undefined_std if statistic == "std" else None,
            )
            for measure in self.measures
            for size in self.windows
        }

    def _lags_alone(self, window: WindowSpec) -> dict[str, Column]:
        lags = [
            F.lag(quoted(spec.column), spec.skip).over(window)
            for spec in self.arrays()["lags"].values()
        ]
        return {"lags": F.array(*lags).cast("array<double>")}
