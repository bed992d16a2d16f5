"""Rule-based and model-based imputation of precipitation, wind and solar measures."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from skyloom.cleaning.chained import ChainedImputer
from skyloom.cleaning.donors import NearestNeighborImputer
from skyloom.concurrency import run_concurrently
from skyloom.functions import solar, wind
from skyloom.operators.fitted import Step, learned
from skyloom.operators.gaps import interpolate
from skyloom.operators.reshape import get_existing_columns
from skyloom.operators.timeline import Timeline
from skyloom.workspace import materialize

# Predictor columns for imputing precipitation and solar radiation.
PRECIP_PREDICTORS = ("cloudcover", "humidity", "precipprob", "windspeed")
SOLAR_PREDICTORS = ("cloudcover", "uvindex", "solarenergy", "humidity")

IMPUTED_MEASURES = ("precip", "winddir", "solarradiation")
SOLAR_MEASURES = ("solarradiation", "solarenergy", "uvindex")
DIRECTION_COMPONENTS = ("wd_sin", "wd_cos")

# Floating-point tolerance, in degrees, for treating a solar elevation as 0.
_HORIZON_EPSILON = 1e-9


class _ImputationRule(NamedTuple):
    """Row-level expressions for a measure's imputed ``values`` and their ``source`` label."""

    values: dict[str, Column]
    source: Column


def _observed_source(measure: str) -> Column:
    return when(isnotnull(measure), "observed")


def fill_zero_probability_precip(rows: DataFrame) -> Column:
    """Return ``precip`` with nulls replaced by 0 where the precipitation probability is 0."""
    if "precipprob" not in rows.columns:
        return col("precip")
    return coalesce("precip", when(col("precipprob") == 0, 0.0))


def _precip_rule(rows: DataFrame) -> _ImputationRule:
    precip = fill_zero_probability_precip(rows)
    return _ImputationRule(
        {"precip": precip}, _observed_source("precip").when(isnotnull(precip), "zero")
    )


def _direction_rule(_: DataFrame) -> _ImputationRule:
    return _ImputationRule(
        dict(zip(DIRECTION_COMPONENTS, wind.unit_vector("winddir"))),
        _observed_source("winddir"),
    )


def _radiation_rule(rows: DataFrame) -> _ImputationRule:
    is_night = (
        col("solar_elev") <= _HORIZON_EPSILON
        if "solar_elev" in rows.columns
        else lit(False)
    )
    radiation = when(is_night, 0.0).otherwise(col("solarradiation"))
    return _ImputationRule(
        {"solarradiation": radiation},
        when(is_night, "night").otherwise(_observed_source("solarradiation")),
    )


_IMPUTATION_RULES = {
    "precip": _precip_rule,
    "winddir": _direction_rule,
    "solarradiation": _radiation_rule,
}


def fill_by_rule(
    rows: DataFrame, timeline: Timeline, measures: Sequence[str] = IMPUTED_MEASURES
) -> DataFrame:
    """Apply row-level imputation rules, interpolate short gaps, and record the method in ``{measure}_source``.

    - Missing ``precip`` is set to 0 where the precipitation probability is 0 ('zero').
    - ``winddir`` is interpolated as ``wd_sin`` and ``wd_cos``, so the midpoint of 350 and 10 degrees is north.
    - Hourly ``solarradiation`` requires ``latitude`` and adds ``solar_elev``. It is set to 0 at night ('night'),
      regardless of the reported value, and is interpolated over daytime rows only.

    Remaining nulls are marked 'estimated' and left for a fitted imputer.
    """
    if timeline.step == "hour" and "solarradiation" in measures:
        rows = rows.withColumn("solar_elev", solar.elevation(timeline.time, "latitude"))
    values, sources, final_sources = {}, {}, {}
    for measure in measures:
        rule = _IMPUTATION_RULES[measure](rows)
        source_column = f"{measure}_source"
        values |= rule.values
        sources[source_column] = rule.source
        is_filled = isnotnull(coalesce(*rule.values))
        final_sources[source_column] = coalesce(
            source_column, when(is_filled, "interpolated").otherwise("estimated")
        )
    daytime_filter = {
        "solarradiation": "solarradiation_source is distinct from 'night'"
    }
    return interpolate(
        rows.withColumns(values | sources), timeline, list(values), among=daytime_filter
    ).withColumns(final_sources)


def fill_solar_measures(
    rows: DataFrame, timeline: Timeline, is_night: Column
) -> DataFrame:
    """Fill null solar measures with 0 at night, interpolate the rest by row position, and set leading nulls to 0."""
    measures = get_existing_columns(rows, SOLAR_MEASURES)
    night_filled_df = rows.withColumns(
        {name: coalesce(name, when(is_night, 0.0)) for name in measures}
    )
    return interpolate(
        night_filled_df, timeline, measures, limit=None, by="position"
    ).fillna(0.0, measures)


def build_direction_imputer(keys: Sequence[str]) -> NearestNeighborImputer:
    """Build a KNN imputer for ``wd_sin`` and ``wd_cos`` based on wind speed."""
    return NearestNeighborImputer(DIRECTION_COMPONENTS, ["windspeed"], keys)


def build_gust_imputer(keys: Sequence[str]) -> NearestNeighborImputer:
    """Build a KNN imputer for ``windgust`` based on wind speed and direction."""
    return NearestNeighborImputer(
        ["windgust"],
        ["windspeed", "winddir"],
        keys,
        weighted=True,
        compare_squares=True,
    )


@dataclass
class WeatherImputer(Step):
    """Imputes ``precip``, ``winddir`` and ``solarradiation`` with rules first, then with fitted models.

    Wind direction is imputed from rows with the same ``donor_keys``.
    """

    donor_keys: Sequence[str] = ()
    precip: ChainedImputer = learned()
    direction: NearestNeighborImputer = learned()
    radiation: ChainedImputer = learned()

    def fit(self, train_df: DataFrame, timeline: Timeline) -> Self:
        """Fit the precipitation, wind direction and radiation imputers."""
        return self._learn(materialize(fill_by_rule(train_df, timeline)))

    def transform(self, rows: DataFrame, timeline: Timeline) -> DataFrame:
        """Impute the three measures and add their ``_source`` columns."""
        self.require_fitted()
        return self._estimated(materialize(fill_by_rule(rows, timeline)))

    def fit_transform(
        self, rows: DataFrame, timeline: Timeline, is_train: Column
    ) -> DataFrame:
        """Fit on the rows matching ``is_train`` and impute all rows, applying the rules only once."""
        return self.fit_complete(materialize(fill_by_rule(rows, timeline)), is_train)

    def fit_complete(self, rule_filled_df: DataFrame, is_train: Column) -> DataFrame:
        """Fit and impute like ``fit_transform``, starting from the materialized output of ``fill_by_rule``."""
        return self._learn(rule_filled_df.filter(is_train))._estimated(rule_filled_df)

    def _learn(self, train_df: DataFrame) -> Self:
        def fit_chained_imputer(
            target: str, predictors: Sequence[str]
        ) -> ChainedImputer:
            return ChainedImputer(
                [target], get_existing_columns(train_df, predictors)
            ).fit(train_df)

        self.precip, self.direction, self.radiation = run_concurrently(
            train_df.sparkSession,
            lambda: fit_chained_imputer("precip", PRECIP_PREDICTORS),
            lambda: build_direction_imputer(self.donor_keys).fit(train_df),
            lambda: fit_chained_imputer("solarradiation", SOLAR_PREDICTORS),
        )
        return self

    def _estimated(self, rows: DataFrame) -> DataFrame:
        """Apply the fitted imputers once, and only to rows that still have nulls after the rules."""
        direction = coalesce(
            wind.normalize_angle("winddir"),
            wind.vector_direction(*DIRECTION_COMPONENTS, decimals=9),
            lit(0.0),
        )
        is_incomplete = (
            isnull("precip")
            | isnull(DIRECTION_COMPONENTS[0])
            | isnull("solarradiation")
        )
        forest_imputed_df = materialize(
            self.radiation.transform(self.precip.transform(rows.filter(is_incomplete)))
        )
        imputed_df = self.direction.transform(forest_imputed_df).drop("n_donors")
        combined_df = rows.filter(~is_incomplete).unionByName(imputed_df)
        return combined_df.withColumn("winddir", direction).drop(*DIRECTION_COMPONENTS)
