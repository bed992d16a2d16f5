"""K-nearest-neighbour (KNN) imputation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, isnull, struct

from skyloom.functions.basics import column, quoted
from skyloom.operators.fitted import Step, learned
from skyloom.operators.groups import join_skewed_groups, with_group_statistics
from skyloom.operators.neighbours import find_nearest_neighbours
from skyloom.workspace import materialize


@dataclass
class NearestNeighborImputer(Step):
    """Imputes jointly missing ``targets`` from the nearest donors, measuring distance on a row's non-null ``axes``.

    Donors are training rows with the same ``keys`` and non-null targets. The imputed value is the neighbours'
    mean or, if ``weighted``, their inverse-distance weighted mean, which uses only zero-distance donors when
    there are any. Rows without neighbours fall back to the mean of all donors in their group.
    """

    targets: Sequence[str]
    axes: Sequence[str]
    keys: Sequence[str] = ()
    tie_order: Sequence[str] = ("datetime", "location_id")
    neighbours: int = 5
    weighted: bool = False
    compare_squares: bool = False
    donors: DataFrame = learned()

    def fit(self, train_df: DataFrame) -> Self:
        """Materialize the training rows with non-null targets as donors."""
        required_columns = dict.fromkeys(
            [*self.keys, *self.tie_order, *self.axes, *self.targets]
        )
        self.donors = materialize(
            train_df.dropna(subset=list(self.targets)).select(*required_columns)
        )
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing targets in a materialized ``df``. ``n_donors`` is null for rows that needed no imputation."""
        is_missing = isnull(column(self.targets[0]))
        imputed_df = materialize(self.estimate(df.filter(is_missing)))
        return df.filter(~is_missing).unionByName(imputed_df, allowMissingColumns=True)

    def estimate(self, df: DataFrame) -> DataFrame:
        """Overwrite the targets in every row with estimates and add ``n_donors``, the number of neighbours used."""
        self.require_fitted()
        # A bitmask of the non-null axes identifies each row's search subspace, in which the other axes are set to 0.
        axis_mask = " + ".join(
            f"if({quoted(axis)} is null, 0, {1 << bit})"
            for bit, axis in enumerate(self.axes)
        )
        projected_df = df.withColumn("_space", expr(axis_mask)).withColumns(
            self._coordinates()
        )
        estimates_df = self._neighbour_estimates(
            materialize(
                projected_df.filter("_space > 0").select(*self._point).distinct()
            )
        )
        means = struct(*[avg(column(name)).alias(name) for name in self.targets])
        fallback_df = self.donors.groupBy(*self.keys).agg(means.alias("_all"))

        joined_df = with_group_statistics(
            projected_df.join(estimates_df, self._point, "left"), fallback_df, self.keys
        )
        imputed_columns = {
            name: coalesce(col("_near")[name], col("_all")[name])
            for name in self.targets
        }
        return (
            joined_df.withColumns(imputed_columns)
            .fillna(0, ["n_donors"])
            .select(*map(column, df.columns), "n_donors")
        )

    @property
    def _point(self) -> list[str]:
        return [*self.keys, "_space", *self._coordinates()]

    def _coordinates(self) -> dict[str, Column]:
        return {
            f"_axis{bit}": expr(f"if(bit_get(_space, {bit}) = 1, {quoted(axis)}, 0d)")
            for bit, axis in enumerate(self.axes)
        }

    def _neighbour_estimates(self, queries_df: DataFrame) -> DataFrame:
        join_keys = [*self.keys, "_space"]
        coordinates = self._coordinates()
        # Keep each donor only in the subspaces its group queries. Without group keys there are fewer than 2^axes.
        donors_df = self.donors.withColumn(
            "_space", expr(f"explode(sequence(1, {2 ** len(self.axes) - 1}))")
        )
        subspaces_df = queries_df.select(*join_keys).distinct()
        candidates_df = join_skewed_groups(
            donors_df,
            subspaces_df if self.keys else broadcast(subspaces_df),
            join_keys,
            "semi",
        )
        projected_df = (
            candidates_df.withColumns(coordinates)
            .dropna(subset=list(coordinates))
            .drop(*self.axes)
        )
        nearest_df = find_nearest_neighbours(
            queries_df,
            projected_df,
            join_keys,
            list(coordinates),
            self.neighbours,
            self.tie_order,
            self.compare_squares,
        )
        means = [
            expr(self._blend(f"donor.{quoted(name)}")).alias(name)
            for name in self.targets
        ]
        return nearest_df.groupBy(*self._point).agg(
            expr("int(count(*)) as n_donors"), struct(*means).alias("_near")
        )

    def _blend(self, value_expr: str) -> str:
        if not self.weighted:
            return f"avg({value_expr})"
        weighted_mean = (
            f"sum(try_divide({value_expr}, distance)) / sum(try_divide(1, distance))"
        )
        return (
            f"coalesce(avg({value_expr}) filter (where distance = 0), {weighted_mean})"
        )
