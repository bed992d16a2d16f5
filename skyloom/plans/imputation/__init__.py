"""Jobs that impute missing values, using a method suited to each measure."""

from skyloom.plans.imputation.forests import (
    chained_imputation,
    impute_precipitation,
    impute_solar_by_elevation,
)
from skyloom.plans.imputation.neighbours import (
    impute_gust_from_neighbours,
    impute_wind_direction,
)
from skyloom.plans.imputation.rules import (
    impute_solar_night_cloud,
    regular_grid_interpolation,
)

__all__ = [
    "chained_imputation",
    "impute_gust_from_neighbours",
    "impute_precipitation",
    "impute_solar_by_elevation",
    "impute_solar_night_cloud",
    "impute_wind_direction",
    "regular_grid_interpolation",
]
