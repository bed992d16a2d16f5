"""Model registry: numbered versions of a daily forecaster, and where each is deployed."""

import functools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyloom.errors import SkyloomError
from skyloom.models.forecaster import Forecaster
from skyloom.operators.groups import join_skewed_groups
from skyloom.sources.files import write_json_file

log = logging.getLogger(__name__)

MODEL_VERSION_COLUMN = "version"


def predict_by_version(
    df: DataFrame, forecasters: Mapping[int | None, Forecaster], *keep_cols: str
) -> DataFrame:
    """Run ``Forecaster.predict`` on a materialized DataFrame, using the forecaster for each row's ``version``."""
    predictions = [
        model.predict(
            df.filter(col(MODEL_VERSION_COLUMN).eqNullSafe(version)), *keep_cols
        )
        for version, model in forecasters.items()
    ]
    return functools.reduce(DataFrame.unionByName, predictions)
