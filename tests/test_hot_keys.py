"""Lookup joins skewed by a hot key are split across multiple tasks."""

import pytest
from pyspark.sql.functions import col

from skyloom.cleaning.donors import NearestNeighborImputer
from skyloom.operators.timeline import Timeline
from skyloom.workspace import materialize

DAYS = Timeline("day", block_steps=None)


@pytest.fixture
def mostly_one(crowded):
    return crowded.range(0, 8000, 1, 8).selectExpr(
        "id", "if(id % 40 = 0, id div 40, 1) as location_id"
    )


@pytest.fixture
def days(crowded):
    columns = (
        "id % 200 as location_id",
        "date'2024-01-01' + int(id div 200) as datetime",
        "sin(id) as temp",
    )
    return crowded.range(1000).selectExpr(*columns)


@pytest.fixture
def probes(mostly_one):
    probes_df = mostly_one.selectExpr(
        "*", "date'2024-01-05' as start", "date'2030-01-01' as end"
    )
    return materialize(
        probes_df.selectExpr(
            "*", "date'2024-01-01' as first_time", "start as last_time"
        )
    )


def test_nearest_neighbor_imputer_splits_skewed_join(mostly_one, days, split_joins):
    imputer = NearestNeighborImputer(["gust"], ["temp"]).fit(
        days.withColumn("gust", col("temp"))
    )
    recipients = mostly_one.selectExpr(
        "id", "double(location_id) as temp", "double(null) as gust"
    )
    assert "LeftOuter" in split_joins(imputer.estimate(recipients))
