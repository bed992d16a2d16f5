import pytest
from skyloom.operators.splits import split_label


def test_split_boundaries_are_unaffected_by_floating_point_error(spark):
    indexed_df = spark.range(10).selectExpr("id as row_position", "10L as series_rows")
    labels = [
        row[0]
        for row in indexed_df.select(split_label(0.7, 0.1, embargo_rows=2)).collect()
    ]
    assert labels == ["train"] * 5 + ["embargo"] * 2 + ["val"] + ["test"] * 2
