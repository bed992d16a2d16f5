"""Check which rows are passed to the model-based imputers."""

from pyspark.sql.functions import lit

from skyloom.cleaning.chained import ChainedImputer
from skyloom.cleaning.weather import IMPUTED_MEASURES, WeatherImputer
from skyloom.operators.timeline import DAILY


def test_chained_imputer_transforms_only_incomplete_rows(spark, monkeypatch):
    # Synthetic daily data; the first three rows have leading nulls that interpolation cannot fill.
    daily_df = spark.range(0, 40, 1, 1).selectExpr(
        *(
            "1L as location_id",
            "date_add(date'2020-01-01', int(id)) as datetime",
            "double(id % 7) as windspeed",
        ),
        *("if(id < 1, null, 2d) as precip", "if(id < 2, null, 370d) as winddir"),
        "if(id < 3, null, 5d) as solarradiation",
    )
    counts, transform = [], ChainedImputer.transform
    monkeypatch.setattr(
        ChainedImputer,
        "transform",
        lambda *args: counts.append(args[1].count()) or transform(*args),
    )
    filled = WeatherImputer().fit_transform(
        daily_df, DAILY.sized_for(daily_df), lit(True)
    )
    assert counts == [3, 3]
    assert (
        list(map(tuple, filled.select(*IMPUTED_MEASURES).collect()))
        == [(2.0, 10.0, 5.0)] * 40
    )
