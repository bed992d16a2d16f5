"""Column profiling. Each profile returns one row per column and shuffles only partial aggregates."""

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from skyloom.errors import require
from skyloom.functions.basics import column, is_true, is_constant, alias_columns, quoted
from skyloom.operators.distributions import value_counts
from skyloom.operators.reshape import (
    COLUMN_INDEX,
    unpivot_expressions,
    get_columns_of_type,
    aggregate_per_column,
    get_string_columns,
    total,
    with_column_names,
)

# Quantile rank error is at most 1/1000 of the row count; distinct counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14

_MASK_BITS = 60


def count_missing(df: DataFrame) -> DataFrame:
    """Return each column's ``kind`` ('numeric', 'text' or 'time'), ``n_rows``, ``n_missing`` and ``pct_missing``."""
    nulls_df = unpivot_expressions(
        df, [], [f"{quoted(name)} is null" for name in df.columns]
    )
    counts_df = aggregate_per_column(
        nulls_df, [], df.columns, {"n_rows": total("n"), "n_missing": count_if("value")}
    )
    name = col("column_name")
    kind = (
        when(name.isin(get_columns_of_type(df, NumericType)), "numeric")
        .when(name.isin(get_string_columns(df)), "text")
        .otherwise("time")
    )
    pct_missing = expr("try_divide(100d * n_missing, n_rows) as pct_missing")
    return counts_df.select(
        name, kind.alias("kind"), "n_rows", "n_missing", pct_missing
    )


def missing_pattern(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in each row."""
    return concat_ws(",", *[when(isnull(quoted(name)), name) for name in columns])


def compute_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, ``mean``, population ``variance``, range and ``is_constant`` per group and numeric column."""
    aggregates = {
        "n_rows": total("n"),
        "n_values": count("value"),
        "mean": avg("value"),
        "variance": when(is_constant("value"), 0.0).otherwise(var_pop("value")),
        "low": F.min("value"),
        "high": F.max("value"),
        "is_constant": is_true(is_constant("value")),
    }
    return aggregate_per_column(
        unpivot_expressions(df, keys, [f"double({quoted(name)})" for name in columns]),
        keys,
        columns,
        aggregates,
    )


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics of a numeric column. Mean and population standard deviation are 0 if it has no values."""

    n_rows: int
    n_values: int
    mean: float
    deviation: float
    low: float | None
    high: float | None


def describe_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Collect ``compute_moments`` for the whole table, rounding off digits that depend on summation order."""
    stats = {}
    for row in compute_moments(df, [], columns).collect():
        mean, stddev = (
            float(f"{value:.11g}")
            for value in (row.mean or 0.0, math.sqrt(row.variance or 0.0))
        )
        stats[row.column_name] = ColumnStats(
            row.n_rows, row.n_values, mean, stddev, row.low, row.high
        )
    return {name: stats[name] for name in columns}


def count_distinct_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` and exact ``n_distinct`` per group and column. Only ``n_rows`` counts nulls."""
    long_df = unpivot_expressions(
        df, keys, [f"string({quoted(name)})" for name in columns]
    )
    aggregates = {
        "n_rows": total("n"),
        "n_values": expr("sum(if(value is null, 0, n))"),
        "n_distinct": count("value"),
    }
    return aggregate_per_column(
        value_counts(long_df, [*keys, COLUMN_INDEX]), keys, columns, aggregates
    )


def _profile_categorical_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile non-numeric columns. Without keys, detect constant columns by min and max to avoid shuffling values."""
    if keys:
        return count_distinct_values(df, keys, columns).withColumn(
            "is_constant", col("n_distinct") == 1
        )
    temporal_columns = {
        *get_columns_of_type(df, DateType),
        *get_columns_of_type(df, TimestampNTZType),
    }

    def build_profile(name: str) -> Column:
        value = (
            column(name) if name in temporal_columns else column(name).cast("string")
        )
        stats = {
            "column_name": lit(name),
            "n_values": count(value),
            "is_constant": is_true(is_constant(value)),
        }
        return struct(*alias_columns(stats))

    wide_df = df.agg(
        count("*").alias("n_rows"), array(*map(build_profile, columns)).alias("spreads")
    )
    return wide_df.select("n_rows", inline("spreads"))


def spreads(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``variance`` and ``is_constant`` per group for columns of any type.

    A constant column has exactly one distinct value, so an empty column is not constant.
    """
    require(bool(columns), "there are no columns to describe")
    all_numeric_columns = set(get_columns_of_type(df, NumericType))
    profile_dfs = []
    if numeric_columns := [name for name in columns if name in all_numeric_columns]:
        profile_dfs.append(compute_moments(df, keys, numeric_columns))
    if categorical_columns := [
        name for name in columns if name not in all_numeric_columns
    ]:
        profile_dfs.append(
            _profile_categorical_columns(df, keys, categorical_columns).withColumn(
                "variance", lit(None).cast("double")
            )
        )
    output_columns = [
        *keys,
        "column_name",
        "n_rows",
        "n_values",
        "variance",
        "is_constant",
    ]
    return functools.reduce(
        DataFrame.unionByName,
        [profile_df.select(*output_columns) for profile_df in profile_dfs],
    )


def compute_approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and ``approx_distinct`` per column using a mergeable HyperLogLog sketch."""
    hashes_df = unpivot_expressions(
        df,
        [],
        [
            f"if({name} is null, null, xxhash64({name}))"
            for name in map(quoted, columns)
        ],
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS))
    return aggregate_per_column(
        hashes_df,
        [],
        columns,
        {"n_values": count("value"), "approx_distinct": estimate},
    )


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and approximate ``quantiles`` per group and non-empty column using a mergeable sketch."""

    def build_sketch(name: str) -> Column:
        estimates = percentile_approx(
            quoted(name), list(quantiles.values()), QUANTILE_ACCURACY
        )
        return struct(
            *alias_columns({"n_values": count(quoted(name)), "estimates": estimates})
        )

    # Aggregate before unpivoting: with many groups Spark sorts the sketch input, and wide format has far fewer rows.
    wide_df = df.groupBy(*keys).agg(
        array(*map(build_sketch, columns)).alias("sketches")
    )
    long_df = wide_df.select(
        *keys, posexplode("sketches").alias(COLUMN_INDEX, "sketch")
    ).filter("sketch.n_values > 0")
    quantile_exprs = [
        f"sketch.estimates[{index}] as {name}" for index, name in enumerate(quantiles)
    ]
    return with_column_names(
        long_df.selectExpr(*keys, COLUMN_INDEX, "sketch.n_values", *quantile_exprs),
        columns,
    )


def find_duplicate_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find numeric columns that duplicate an earlier column (``same_as``) per group, using null-safe equality.

    Each value gets a bitmask of the columns it equals in its row. A bitwise AND across rows identifies duplicates.
    """
    # Replace nulls with NaN: NaN equals NaN in Spark, and non-nullable comparisons generate far less code.
    fill_exprs = {
        f"_c{index}": coalesce(column(name), lit(math.nan))
        for index, name in enumerate(columns)
    }
    long_df = unpivot_expressions(
        df.select(*keys, *alias_columns(fill_exprs)), [*keys, *fill_exprs], fill_exprs
    )
    masks, lowest_set_bits = [], []
    for start in range(0, len(columns), _MASK_BITS):
        indices = range(start, min(start + _MASK_BITS, len(columns)))
        equality_mask = " | ".join(
            f"if(value = _c{index}, {1 << (index - start)}L, 0L)" for index in indices
        )
        masks.append(expr(f"nullif(bit_and({equality_mask}), 0L) as mask{start}"))
        lowest_set_bits.append(
            expr(f"{start} + bit_count((mask{start} & -mask{start}) - 1)")
        )
    masks_df = long_df.groupBy(*keys, COLUMN_INDEX).agg(
        count("*").alias("n_rows"), *masks
    )
    duplicates_df = masks_df.withColumn("earliest", coalesce(*lowest_set_bits)).filter(
        col("earliest") < col(COLUMN_INDEX)
    )
    same_as = lit(list(columns))[col("earliest")].alias("same_as")
    return with_column_names(
        duplicates_df.select(*keys, COLUMN_INDEX, same_as, "n_rows"), columns
    )
