"""Measures of association between categorical columns, and between categorical and numeric columns."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
)

from skyloom.functions.basics import column, alias_columns
from skyloom.operators.groups import with_totals
from skyloom.operators.reshape import (
    COLUMN_INDEX,
    melt,
    create_small_dataframe,
    with_column_names,
)
from skyloom.workspace import materialize


def cramers_v(
    df: DataFrame,
    keys: Sequence[str],
    category_cols: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """Compute Pearson's ``chi2`` and ``cramers_v`` for every pair of categorical columns, per group.

    Rows with a null in either column are excluded, and Yates's correction is applied to 2x2 tables. Empty cells
    are never materialized: each contributes its expected count, so their combined contribution is the total
    count minus the expected counts of the non-empty cells.
    """
    pairs = [
        struct(
            *alias_columns(
                {"column_a": lit(a), "column_b": lit(b), "a": column(a), "b": column(b)}
            )
        )
        for a, b in itertools.combinations(category_cols, 2)
    ]
    pair_keys = [*keys, "column_a", "column_b"]
    observed = expr("double(count_if(a is not null and b is not null)) as observed")
    cells = (
        df.select(*keys, inline(array(*pairs)))
        .groupBy(*pair_keys, "a", "b")
        .agg(observed)
    )
    for marginal_keys, total_col in (
        (pair_keys, "n"),
        ([*pair_keys, "a"], "n_a"),
        ([*pair_keys, "b"], "n_b"),
    ):
        cells = with_totals(
            cells, marginal_keys, {total_col: F.sum("observed")}, bounded
        )

    non_empty_filter = "filter (where observed > 0)"
    sums = (
        cells.withColumn("gap", expr("abs(observed - try_divide(n_a * n_b, n))"))
        .groupBy(*pair_keys)
        .agg(
            expr("bigint(max(n)) as n_pairs"),
            expr(f"round(sum(try_divide(observed, n_a)) {non_empty_filter}) as height"),
            expr(f"round(sum(try_divide(observed, n_b)) {non_empty_filter}) as width"),
            expr(
                f"sum(try_divide(gap * gap * n, n_a * n_b)) {non_empty_filter} as of_filled"
            ),
            expr(
                f"try_divide(max(n * n) - sum(n_a * n_b) {non_empty_filter}, max(n)) as of_empty"
            ),
            # All four cells of a 2x2 table have the same absolute deviation from their expected count.
            expr(
                "max(try_divide(pow(greatest(gap - 0.5, 0), 2) * pow(n, 3), n_a * (n - n_a) * n_b * (n - n_b))) "
                f"{non_empty_filter} as corrected"
            ),
        )
    )
    chi2 = """case when least(height, width) = 1 then 0d
                   when height = 2 and width = 2 then corrected
                   else of_filled + of_empty end"""
    v = "sqrt(try_divide(chi2, n_pairs * greatest(least(height, width) - 1, 1)))"
    return sums.withColumn("chi2", expr(chi2)).selectExpr(
        *pair_keys, "n_pairs", "chi2", f"{v} as cramers_v"
    )


def compute_correlation_ratios(
    df: DataFrame, numeric_cols: Sequence[str], category_cols: Sequence[str]
) -> DataFrame:
    """Compute ``eta_squared``, the fraction of each numeric column's variance explained by each categorical column.

    The input is scanned once to compute moments per combination of categories. Everything else is derived from those.
    """
    moments = {
        "n": count("*"),
        "mean": avg("value"),
        "variance": var_pop("value"),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    stats = materialize(
        melt(df, category_cols, numeric_cols)
        .groupBy(*category_cols, COLUMN_INDEX)
        .agg(*alias_columns(moments))
    )
    unpivoted = stats.unpivot(
        [COLUMN_INDEX, *moments], list(category_cols), "category_column", "category"
    )

    pair_keys = [COLUMN_INDEX, "category_column"]
    with_mean = with_totals(
        unpivoted.dropna(subset="category"),
        pair_keys,
        {"overall": expr("sum(n * mean) / sum(n)")},
    )
    category_stats = with_mean.groupBy(*pair_keys, "category").agg(
        expr("sum(n) as n"),
        expr("pow(sum(n * (mean - overall)), 2) / sum(n) as explained"),
        expr("sum(n * (variance + pow(mean - overall, 2))) as squares"),
        expr("min(low) as low"),
        expr("max(high) as high"),
    )
    ratios = category_stats.groupBy(*pair_keys).agg(
        expr("sum(n) as n_pairs"),
        expr("count(*) as n_categories"),
        expr(
            "if(min(low) = max(high), 0d, try_divide(sum(explained), sum(squares))) as eta_squared"
        ),
    )
    pair_rows = [
        dict(zip(pair_keys, values))
        for values in itertools.product(range(len(numeric_cols)), category_cols)
    ]
    pairs = create_small_dataframe(
        df.sparkSession, pair_rows, f"{COLUMN_INDEX} int, category_column string"
    )
    all_ratios = pairs.join(ratios, pair_keys, "left").fillna(
        0, ["n_pairs", "n_categories"]
    )
    return with_column_names(all_ratios, numeric_cols, "numeric_column")


def build_contingency_table(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return observed and ``expected`` counts and marginal totals for every value pair of two categorical columns.

    The marginals are DataFrames, so either column can have any cardinality. Their cross join is the size of the output.
    """
    counts = materialize(
        df.dropna(subset=[col_a, col_b])
        .groupBy(col_a, col_b)
        .agg(count("*").alias("n_rows"))
    )
    total_col_a = f"{col_a}_total"
    total_col_b = f"{col_b}_total"
    totals_a, totals_b = (
        counts.groupBy(name).agg(F.sum("n_rows").alias(f"{name}_total"))
        for name in (col_a, col_b)
    )
    cells = totals_a.crossJoin(totals_b).join(counts, [col_a, col_b], "left")
    grand_total = counts.agg(F.sum("n_rows")).scalar()
    expected = try_divide(
        column(total_col_a).cast("double") * column(total_col_b), grand_total
    )
    table = cells.select(
        col_a, col_b, "n_rows", total_col_a, total_col_b, expected.alias("expected")
    )
    return table.fillna(0, ["n_rows"])
