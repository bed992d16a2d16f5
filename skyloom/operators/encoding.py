"""Categorical feature encoding: label encoding, one-hot encoding and seasonal interactions."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    lit,
    month,
    regexp_replace,
    struct,
    when,
)

from skyloom.errors import require
from skyloom.functions.basics import column, alias_columns
from skyloom.functions.calendar import day_of_year_features
from skyloom.operators.fitted import Step, learned
from skyloom.operators.groups import join_skewed_groups, with_row_number, with_totals
from skyloom.workspace import materialize

MAX_ONE_HOT_COLUMNS = 5_000
UNSEEN_INDEX = -1

_INVALID_CHAR_PATTERN = "[^0-9a-zA-Z_]"


def sanitize_name(name: str) -> str:
    """Replace each character other than an ASCII letter, digit or underscore with an underscore."""
    return re.sub(_INVALID_CHAR_PATTERN, "_", name)


def make_unique_names(names: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or ``reserved`` name, ignoring case as Spark does."""
    used = {name.lower() for name in reserved}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result


@dataclass
class LabelEncoder(Step):
    """Maps the training categories to indices in code point order with null last. Supports any cardinality."""

    label: str
    codes: DataFrame = learned()

    def fit(self, train_df: DataFrame) -> Self:
        """Learn the category-to-index mapping."""
        categories = train_df.select(column(self.label)).distinct()
        indexed = with_row_number(
            categories, [], [column(self.label).asc_nulls_last()], first=0
        )
        self.codes = materialize(
            indexed.select(
                column(self.label), col("place").cast("int").alias("label_code")
            )
        )
        return self

    def transform(self, df: DataFrame, output_col: str = "label_code") -> DataFrame:
        """Add each row's zero-based category index, or ``UNSEEN_INDEX`` for categories not seen in training."""
        self.require_fitted()
        codes = self.codes.withColumnRenamed("label_code", output_col)
        return join_skewed_groups(df, codes, [self.label], "left").fillna(
            UNSEEN_INDEX, output_col
        )

    def with_dummy_names(self, df: DataFrame) -> DataFrame:
        """Add the category index, a sanitized ``dummy_name`` (null for the first category) and a name collision flag."""
        self.require_fitted()
        raw_name = concat(
            lit(f"{self.label}_"), coalesce(column(self.label), lit("nan"))
        )
        sanitized_name = regexp_replace(raw_name, _INVALID_CHAR_PATTERN, "_")
        names = self.codes.withColumn(
            "dummy_name", when(col("label_code") > 0, sanitized_name)
        )
        lookup = with_totals(names, ["dummy_name"], {"name_clash": count("*") > 1})
        return join_skewed_groups(df, lookup, [self.label], "left").fillna(
            {"label_code": UNSEEN_INDEX, "name_clash": False}
        )


@dataclass
class OneHotCategoryEncoder(Step):
    """One-hot encodes the training categories in code point order with null last.

    To limit table width, fitting fails above ``max_columns`` categories. ``LabelEncoder`` has no such limit.
    """

    label: str
    drop_first: bool = False
    max_columns: int = MAX_ONE_HOT_COLUMNS
    categories: list[str | None] = learned()

    def fit(self, train_df: DataFrame) -> Self:
        """Learn the categories."""
        values = [
            row[0]
            for row in train_df.select(column(self.label))
            .distinct()
            .limit(self.max_columns + 1)
            .collect()
        ]
        require(
            len(values) <= self.max_columns,
            f"{self.label} would need over {self.max_columns} one-hot columns",
        )
        self.categories = sorted(values, key=lambda value: (value is None, value))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one uniquely named 0/1 indicator column per category."""
        indicators = self._flags()
        names = [
            sanitize_name(f"{self.label}_{'nan' if value is None else value}")
            for value in indicators
        ]
        return df.withColumns(
            dict(zip(make_unique_names(names, df.columns), indicators.values()))
        )

    def with_one_hot_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the indicators from ``transform`` as a single array column."""
        return df.withColumn(
            output_col, array(*self._flags().values()).cast("array<int>")
        )

    def _flags(self) -> dict[str | None, Column]:
        self.require_fitted()
        return {
            value: column(self.label).eqNullSafe(value).cast("int")
            for value in self.categories[self.drop_first :]
        }


def season_interactions(category_col: str, time_col: str) -> Column:
    """Generate sparse feature crosses of a categorical column with the month and annual cycle, one row per ``term``."""
    terms = {"month": (format_string("month=%d", month(time_col)), lit(1.0))}
    terms |= {
        term: (lit(term), value)
        for term, value in day_of_year_features("doy", time_col).items()
    }
    entries = [
        {
            "term": lit(term),
            "feature_name": concat(category_col, lit("|"), suffix),
            "feature_value": value,
        }
        for term, (suffix, value) in terms.items()
    ]
    return inline(array(*[struct(*alias_columns(entry)) for entry in entries]))
