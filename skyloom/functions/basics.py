"""Column helpers with explicit null handling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def double_array(col_names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in col_names)})"
    ).cast("array<double>")


def has_no_nulls(array_col: ColumnOrName) -> Column:
    """Check that an array of finite doubles contains no nulls."""
    # Unlike ``forall``, ``array_contains`` supports codegen. With no match, it returns null iff an element is null.
    return isnotnull(array_contains(array_col, float("nan")))


def lookup(mapping: Mapping[str, str | float | None], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    return coalesce(
        *[
            when(column(key) == map_key, lit(value))
            for map_key, value in mapping.items()
        ]
    )


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return is_true(F.abs(column(value)) < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def clamp(
    value: ColumnOrName, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clamp the value to ``[lower, upper]``. Null values stay null and null bounds are ignored."""
    value = column(value)
    return when(isnotnull(value), least(greatest(value, lit(lower)), lit(upper)))


def is_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check whether all non-null values are equal. Returns null if there are none."""
    return F.min(column(value)) == F.max(column(value))
