"""Unpivot columns into rows so that a single grouped aggregation can process all columns.

One aggregate per column makes Spark generate code that is too large for the JVM to optimize. Unpivoting before
one small aggregation is several times faster, and the unpivoted rows are never shuffled. They identify their
source column by index, which is cheaper to group by than the name.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from skyloom.functions.basics import alias_columns, quoted
from skyloom.operators.groups import get_top_n_per_group

COLUMN_INDEX = "column_index"


def get_columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of type ``data_type``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the double columns, in schema order."""
    return get_columns_of_type(df, DoubleType)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return get_columns_of_type(df, StringType)


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, without duplicates."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(columns) if name in available]


def unpivot_expressions(
    df: DataFrame, keys: Sequence[str], expressions: Iterable[str]
) -> DataFrame:
    """Unpivot SQL expressions into rows of ``keys``, ``column_index``, ``value`` and a weight ``n`` of 1."""
    # Building the array first keeps codegen enabled for the explode, however wide the table is. The outer
    # variant skips the empty-array check, which would make Spark build each array twice.
    packed_df = df.selectExpr(
        *map(quoted, keys), f"array({', '.join(expressions)}) as _cells"
    )
    return packed_df.selectExpr(
        *map(quoted, keys),
        f"posexplode_outer(_cells) as ({COLUMN_INDEX}, value)",
        "1L as n",
    )


def melt(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to long format, dropping null values."""
    return unpivot_expressions(df, keys, map(quoted, columns)).where(
        "value is not null"
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Replace ``column_index`` with the corresponding column name."""
    named_df = df.withColumn(
        COLUMN_INDEX, lit(list(columns)).cast("array<string>")[col(COLUMN_INDEX)]
    )
    return named_df.withColumnRenamed(COLUMN_INDEX, name)


def aggregate_per_column(
    long_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute ``aggregates`` over unpivoted rows, per group and ``column_name``.

    If ``keys`` is empty, columns with no input rows are also included, with the aggregates of an empty input.
    """
    summary_df = long_df.groupBy(*keys, COLUMN_INDEX).agg(*alias_columns(aggregates))
    if not keys:
        all_indices = expr(
            f"explode(sequence(0, {len(columns) - 1})) as {COLUMN_INDEX}"
        )
        defaults_df = (
            long_df.limit(0)
            .agg(*alias_columns(aggregates))
            .select("*", all_indices, lit(True).alias("_is_blank"))
        )
        combined_df = summary_df.withColumn("_is_blank", lit(False)).unionByName(
            defaults_df
        )
        summary_df = get_top_n_per_group(
            combined_df, [COLUMN_INDEX], ["_is_blank"]
        ).drop("_is_blank")
    return with_column_names(summary_df, columns)


def total(name: str) -> Column:
    """Return an aggregate that sums a count column, defaulting to 0 for empty input."""
    return coalesce(F.sum(name), lit(0))


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as one per trial. Keys not in ``schema`` are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
