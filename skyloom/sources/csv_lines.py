"""Line-by-line parsing of daily CSV exports, so that a malformed line never fails the whole file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from skyloom.functions import parsing
from skyloom.functions.basics import alias_columns
from skyloom.sources.schemas import TABLE_SCHEMAS, to_ddl

# The fields of an export, in order.
EXPORT_FIELDS = tuple(
    "datetime temp dew humidity precip precipcover windspeed winddir sealevelpressure cloudcover "
    "solarradiation sunrise sunset conditions".split()
)

_PARSERS = {
    "date": parsing.iso_date,
    "double": parsing.number,
    "timestamp_ntz": parsing.iso_timestamp,
    "string": lambda text: text,
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``status``, the typed fields and ``n_coerced``, dropping headers and empty lines.

    The status is 'bad_shape' for a wrong field count, 'bad_date' for a missing or invalid date, and 'ok' otherwise.
    Only 'ok' lines have values; ``n_coerced`` counts their non-empty fields that failed to parse and became null.
    """
    cleaned_line = regexp_replace("line", r"\A\x{FEFF}|\r\z", "")
    records_df = lines.withColumn("_text", cleaned_line).filter(
        ~col("_text").rlike(r'\A(("?)datetime\2(,|\z)|\z)')
    )

    delimiter_count = regexp_count(regexp_replace("_text", r'"[^"]*"', ""), lit(","))
    raw_fields = from_csv(
        "_text", to_ddl(dict.fromkeys(EXPORT_FIELDS, "string")), {"escape": '"'}
    )
    parsed_df = records_df.withColumn(
        "_fields", when(delimiter_count == len(EXPORT_FIELDS) - 1, raw_fields)
    )
    status = (
        when(isnull("_fields"), "bad_shape")
        .when(isnull(parsing.iso_date(col("_fields.datetime"))), "bad_date")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumn("status", status).withColumn(
        "_fields", expr("if(status = 'ok', _fields, null)")
    )

    column_types = TABLE_SCHEMAS["daily_obs"]
    typed_columns = {
        name: _PARSERS[column_types[name]](col(f"_fields.{name}"))
        for name in EXPORT_FIELDS
    }
    n_coerced_sql = " + ".join(
        f"int(_fields.{name} is not null and {name} is null)" for name in EXPORT_FIELDS
    )
    return (
        validated_df.select("*", *alias_columns(typed_columns))
        .withColumn("n_coerced", expr(n_coerced_sql))
        .drop("_text", "_fields")
    )
