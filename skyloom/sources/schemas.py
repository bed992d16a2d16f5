"""Column names and types of the weather tables."""

from collections.abc import Mapping

# Hourly and daily measures, in the order the provider reports them.
HOURLY_MEASURES = tuple(
    "temp feelslike dew humidity precip precipprob snow snowdepth windgust windspeed winddir "
    "sealevelpressure cloudcover visibility solarradiation solarenergy uvindex severerisk".split()
)
DAILY_MEASURES = tuple(
    "temp tempmax tempmin feelslike feelslikemax feelslikemin dew humidity precip precipprob precipcover "
    "snow snowdepth windgust windspeed winddir sealevelpressure cloudcover visibility solarradiation "
    "solarenergy uvindex severerisk".split()
)

_PRECIPTYPE_INDEX = HOURLY_MEASURES.index("snow")

HOURLY_VALUE_TYPES = {
    **dict.fromkeys(HOURLY_MEASURES[:_PRECIPTYPE_INDEX], "double"),
    "preciptype": "string",
    **dict.fromkeys(HOURLY_MEASURES[_PRECIPTYPE_INDEX:], "double"),
    **dict.fromkeys(("conditions", "icon", "stations"), "string"),
}
DAILY_VALUE_TYPES = {
    **dict.fromkeys(DAILY_MEASURES, "double"),
    **dict.fromkeys(("sunrise", "sunset"), "timestamp_ntz"),
    "moonphase": "double",
    **dict.fromkeys(("conditions", "description", "icon", "stations"), "string"),
}

_PULL_METADATA_TYPES = {
    "location_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "name": "string",
}

# Schemas of the tables that can also be supplied as CSV.
TABLE_SCHEMAS = {
    "hourly_obs": {
        **_PULL_METADATA_TYPES,
        "datetime": "timestamp_ntz",
        **HOURLY_VALUE_TYPES,
    },
    "daily_obs": {**_PULL_METADATA_TYPES, "datetime": "date", **DAILY_VALUE_TYPES},
    "locations": {"location_id": "bigint", "latitude": "double", "longitude": "double"},
}

PULL_TYPES = {
    "pull_id": "bigint",
    "location_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
