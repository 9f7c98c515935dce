"""Declared schemas of the inputs, the message envelope and the sensor table."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

# The nine fields of one probe reading, all text as the loggers send them.
READING_COLUMNS = [
    "local_time",
    "site_name",
    "site_id",
    "id",
    "probe_id",
    "probe_measure",
    "soil_value",
    "unit",
    "json_featuretype",
]

READINGS_SCHEMA = T.StructType([T.StructField(c, S, True) for c in READING_COLUMNS])

# Reading fields plus the wall-clock date and time added at ingest.
SENSOR_FIELDS = READING_COLUMNS + ["date", "time"]

# The weather response: seven metadata members, then unit labels and
# one-element daily arrays.
WEATHER_META = [
    ("latitude", D),
    ("longitude", D),
    ("generationtime_ms", D),
    ("utc_offset_seconds", T.IntegerType()),
    ("timezone", S),
    ("timezone_abbreviation", S),
    ("elevation", D),
]

# Daily variables the archive returns, with their array element types.
WEATHER_DAILY = [
    ("time", S),
    ("weather_code", T.IntegerType()),
    ("temperature_2m_mean", D),
    ("precipitation_sum", D),
    ("wind_speed_10m_max", D),
    ("et0_fao_evapotranspiration", D),
]

# The subset of daily variables the transform keeps.
TRANSFORM_DAILY = ["time", "temperature_2m_mean", "precipitation_sum", "et0_fao_evapotranspiration"]


def weather_schema(daily_names: list[str] | None = None) -> T.StructType:
    """Schema of a weather response body, restricted to ``daily_names``."""
    names = [n for n, _ in WEATHER_DAILY] if daily_names is None else daily_names
    types = dict(WEATHER_DAILY)
    return T.StructType(
        [T.StructField(n, t, True) for n, t in WEATHER_META]
        + [
            T.StructField("daily_units", T.StructType([T.StructField(n, S, True) for n in names]), True),
            T.StructField(
                "daily",
                T.StructType([T.StructField(n, T.ArrayType(types[n], True), True) for n in names]),
                True,
            ),
        ]
    )


FULL_WEATHER_SCHEMA = weather_schema()
TRANSFORM_WEATHER_SCHEMA = weather_schema(TRANSFORM_DAILY)


def envelope_schema(weather: T.StructType) -> T.StructType:
    """Schema of one message: ``{"sensor_data": {...}, "weather_data": {...}}``."""
    return T.StructType(
        [
            T.StructField("sensor_data", T.StructType([T.StructField(c, S, True) for c in SENSOR_FIELDS]), True),
            T.StructField("weather_data", weather, True),
        ]
    )


# What the transform parses: unknown members (weather code, wind speed) drop out.
TRANSFORM_ENVELOPE_SCHEMA = envelope_schema(TRANSFORM_WEATHER_SCHEMA)
# What the ingest writes: every member of the archive's response.
FULL_ENVELOPE_SCHEMA = envelope_schema(FULL_WEATHER_SCHEMA)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("topic", S, True),
        T.StructField("value", S, True),
    ]
)

WEATHER_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("date", S, True),
        T.StructField("latitude", D, True),
        T.StructField("longitude", D, True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", S, True),
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("route", S, True),
        T.StructField("site_id", S, True),
        T.StructField("probe_id", S, True),
        T.StructField("date", S, True),
        T.StructField("start_date", S, True),
        T.StructField("end_date", S, True),
        T.StructField("unit", S, True),
    ]
)


def weather_column_names(daily_names: list[str]) -> list[str]:
    """Flat names of the weather members: metadata, daily_units_X, daily_X."""
    return (
        [n for n, _ in WEATHER_META]
        + [f"daily_units_{n}" for n in daily_names]
        + [f"daily_{n}" for n in daily_names]
    )


# The flattened envelope: join keys first, as the sensor table orders them.
FLAT_COLUMNS = (
    ["site_id", "local_time", "site_name", "id", "probe_id", "probe_measure", "soil_value", "unit",
     "json_featuretype", "date", "time"]
    + weather_column_names(TRANSFORM_DAILY)
)

ROW_METRICS = [
    "soil_moisture_content",
    "soil_salinity",
    "soil_moisture_deficit",
    "GDD",
    "water_stress_index",
    "soil_moisture_depletion_rate",
]
GROUP_METRICS = ["average_soil_moisture_content", "cumulative_evapotranspiration", "cumulative_rainfall"]

# The 35 columns of the stored sensor table, in order.
SENSOR_TABLE_COLUMNS = FLAT_COLUMNS + ROW_METRICS + GROUP_METRICS

SENSOR_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, S, True) for c in FLAT_COLUMNS[:9]]
    + [T.StructField("date", T.DateType(), True), T.StructField("time", S, True)]
    + [T.StructField(n, t, True) for n, t in WEATHER_META]
    + [T.StructField(f"daily_units_{n}", S, True) for n in TRANSFORM_DAILY]
    + [T.StructField("daily_time", S, True)]
    + [T.StructField(f"daily_{n}", D, True) for n in TRANSFORM_DAILY[1:]]
    + [T.StructField(c, D, True) for c in ROW_METRICS + GROUP_METRICS]
)
