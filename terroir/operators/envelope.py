"""The JSON envelope between ingest and transform.

A message is ``{"sensor_data": {...}, "weather_data": {...}}``: the nine
reading fields plus wall-clock ``date`` and ``time``, and the day's weather
response (or null). Ingest encodes it; the transform parses it against a
fixed schema, flattens it and unwraps the one-day weather arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.parsing import calendar_date, is_whole_object, json_values, local_time_parts
from terroir.schemas import (
    FLAT_COLUMNS,
    FULL_ENVELOPE_SCHEMA,
    SENSOR_FIELDS,
    TRANSFORM_DAILY,
    TRANSFORM_ENVELOPE_SCHEMA,
    WEATHER_DAILY,
    WEATHER_META,
)

_TO_JSON = {"ignoreNullFields": "false"}


def split_local_time(readings: DataFrame, column: str = "local_time") -> DataFrame:
    """Add wall-clock ``date``, ``time`` and ``event_time`` from ISO local time.

    The UTC offset is ignored, never applied: ``00:30+11:00`` stays on its
    own date. Invalid or null times give nulls and the row is kept.
    """
    parts = local_time_parts(column)
    return readings.withColumns(
        {"date": parts["date"], "time": parts["time"], "event_time": parts["event_time"]}
    )


def encode_envelope(enriched: DataFrame) -> DataFrame:
    """Nest each reading and its weather into one JSON envelope (``value``).

    ``enriched`` holds the nine reading columns, ``date`` and ``time`` and
    the weather response's members as flat columns (``latitude`` ...,
    ``daily_units_X``, ``daily_X``), all null when the day has no weather.
    Nulls are written explicitly.
    """
    daily = [n for n, _ in WEATHER_DAILY]
    weather = F.struct(
        *[F.col(n) for n, _ in WEATHER_META],
        F.struct(*[F.col(f"daily_units_{n}").alias(n) for n in daily]).alias("daily_units"),
        F.struct(*[F.col(f"daily_{n}").alias(n) for n in daily]).alias("daily"),
    )
    has_weather = F.col("__has_weather") if "__has_weather" in enriched.columns else F.lit(True)
    envelope = F.struct(
        F.struct(*[F.col(c) for c in SENSOR_FIELDS]).alias("sensor_data"),
        F.when(has_weather, weather).alias("weather_data"),
    )
    return enriched.select(F.to_json(envelope, _TO_JSON).alias("value"))


def parse_envelope(messages: DataFrame, full: bool = False) -> DataFrame:
    """Parse each message against the fixed envelope schema.

    Members outside the schema are dropped (unless ``full``), missing members
    and JSON nulls are null, and a JSON number in a text field becomes text
    as the JSON reader renders it (``16.5``, ``1545``). A value that is not a
    JSON object gives null fields and is kept in ``_corrupt_record``; a null
    value gives nulls throughout.
    """
    schema = FULL_ENVELOPE_SCHEMA if full else TRANSFORM_ENVELOPE_SCHEMA
    daily = [n for n, _ in WEATHER_DAILY] if full else TRANSFORM_DAILY
    parsed = messages.withColumn("__found", json_values("value", schema))
    parsed = parsed.withColumn("__env", F.when(is_whole_object("__found", "value"), F.get("__found", F.lit(0))))
    env = F.col("__env")
    w = env["weather_data"]
    cols = (
        [env["sensor_data"][c].alias(c) for c in SENSOR_FIELDS]
        + [w[n].alias(n) for n, _ in WEATHER_META]
        + [w["daily_units"][n].alias(f"daily_units_{n}") for n in daily]
        + [w["daily"][n].alias(f"daily_{n}") for n in daily]
    )
    keep = [c for c in ("received_at",) if c in messages.columns]
    return parsed.select(*keep, *cols, F.when(env.isNull(), F.col("value")).alias("_corrupt_record"))


def flatten_envelope(messages: DataFrame, full: bool = False) -> DataFrame:
    """Plain columns of the messages whose value is a JSON object.

    Other messages (malformed, empty or null values) are left out. Reading
    fields come first with ``site_id`` and ``local_time`` leading, then the
    weather metadata, unit labels and the daily arrays unchanged, and last the
    messages' ``received_at`` and ``digest``, if they have them.
    """
    daily = [n for n, _ in WEATHER_DAILY] if full else TRANSFORM_DAILY
    schema = FULL_ENVELOPE_SCHEMA if full else TRANSFORM_ENVELOPE_SCHEMA
    keep = [F.col(c) for c in ("received_at", "digest") if c in messages.columns]
    # Exploding the one object of a message drops all other messages, so that
    # each value is parsed once.
    found = messages.select(*keep, "value", json_values("value", schema).alias("__found"))
    only = F.when(is_whole_object("__found", "value"), F.slice("__found", 1, 1))
    parsed = found.select(*keep, F.explode(only).alias("__env"))
    env = F.col("__env")
    w = env["weather_data"]
    cols = (
        [env["sensor_data"][c].alias(c) for c in FLAT_COLUMNS[:11]]
        + [w[n].alias(n) for n, _ in WEATHER_META]
        + [w["daily_units"][n].alias(f"daily_units_{n}") for n in daily]
        + [w["daily"][n].alias(f"daily_{n}") for n in daily]
    )
    return parsed.where(env.isNotNull()).select(*cols, *keep)


def daily_scalars(flat: DataFrame) -> DataFrame:
    """Unwrap the one-day weather arrays to numbers.

    Each value is the array's first element, null when the array is null or
    empty or the element is null. ``daily_time`` becomes compact JSON text
    such as ``["2024-03-05"]``.
    """
    return flat.withColumns(
        {
            "daily_time": F.to_json(F.col("daily_time")),
            **{
                f"daily_{n}": F.try_element_at(F.col(f"daily_{n}"), F.lit(1))
                for n in TRANSFORM_DAILY[1:]
            },
        }
    )


def parse_date(flat: DataFrame, column: str = "date", out: str = "date_value") -> DataFrame:
    """Read ``yyyy-MM-dd`` text as a DATE; null when it is not a real day."""
    return flat.withColumn(out, calendar_date(column))
