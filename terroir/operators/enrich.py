"""Attach the day's weather to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions import metrics as m
from terroir.functions.parsing import calendar_date
from terroir.operators.envelope import daily_scalars, split_local_time
from terroir.operators.metrics import total_over
from terroir.schemas import TRANSFORM_DAILY, weather_column_names


def enrich_with_weather(readings: DataFrame, dimension: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left-join each reading to the weather of its wall-clock date.

    Readings get ``date``, ``time`` and ``event_time`` from their local time
    when they lack them. The match is on equal date text, with no time-zone
    shift; a null date or a date missing from the dimension gives null
    weather, and the row count never changes (the dimension has one row per
    date).
    """
    r = readings if "date" in readings.columns else split_local_time(readings)
    wanted = columns or [c for c in dimension.columns if c != "date"]
    dim = dimension.select("date", *wanted, F.lit(True).alias("__has_weather"))
    return r.join(dim, "date", "left").withColumn(
        "__has_weather", F.coalesce(F.col("__has_weather"), F.lit(False))
    )


def complete_weather(
    rows: DataFrame, answers: DataFrame, base_temperature: float = m.BASE_TEMPERATURE, clamp_gdd: bool = False
) -> DataFrame:
    """Fill in the weather of sensor rows that have a date but no weather at all.

    ``answers`` has one row per date with the members of the archive's
    response (``latest_weather``). Rows with any weather keep theirs, and rows
    whose date has no answer stay as they are. Growing degree days follow on
    the completed rows, and the rain and ET0 totals of each site and instant on
    all rows, as other readings of the instant may have been completed.
    """
    names = weather_column_names(TRANSFORM_DAILY)
    found = daily_scalars(answers).select(calendar_date("date").alias("date"), F.struct(*names).alias("__answer"))
    joined = rows.join(found.where(F.col("date").isNotNull()), "date", "left")
    lacks = F.coalesce(*[F.col(name).cast("string") for name in names]).isNull() & F.col("__answer").isNotNull()
    joined = joined.withColumn("__lacks", lacks)
    filled = {name: F.when(F.col("__lacks"), F.col("__answer")[name]).otherwise(F.col(name)) for name in names}
    degree_days = m.growing_degree_days(F.col("daily_temperature_2m_mean"), base_temperature, clamp_gdd)
    done = joined.withColumns(filled).withColumn("GDD", F.when(F.col("__lacks"), degree_days).otherwise(F.col("GDD")))

    # Rows without a site or time have no totals; their ids spread them over the tasks.
    keyed = F.col("site_id").isNotNull() & F.col("local_time").isNotNull()
    instant = Window.partitionBy("site_id", "local_time", F.when(~keyed, F.xxhash64("id", "soil_value")))
    totals = {
        "cumulative_evapotranspiration": F.when(keyed, total_over("daily_et0_fao_evapotranspiration", instant)),
        "cumulative_rainfall": F.when(keyed, total_over("daily_precipitation_sum", instant)),
    }
    return done.withColumns(totals).select(*rows.columns)
