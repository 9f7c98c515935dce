"""Fixed event-time windows over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.parsing import exact_decimal, local_time_parts, numeric_value
from terroir.operators.metrics import exact_mean

DEFAULT_LENGTH = "1 second"


def tumbling_windows(readings: DataFrame, length: str = DEFAULT_LENGTH) -> DataFrame:
    """Count and mean value per site and unit in fixed wall-clock windows.

    Windows are half-open and aligned to whole multiples of ``length`` since
    1970-01-01 00:00 on the readings' wall clock; rows whose local time does
    not parse are left out. Null sites or units form their own groups.
    """
    parts = local_time_parts("local_time")
    d = readings.select(
        parts["event_time"].alias("event_time"), "site_id", "unit",
        numeric_value("soil_value").alias("v"), exact_decimal("soil_value").alias("dec"),
    ).where(F.col("event_time").isNotNull())
    g = d.groupBy(F.window("event_time", length).alias("w"), "site_id", "unit").agg(
        F.count(F.lit(1)).alias("n_readings"), exact_mean(F.col("v"), F.col("dec")).alias("mean_value")
    )
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "site_id", "unit", "n_readings", "mean_value",
    )
