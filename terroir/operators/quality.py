"""Data-quality reports for the people who run the pipeline.

Both group per site and day with map-side partial aggregation, so they
scale with the input and a busy site is combined in every task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.parsing import local_time_parts, numeric_value
from terroir.functions.units import is_allowed_unit

FAULT_CODE = -9999.0  # value loggers send when a probe reading failed

OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
MICROS_PER_HOUR = 3_600_000_000


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def reading_quality(readings: DataFrame) -> DataFrame:
    """Per site and wall-clock day, the readings that cannot be used and why.

    ``date`` is null for readings whose local time does not parse. Counts:
    all rows, repeated rows (copies of an id already counted), values that
    are not numbers, the fault code -9999, units outside the allowed three
    and usable readings (a time, a number other than the fault code and an
    allowed unit).
    """
    parts = local_time_parts("local_time")
    d = readings.select(
        "site_id", parts["date"].alias("date"), "id", is_allowed_unit("unit").alias("unit_ok"),
        numeric_value("soil_value").alias("v"),
    )
    v_ok = F.col("v").isNotNull()
    unit_ok = F.coalesce(F.col("unit_ok"), F.lit(False))
    return d.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("n_repeated"),
        _count(~v_ok).alias("n_not_numeric"),
        _count(F.col("v") == F.lit(FAULT_CODE)).alias("n_fault_code"),
        _count(~unit_ok).alias("n_unit_not_allowed"),
        _count(F.col("date").isNotNull() & v_ok & (F.col("v") != F.lit(FAULT_CODE)) & unit_ok).alias("n_usable"),
    )


def reading_instant_micros(local_time: Column) -> Column:
    """Microseconds since the epoch (UTC) of a local time with an offset; null without one."""
    offset = F.regexp_extract(local_time, OFFSET_PATTERN, 1)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(offset == "Z", F.lit(0)).when(
        offset != "",
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")),
    )
    return local_time_parts(local_time)["wall_micros"] - minutes.cast("long") * 60_000_000


def late_messages(flat: DataFrame, late_after_hours: float = 1.0, watermark_hours: float = 24.0) -> DataFrame:
    """Per site and reading day, how late messages arrive after their reading.

    ``flat`` is flattened envelopes with ``received_at``. The delay is the
    arrival time minus the reading's instant (its wall clock less its UTC
    offset); readings written without an offset cannot be placed and are
    counted apart. Counts of messages later than ``late_after_hours`` and
    than ``watermark_hours`` (such rows risk being dropped by a stream with
    that watermark), and the largest delay in hours.
    """
    instant = reading_instant_micros(F.col("local_time"))
    delay = (F.unix_micros("received_at") - instant) / F.lit(float(MICROS_PER_HOUR))
    d = flat.select("site_id", local_time_parts("local_time")["date"].alias("date"), delay.alias("delay_h"))
    return d.where(F.col("date").isNotNull()).groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        _count(F.col("delay_h").isNull()).alias("n_without_offset"),
        _count(F.col("delay_h") > F.lit(float(late_after_hours))).alias("n_late"),
        _count(F.col("delay_h") > F.lit(float(watermark_hours))).alias("n_beyond_watermark"),
        F.max("delay_h").alias("max_delay_hours"),
    )
