"""Readings as times and numbers, ready for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.parsing import exact_decimal, local_time_parts, numeric_value
from terroir.operators.quality import FAULT_CODE


def measured(readings: DataFrame) -> DataFrame:
    """``id``, ``site_id``, ``probe_id``, ``unit``, ``event_time``, ``v`` and ``dec`` of every reading with a valid time.

    ``v`` is the measured number, null for other text and for the fault code
    -9999; ``dec`` is the same as a decimal, for exact sums.
    """
    v = numeric_value("soil_value")
    rows = readings.select(
        "id", "site_id", "probe_id", "unit", local_time_parts("local_time")["event_time"].alias("event_time"),
        F.when(v != FAULT_CODE, v).alias("v"), exact_decimal("soil_value").alias("dec"),
    )
    return rows.where(F.col("event_time").isNotNull()).withColumn("dec", F.when(F.col("v").isNotNull(), F.col("dec")))
