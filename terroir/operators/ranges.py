"""The usual range of soil moisture, from summaries that can be stored and merged.

A summary holds a quantile sketch (KLL) of one site's moisture in one month. It
has a bounded size whatever the number of readings, and merging the summaries
of several uploads gives the quantiles of all their readings, whose ranks are
off by well under one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.units import VWC
from terroir.operators.values import measured
from terroir.sources.batches import append_batches, read_batches

SKETCH_SIZE = 1000  # ranks are off by about 0.3 %
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SUMMARY_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("n_readings", T.LongType()), T.StructField("sketch", T.BinaryType()),
])


def summarise_moisture(readings: DataFrame) -> DataFrame:
    """One summary per site and month of the moisture readings with a site, a time and a number.

    Readings are sketched in every task first, so a busy site ships one
    sketch per task and month.
    """
    rows = measured(readings).where((F.col("unit") == VWC) & F.col("site_id").isNotNull() & F.col("v").isNotNull())
    month = F.trunc("event_time", "month").alias("month")
    return rows.groupBy("site_id", month).agg(
        F.count(F.lit(1)).alias("n_readings"), F.kll_sketch_agg_double("v", SKETCH_SIZE).alias("sketch")
    )


def add_upload(readings: DataFrame, store: str, upload_id: str) -> None:
    """Store the summaries of one upload; the same id again replaces them."""
    append_batches(summarise_moisture(readings), store, upload_id)


def usual_moisture_range(spark: SparkSession, store: str) -> DataFrame:
    """Per site and month, the number of readings and the 10th, 50th and 90th percentile of moisture.

    Reads the stored summaries alone.
    """
    merged = read_batches(spark, store, SUMMARY_SCHEMA).groupBy("site_id", "month").agg(
        F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    shares = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.select("site_id", "month", "n_readings", *shares)
