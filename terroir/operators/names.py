"""Which name a site bore from when to when, kept up to date upload by upload.

Two tables are stored. ``instants`` holds what every upload says: the name at
each instant of a site. ``history`` holds the periods, one replaceable batch
per site. An upload adds its instants and rewrites the periods of its own
sites only, so a late one corrects periods that are already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.parsing import local_time_parts
from terroir.session import shared_dir
from terroir.sources.batches import append_batches, read_batches

INSTANTS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("site_name", T.StringType()),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("site_name", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
])


def _one_name(named: DataFrame) -> DataFrame:
    """One row per site and instant; of several names the last in code point order counts."""
    return named.groupBy("site_id", "event_time").agg(F.max("site_name").alias("site_name"))


def named_instants(readings: DataFrame) -> DataFrame:
    """The name of each site at each instant; readings without site, name or valid time are left out."""
    event_time = local_time_parts("local_time")["event_time"].alias("event_time")
    return _one_name(readings.select("site_id", event_time, "site_name").dropna())


def name_periods(instants: DataFrame) -> DataFrame:
    """One row per site and longest run of instants with the same name.

    ``valid_to`` is the start of the site's next period, null for the current
    name. Runs are found within each day first, so that a busy site's instants
    are spread over tasks; only the first of every run goes on.
    """
    days = Window.partitionBy("site_id", F.to_date("event_time")).orderBy("event_time")
    sites = Window.partitionBy("site_id").orderBy("event_time")
    starts = _one_name(instants)
    for window in (days, sites):
        starts = starts.withColumn("before", F.lag("site_name").over(window))
        starts = starts.where(~F.col("site_name").eqNullSafe(F.col("before"))).drop("before")
    return starts.select(
        "site_id", "site_name", F.col("event_time").alias("valid_from"), F.lead("event_time").over(sites).alias("valid_to")
    )


def add_upload(readings: DataFrame, store: str, upload_id: str) -> None:
    """Store the names in one upload and correct the periods of its sites.

    Uploads may come in any order. Adding one again under its id changes
    nothing, and completes an attempt that broke off. Add one at a time.
    """
    spark = readings.sparkSession
    shared_dir(spark)  # makes sure that there is a folder for checkpoints
    new = named_instants(readings).checkpoint()
    append_batches(new, f"{store}/instants", upload_id)
    known = read_batches(spark, f"{store}/instants", INSTANTS_SCHEMA)
    periods = name_periods(known.join(new.select("site_id").distinct(), "site_id", "left_semi"))
    append_batches(periods.checkpoint(), f"{store}/history", F.col("site_id"))


def site_name_history(spark: SparkSession, store: str) -> DataFrame:
    """``site_id``, ``site_name``, ``valid_from`` and ``valid_to`` as stored."""
    return read_batches(spark, f"{store}/history", HISTORY_SCHEMA)
