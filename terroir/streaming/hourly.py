"""Hourly moisture per site, published at once and again whenever late messages change it.

No message is too late, so nothing is kept in stream state. Each micro-batch
stores its moisture readings, partitioned by day, and then works out the days it
touched anew from all readings stored for them. Both writes replace themselves
when a micro-batch is retried. A message delivered again brings the same text,
hence the same day, and is told by its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terroir.functions.parsing import exact_decimal, local_time_parts, numeric_value
from terroir.functions.units import VWC
from terroir.operators.envelope import flatten_envelope
from terroir.operators.metrics import exact_mean
from terroir.operators.quality import FAULT_CODE
from terroir.sources.batches import append_batches, read_batches
from terroir.sources.messages import read_message_stream
from terroir.streaming.common import AVAILABLE_NOW
from terroir.streaming.jobs import stream_id

READINGS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("v", T.DoubleType()), T.StructField("dec", T.DecimalType(38, 12)),
    T.StructField("digest", T.StringType()), T.StructField("day", T.DateType()),
])
HOURS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("n_readings", T.LongType()),
    *[T.StructField(f"{name}_moisture", T.DoubleType()) for name in ("mean", "min", "max")],
])


def moisture_readings(messages: DataFrame) -> DataFrame:
    """Moisture of every message with a site, a valid time and a number that is not the fault code."""
    flat = flatten_envelope(messages.withColumn("digest", F.sha2("value", 256))).where(F.col("unit") == VWC)
    rows = flat.select(
        "site_id", F.date_trunc("hour", local_time_parts("local_time")["event_time"]).cast("timestamp_ntz").alias("hour_start"),
        numeric_value("soil_value").alias("v"), exact_decimal("soil_value").alias("dec"), "digest",
    ).withColumn("day", F.to_date("hour_start"))
    return rows.dropna(subset=["site_id", "hour_start", "v"]).where(F.col("v") != FAULT_CODE)


def hourly_moisture(readings: DataFrame) -> DataFrame:
    """Count, mean, least and greatest moisture per site and hour; equal messages count once."""
    return readings.distinct().groupBy("site_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n_readings"), exact_mean(F.col("v"), F.col("dec")).alias("mean_moisture"),
        F.min("v").alias("min_moisture"), F.max("v").alias("max_moisture"),
    )


def read_hourly_moisture(spark: SparkSession, table: str) -> DataFrame:
    """The published hours, each once, as of the last finished micro-batch."""
    return read_batches(spark, f"{table}/hours", HOURS_SCHEMA)


def start_hourly_moisture(
    spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
    pattern: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hours stored at ``table`` up to date with a message stream."""
    query: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        if not query:
            query.append(stream_id(spark, checkpoint))
        new = moisture_readings(batch).persist()
        try:
            append_batches(new, f"{table}/readings", f"{query[0]}-{epoch:09d}", partition_by=("day",))
            days = [row["day"] for row in new.select("day").distinct().collect()]  # bounded by the calendar
        finally:
            new.unpersist()
        if days:
            stored = read_batches(spark, f"{table}/readings", READINGS_SCHEMA).where(F.col("day").isin(days))
            day = F.date_format("hour_start", "yyyy-MM-dd")
            append_batches(hourly_moisture(stored), f"{table}/hours", day)

    stream = read_message_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files, file_pattern=pattern)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
