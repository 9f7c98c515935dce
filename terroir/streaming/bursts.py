"""Bursts of messages: when each site's logger was connected, and what it sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terroir.functions.parsing import local_time_parts
from terroir.operators.envelope import flatten_envelope
from terroir.sources.messages import read_message_stream
from terroir.streaming.common import start_file_sink, start_with_state_partitions

GAP = "10 minutes"


def upload_bursts(messages: DataFrame, gap: str = GAP, watermark: str = "1 day") -> DataFrame:
    """One row per site and burst, a run of messages that each arrive within ``gap`` of the last.

    On a stream a burst is given once, when the watermark has passed its end.
    Messages without a site, or that are not JSON objects, are left out;
    redelivered ones count again. ``oldest_reading`` and ``newest_reading``
    are null when no reading of the burst has a valid time.
    """
    rows = flatten_envelope(messages).where(F.col("site_id").isNotNull()).select(
        "site_id", "received_at", local_time_parts("local_time")["event_time"].alias("event_time")
    )
    bursts = rows.withWatermark("received_at", watermark).groupBy("site_id", F.session_window("received_at", gap)).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("event_time").alias("oldest_reading"), F.max("event_time").alias("newest_reading"),
    )
    return bursts.drop("session_window")


def start_upload_bursts(
    spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet",
    pattern: str | None = None, max_files: int | None = None, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append closed bursts to a Parquet folder, each once, checkpointed."""
    messages = read_message_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files, file_pattern=pattern)
    bursts = upload_bursts(messages)
    return start_with_state_partitions(
        spark, state_partitions, lambda: start_file_sink(bursts, out, checkpoint, trigger)
    )
