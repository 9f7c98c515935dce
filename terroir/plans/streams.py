"""Streaming jobs over the folder's tables, drained and read back.

Each run gets fresh checkpoint and output folders under the shared folder;
the files of the input table are the stream's source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from terroir.functions.parsing import ntz_from_wall_micros
from terroir.operators.envelope import flatten_envelope
from terroir.plans import common
from terroir.plans.ingest import ingested_columns
from terroir.session import run_dir, stream_path
from terroir.sources import weather as W
from terroir.sources.messages import MESSAGES_SCHEMA, read_messages
from terroir.streaming import jobs
from terroir.streaming.common import drain


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message landed through a checkpointed stream."""
    run = run_dir(spark, "read_message_stream")
    drain(jobs.start_message_copy(spark, stream_path(data_dir, "sensor_messages"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(MESSAGES_SCHEMA).parquet(f"{run}/out")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised from the message stream, each once."""
    run = run_dir(spark, "stream_alerts")
    drain(jobs.start_alerts(spark, stream_path(data_dir, "sensor_messages"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings streamed through the ingest against a stored weather dimension."""
    run = run_dir(spark, "stream_ingest_readings")
    dim = W.merge_weather_calls(spark, f"{run}/weather", common.weather_calls(spark, data_dir))
    readings = stream_path(data_dir, "soil_readings")
    drain(jobs.start_ingest(spark, readings, dim, f"{run}/messages", f"{run}/checkpoint"))
    flat = flatten_envelope(read_messages(spark, f"{run}/messages", fmt="text"), full=True)
    return ingested_columns(flat)


def windows_from_sink(frame: DataFrame) -> DataFrame:
    """Window bounds of the streaming sink back on the wall clock (TIMESTAMP_NTZ)."""
    return frame.select(
        ntz_from_wall_micros("start_micros").alias("window_start"),
        ntz_from_wall_micros("end_micros").alias("window_end"),
        "site_id", "unit", "n_readings", "mean_value",
    )


