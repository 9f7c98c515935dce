"""Inputs of the jobs and the stored sensor table they serve from."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from terroir.operators.metrics import build_sensor_data
from terroir.session import run_dir, table_path
from terroir.sources.messages import read_messages
from terroir.sources.readings import read_readings
from terroir.sources.sensor_table import read_sensor_table, write_sensor_table
from terroir.sources.weather import read_weather_calls
from terroir.schemas import LOOKUP_REQUESTS_SCHEMA


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "soil_readings"))


def logger_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "logger_readings"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "sensor_messages"))


def weather_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_calls(spark, table_path(data_dir, "weather_responses"))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOOKUP_REQUESTS_SCHEMA).parquet(table_path(data_dir, "lookup_requests"))


def _fingerprint(spark: SparkSession, path: str) -> str | None:
    """Qualified path, size and modification time of an input, hashed."""
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark, "_jsc", None)
    if jvm is None or jsc is None:
        return None
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength()
    text = f"{fs.makeQualified(p).toString()}|{size}|{st.getModificationTime()}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def sensor_rows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The stored sensor table at ``table``, or one built from the folder's messages.

    A built table is written once per input and process, clustered by date
    and site, so that several lookups in one session share it. Later
    processes build their own; to keep one, store it with a job such as
    ``readings_to_sensor_data`` and pass its path.
    """
    if table is not None:
        return read_sensor_table(spark, table)
    key = (spark.conf.get("spark.app.id", ""), _fingerprint(spark, table_path(data_dir, "sensor_messages")))
    if key[1] is None:
        return build_sensor_data(messages(spark, data_dir))
    if key not in _BUILT:
        path = run_dir(spark, "sensor_data")
        write_sensor_table(build_sensor_data(messages(spark, data_dir)), path)
        # Nothing else writes to this folder, so its files are listed once.
        _BUILT[key] = read_sensor_table(spark, path)
    return _BUILT[key]


# Tables built in this process, by application and input.
_BUILT: dict[tuple[str, str | None], DataFrame] = {}
