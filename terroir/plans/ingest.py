"""The ingest side: readings file to weather-enriched envelopes.

``run_ingest`` is the job: split each reading's local time, list the dates
the stored weather dimension lacks, fetch only those, upsert the successful
calls into the dimension (stored before the join, so a recomputed plan never
fetches again), left-join weather by date, and append one JSON envelope per
reading to the message folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terroir.operators.enrich import enrich_with_weather
from terroir.operators.envelope import encode_envelope, flatten_envelope, split_local_time
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common
from terroir.schemas import READING_COLUMNS
from terroir.session import run_dir
from terroir.sources.messages import read_messages, read_written_messages, write_messages
from terroir.sources.sensor_table import append_sensor_data, read_sensor_table
from terroir.sources.versions import new_id
from terroir.sources import weather as W

Fetch = Callable[[DataFrame], DataFrame]


def archive_fetcher(calls: DataFrame) -> Fetch:
    """A fetch that answers dates from a log of earlier archive calls."""
    return lambda keys: calls.join(keys.select("date"), "date", "left_semi")


def service_fetcher(fetch_one: Callable, latitude: float, longitude: float) -> Fetch:
    """A fetch that calls the weather service on the executors, once per date."""
    return lambda keys: W.request_weather(keys, fetch_one, latitude, longitude)


def refresh_weather(spark: SparkSession, split: DataFrame, fetch: Fetch, dimension_path: str) -> DataFrame:
    """Fetch the dates the dimension lacks and upsert the successes; returns the dimension."""
    missing = W.missing_weather_keys(split, W.read_weather_dimension(spark, dimension_path))
    return W.merge_weather_calls(spark, dimension_path, fetch(missing))


def envelopes_for(split: DataFrame, dimension: DataFrame) -> DataFrame:
    """One envelope per split reading, with its day's full weather response."""
    return encode_envelope(enrich_with_weather(split, dimension, W.RESPONSE_COLUMNS))


def run_ingest(
    spark: SparkSession,
    readings: DataFrame,
    fetch: Fetch,
    dimension_path: str,
    messages_path: str,
    mode: str = "append",
) -> None:
    """Readings to weather-enriched JSON envelopes appended to ``messages_path``."""
    split = split_local_time(readings)
    dimension = refresh_weather(spark, split, fetch, dimension_path)
    write_messages(envelopes_for(split, dimension), messages_path, mode=mode)


def ingested_columns(flat: DataFrame) -> DataFrame:
    """A flattened ingest envelope in reading order: the nine fields, date, time, weather."""
    weather = [c for c in flat.columns if c not in READING_COLUMNS + ["date", "time", "received_at"]]
    return flat.select(*READING_COLUMNS, "date", "time", *weather)


def run_readings_to_sensor_data(
    spark: SparkSession,
    readings: DataFrame,
    fetch: Fetch,
    dimension_path: str,
    messages_path: str,
    table_path: str,
    batch_id: str,
) -> DataFrame:
    """The whole batch chain: readings and weather to the stored sensor table.

    This run's envelopes are written to a folder of their own (a new attempt
    of the batch), read back, transformed and written as batch
    ``batch_id``; readers of the table keep the newest attempt of a batch,
    so running again on the same input leaves one copy.
    """
    folder = f"{messages_path}/batch_id={batch_id}/attempt={new_id()}"
    run_ingest(spark, readings, fetch, dimension_path, folder, mode="errorifexists")
    rows = build_sensor_data(read_messages(spark, folder, fmt="text"))
    append_sensor_data(rows, table_path, batch_id=batch_id)
    return read_sensor_table(spark, table_path)


# --- jobs over a folder of tables ---------------------------------------

def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the readings file, as text."""
    return common.readings(spark, data_dir)


def split_local_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock date, time and event time of every reading."""
    return split_local_time(common.readings(spark, data_dir)).select("id", "local_time", "date", "time", "event_time")


def fetch_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather response for every date the readings need."""
    keys = W.needed_dates(split_local_time(common.readings(spark, data_dir)))
    return W.fetch_weather(keys, common.weather_calls(spark, data_dir))


def build_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather dimension after merging every archive call."""
    path = f"{run_dir(spark, 'weather_dimension')}/dimension"
    dim = W.merge_weather_calls(spark, path, common.weather_calls(spark, data_dir))
    return W.dimension_view(dim)


def weather_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather dimension of all requested locations after merging every archive call."""
    path = f"{run_dir(spark, 'weather_by_location')}/dimension"
    return W.location_view(W.merge_location_weather(spark, path, common.weather_calls(spark, data_dir)))


def missing_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates the readings need that the dimension built from the archive lacks."""
    split = split_local_time(common.readings(spark, data_dir))
    dim = W.build_weather_dimension(common.weather_calls(spark, data_dir))
    return W.missing_weather_keys(split, dim)


def enrich_with_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its day's temperature, rain and ET0."""
    dim = W.build_weather_dimension(common.weather_calls(spark, data_dir))
    cols = ["temperature_2m_mean", "precipitation_sum", "et0_fao_evapotranspiration"]
    out = enrich_with_weather(common.readings(spark, data_dir), dim, cols)
    return out.select("id", "site_id", "local_time", "date", *cols)


def encode_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON envelope per reading."""
    split = split_local_time(common.readings(spark, data_dir))
    dim = W.build_weather_dimension(common.weather_calls(spark, data_dir))
    return envelopes_for(split, dim)


def write_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes appended to a fresh message folder, read back line by line."""
    path = f"{run_dir(spark, 'write_messages')}/messages"
    write_messages(encode_envelope_job(spark, data_dir), path)
    return read_written_messages(spark, path)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job into a fresh message folder; returns its envelopes, parsed."""
    run = run_dir(spark, "ingest_readings")
    calls = common.weather_calls(spark, data_dir)
    run_ingest(spark, common.readings(spark, data_dir), archive_fetcher(calls), f"{run}/weather", f"{run}/messages")
    flat = flatten_envelope(read_messages(spark, f"{run}/messages", fmt="text"), full=True)
    return ingested_columns(flat)


def readings_to_sensor_data(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Readings and archive calls to the sensor table stored at ``table`` (a new one by default), in one run."""
    run = run_dir(spark, "readings_to_sensor_data")
    calls = common.weather_calls(spark, data_dir)
    return run_readings_to_sensor_data(
        spark, common.readings(spark, data_dir), archive_fetcher(calls),
        f"{run}/weather", f"{run}/messages", table or f"{run}/sensor_data", batch_id="readings",
    )
