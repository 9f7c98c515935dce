"""The transform side: messages to sensor rows, metrics and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions import metrics as m
from terroir.functions import parsing as P
from terroir.operators import envelope as E
from terroir.operators import metrics as M
from terroir.operators.enrich import complete_weather
from terroir.operators.windows import tumbling_windows as tumbling
from terroir.plans import common
from terroir.schemas import GROUP_METRICS
from terroir.session import run_dir
from terroir.sources import messages as MS
from terroir.sources.sensor_table import append_sensor_data as append_rows
from terroir.sources.sensor_table import query_sensor_data as run_sql
from terroir.sources.sensor_table import read_sensor_table, rewrite_sensor_data, write_sensor_table
from terroir.sources.weather import latest_weather

_ROW_KEYS = ["id", "site_id", "local_time", "unit", "soil_value"]


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.flatten_envelope(common.messages(spark, data_dir))


def _scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_scalars(_flat(spark, data_dir))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed against the fixed schema, malformed text set aside."""
    return E.parse_envelope(common.messages(spark, data_dir))


def quarantine_corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages written to a quarantine folder and read back."""
    path = f"{run_dir(spark, 'quarantine')}/corrupt"
    MS.quarantine_corrupt_messages(common.messages(spark, data_dir), path)
    return spark.read.schema(MS.MESSAGES_SCHEMA).parquet(path)


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 plain columns of every message that is a JSON object."""
    flat = _flat(spark, data_dir)
    return flat.select(*[c for c in flat.columns if c != "received_at"])


def daily_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-day weather arrays as numbers; the daily time as JSON text."""
    return _scalars(spark, data_dir).select(
        "id", "date", "daily_time", "daily_temperature_2m_mean", "daily_precipitation_sum",
        "daily_et0_fao_evapotranspiration",
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope's date text as a calendar date."""
    return E.parse_date(_flat(spark, data_dir)).select("id", "date", "date_value")


def numeric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's soil value as a number."""
    return _flat(spark, data_dir).select("id", "soil_value", P.numeric_value("soil_value").alias("v"))


def _row_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = M.with_row_metrics(_scalars(spark, data_dir))
    return rows.select(*_ROW_KEYS, name)


def soil_moisture_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil moisture of every reading (value when the unit is %VWC)."""
    return _row_metric(spark, data_dir, "soil_moisture_content")


def soil_salinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salinity of every reading (value when the unit is microsiemens per cm)."""
    return _row_metric(spark, data_dir, "soil_salinity")


def soil_moisture_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field capacity minus the value, for every reading."""
    return _row_metric(spark, data_dir, "soil_moisture_deficit")


def water_stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value over field capacity, for every reading."""
    return _row_metric(spark, data_dir, "water_stress_index")


def gdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing degree days of every reading's day."""
    d = _scalars(spark, data_dir)
    return d.select("id", "date", "daily_temperature_2m_mean",
                    m.growing_degree_days(F.col("daily_temperature_2m_mean")).alias("GDD"))


def soil_moisture_depletion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus the site's previous value, in time order."""
    d = M.with_depletion_rate(_flat(spark, data_dir))
    return d.select("id", "site_id", "local_time", "soil_value", "soil_moisture_depletion_rate")


def probe_depletion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus the same probe's previous value, in time order."""
    d = M.with_depletion_rate(_flat(spark, data_dir), series=("site_id", "probe_id"), bucket_chars=10)
    return d.select("id", "site_id", "probe_id", "local_time", "soil_value", "soil_moisture_depletion_rate")


def _instant(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return M.site_instant_aggregates(_scalars(spark, data_dir)).select("site_id", "local_time", name)


def average_soil_moisture_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per site and instant, whatever the unit."""
    return _instant(spark, data_dir, "average_soil_moisture_content")


def cumulative_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's ET0 summed over the readings at each site and instant."""
    return _instant(spark, data_dir, "cumulative_evapotranspiration")


def cumulative_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's rain summed over the readings at each site and instant."""
    return _instant(spark, data_dir, "cumulative_rainfall")


def attach_site_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-instant aggregates copied onto every reading."""
    d = M.attach_site_aggregates(_scalars(spark, data_dir))
    return d.select("id", "site_id", "local_time", *GROUP_METRICS)


def build_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transform over every message: the 35-column sensor rows."""
    return M.build_sensor_data(common.messages(spark, data_dir))


def append_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor rows stored as one batch per date, every batch written twice.

    Every batch is written, then all of them are written again under the
    same ids, as retries would; the table read back holds each row once.
    """
    path = f"{run_dir(spark, 'append_sensor_data')}/sensor_data"
    rows = M.build_sensor_data(common.messages(spark, data_dir)).checkpoint(eager=True)
    batch = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("no-date"))
    append_rows(rows, path, batch_id=batch)
    append_rows(rows, path, batch_id=batch)
    return read_sensor_table(spark, path)


def complete_stored_weather(spark: SparkSession, table: str, calls: DataFrame) -> DataFrame:
    """Fill in missing weather in the sensor table at ``table``, in place, from the archive's calls.

    Running it again on the same calls changes nothing.
    """
    answers = latest_weather(calls)
    return rewrite_sensor_data(spark, table, lambda rows: complete_weather(rows, answers))


def backfill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages' sensor rows, stored and then completed with weather that arrived later."""
    path = f"{run_dir(spark, 'backfill_missing_weather')}/sensor_data"
    write_sensor_table(M.build_sensor_data(common.messages(spark, data_dir)), path)
    return complete_stored_weather(spark, path, common.weather_calls(spark, data_dir))


def query_sensor_data(
    spark: SparkSession,
    data_dir: str,
    sql: str = (
        "SELECT site_id, date, unit, count(*) AS n_readings, avg(soil_moisture_content) AS mean_moisture "
        "FROM sensor_data WHERE site_id = :site GROUP BY site_id, date, unit"
    ),
    args: dict | None = None,
) -> DataFrame:
    """A caller's SQL over the stored sensor table (by default: daily counts for one site)."""
    return run_sql(spark, common.sensor_rows(spark, data_dir), sql, args or {"site": "10001"})


def tumbling_windows(spark: SparkSession, data_dir: str, length: str = "1 second") -> DataFrame:
    """Readings counted and averaged per site and unit in fixed windows."""
    return tumbling(common.readings(spark, data_dir), length)
