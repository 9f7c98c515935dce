"""Dashboard tables, alerts and forecasts over the stored sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.operators import forecast as FC
from terroir.operators import insights as I
from terroir.operators.metrics import build_sensor_data
from terroir.plans import common
from terroir.session import run_dir
from terroir.sources.versions import read_latest, write_version


def _rows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return common.sensor_rows(spark, data_dir, table)


def site_daily(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per site and day."""
    return I.site_daily(_rows(spark, data_dir, table))


def irrigation_status(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Irrigation class of every reading."""
    return I.irrigation_status(_rows(spark, data_dir, table))


def water_stress_flag(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Water stress flag of every reading."""
    return I.water_stress_flag(_rows(spark, data_dir, table))


def alerts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every alert the readings raise."""
    return I.alerts(_rows(spark, data_dir, table))


def site_daily_alerts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Alert counts per site, day and rule."""
    return I.site_daily_alerts(I.alerts(_rows(spark, data_dir, table)))


def alert_episodes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One notification per probe, rule and spell of alerts."""
    return I.alert_episodes(_rows(spark, data_dir, table))


def running_etc(spark: SparkSession, data_dir: str, kc: float = 1.0, table: str | None = None) -> DataFrame:
    """Running crop evapotranspiration per site."""
    return I.running_etc(I.site_daily(_rows(spark, data_dir, table)), kc)


def running_rainfall(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Running rainfall per site."""
    return I.running_rainfall(I.site_daily(_rows(spark, data_dir, table)))


def moisture_variability(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Spread of moisture per site and day."""
    return I.moisture_variability(_rows(spark, data_dir, table))


def site_daily_water_balance(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The daily dashboard table, written for dashboards and read back."""
    path = f"{run_dir(spark, 'water_balance')}/site_daily_water_balance"
    write_version(I.site_daily_water_balance(_rows(spark, data_dir, table)), path)
    return read_latest(spark, path)


def ets_fit(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One fitted Holt-Winters model per site."""
    return FC.ets_fit(I.site_daily(_rows(spark, data_dir, table)))


def ets_forecast(spark: SparkSession, data_dir: str, horizon: int = FC.HORIZON, table: str | None = None) -> DataFrame:
    """Seven-day moisture forecasts per site."""
    return FC.ets_forecast(FC.ets_fit(I.site_daily(_rows(spark, data_dir, table))), horizon)


def forecast_accuracy(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Forecast errors per site on its last seven days."""
    return FC.forecast_accuracy(I.site_daily(_rows(spark, data_dir, table)))


def run_forecast(messages: DataFrame, models_path: str, forecasts_path: str, horizon: int = FC.HORIZON) -> None:
    """The forecasting job: messages to stored models and forecasts.

    Each run writes a new version of both tables and readers take the
    newest, so a rerun on the same input replaces them with equal contents
    (earlier versions stay on disk). The models are written first and the
    forecasts are computed from the stored models.
    """
    spark = messages.sparkSession
    write_version(FC.ets_fit(I.site_daily(build_sensor_data(messages))), models_path)
    write_version(FC.ets_forecast(read_latest(spark, models_path), horizon), forecasts_path)


def forecast_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting job over the folder's messages; returns the stored forecasts."""
    run = run_dir(spark, "forecast_moisture")
    run_forecast(common.messages(spark, data_dir), f"{run}/models", f"{run}/forecasts")
    return read_latest(spark, f"{run}/forecasts")
