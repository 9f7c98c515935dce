"""Analyses of readings and alerts over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators import asof, drilldown, intervals, names, ranges
from terroir.operators.insights import alert_episodes
from terroir.plans import common
from terroir.session import run_dir
from terroir.sources.versions import read_latest, write_version
from terroir.sources.weather import build_weather_dimension


def moisture_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moisture reading with the soil temperature last measured at its site."""
    return asof.moisture_with_temperature(common.readings(spark, data_dir))


def alert_dry_spells(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every alert episode with the dry spells it overlaps."""
    episodes = alert_episodes(common.sensor_rows(spark, data_dir, table))
    return intervals.episodes_in_dry_spells(episodes, build_weather_dimension(common.weather_calls(spark, data_dir)))


def usual_moisture_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual moisture per site and month; the readings arrive as one upload per half-year."""
    store, readings = run_dir(spark, "moisture_range"), common.readings(spark, data_dir)
    late = F.coalesce(F.substring("local_time", 6, 2) > "06", F.lit(False))
    ranges.add_upload(readings.where(~late), store, "first half")
    ranges.add_upload(readings.where(late), store, "second half")
    return ranges.usual_moisture_range(spark, store)


def site_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names each site bore; the first half of every year arrives late and corrects what is stored."""
    store, readings = run_dir(spark, "site_names"), common.readings(spark, data_dir)
    late = F.coalesce(F.substring("local_time", 6, 2) <= "06", F.lit(False))
    names.add_upload(readings.where(~late), store, "second half")
    names.add_upload(readings.where(late), store, "first half")
    return names.site_name_history(spark, store)


def readings_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per unit with all subtotals by place and period, stored for dashboards."""
    path = f"{run_dir(spark, 'readings_drilldown')}/readings"
    write_version(drilldown.readings_drilldown(common.readings(spark, data_dir)), path)
    return read_latest(spark, path)
