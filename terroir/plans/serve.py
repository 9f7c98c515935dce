"""The lookup service's queries over the stored sensor table.

The single lookups default to an example request: the demonstration farm
(site 10001), its first probe, mid-March 2024 and volumetric water content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.operators import lookups as L
from terroir.plans import common, ingest
from terroir.session import run_dir

SITE = "10001"
PROBE = "3000000"
DAY = "2024-03-15"
START = "2024-03-01"
END = "2024-03-31"
UNIT = "%VWC"


def _rows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return common.sensor_rows(spark, data_dir, table)


def valid_units(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Sensor rows whose unit is one of the three allowed."""
    return L.valid_units(_rows(spark, data_dir, table))


def latest_rows(spark: SparkSession, data_dir: str, n: int = L.DEFAULT_N, table: str | None = None) -> DataFrame:
    """The newest ``n`` sensor rows."""
    return L.latest_rows(_rows(spark, data_dir, table), n)


def latest_rows_per_site(
    spark: SparkSession, data_dir: str, n: int = L.DEFAULT_N,
    table: str | None = None
) -> DataFrame:
    """The newest ``n`` rows of every site, ranked."""
    return L.latest_rows_per_site(_rows(spark, data_dir, table), n)


def by_site(spark: SparkSession, data_dir: str, site_id: str = SITE, table: str | None = None) -> DataFrame:
    """Newest rows of one site."""
    return L.by_site(_rows(spark, data_dir, table), site_id)


def by_site_probe(
    spark: SparkSession, data_dir: str, site_id: str = SITE, probe_id: str = PROBE,
    table: str | None = None
) -> DataFrame:
    """Newest rows of one probe at a site."""
    return L.by_site_probe(_rows(spark, data_dir, table), site_id, probe_id)


def by_site_date(
    spark: SparkSession, data_dir: str, site_id: str = SITE, date: str = DAY,
    table: str | None = None
) -> DataFrame:
    """Newest rows of one site on one day."""
    return L.by_site_date(_rows(spark, data_dir, table), site_id, date)


def by_site_range(
    spark: SparkSession, data_dir: str, site_id: str = SITE, start_date: str = START, end_date: str = END,
    table: str | None = None
) -> DataFrame:
    """Newest rows of one site over a date range."""
    return L.by_site_range(_rows(spark, data_dir, table), site_id, start_date, end_date)


def by_site_probe_date(
    spark: SparkSession, data_dir: str, site_id: str = SITE, probe_id: str = PROBE, date: str = DAY,
    table: str | None = None
) -> DataFrame:
    """Newest rows of one probe on one day."""
    return L.by_site_probe_date(_rows(spark, data_dir, table), site_id, probe_id, date)


def by_site_probe_range(
    spark: SparkSession, data_dir: str, site_id: str = SITE, probe_id: str = PROBE,
    start_date: str = START, end_date: str = END, table: str | None = None
) -> DataFrame:
    """Newest rows of one probe over a date range."""
    return L.by_site_probe_range(_rows(spark, data_dir, table), site_id, probe_id, start_date, end_date)


def by_site_probe_date_unit(
    spark: SparkSession, data_dir: str, site_id: str = SITE, probe_id: str = PROBE, date: str = DAY, unit: str = UNIT,
    table: str | None = None
) -> DataFrame:
    """Newest rows of one probe, day and unit."""
    return L.by_site_probe_date_unit(_rows(spark, data_dir, table), site_id, probe_id, date, unit)


def by_site_probe_unit_range(
    spark: SparkSession, data_dir: str, site_id: str = SITE, probe_id: str = PROBE, unit: str = UNIT,
    start_date: str = START, end_date: str = END, table: str | None = None
) -> DataFrame:
    """Newest rows of one probe and unit over a date range."""
    return L.by_site_probe_unit_range(_rows(spark, data_dir, table), site_id, probe_id, unit, start_date, end_date)


def answer_lookup_requests(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every request in the request table answered in one job."""
    return L.answer_lookup_requests(common.lookup_requests(spark, data_dir), _rows(spark, data_dir, table))


def reject_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the service's argument checks refuse, with the reason."""
    return L.reject_lookup_requests(common.lookup_requests(spark, data_dir))


def serve_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests answered from the table that the readings chain stores.

    Storing is a job of its own; serving gets the table's path and the
    requests only.
    """
    path = f"{run_dir(spark, 'serve_stored_table')}/sensor_data"
    ingest.readings_to_sensor_data(spark, data_dir, table=path)
    return answer_lookup_requests(spark, data_dir, table=path)
