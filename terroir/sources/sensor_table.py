"""The stored sensor table: Parquet partitioned by date, made of batches.

Writing a batch id again replaces that batch (a retried micro-batch or a rerun
of a load leaves one copy) without deleting anything, while a new batch id
adds rows; see ``terroir.sources.batches``. Readers see the 35 columns by name;
filters on ``date`` prune partitions and filters on ``site_id`` reach the
Parquet row groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from terroir.schemas import SENSOR_TABLE_COLUMNS, SENSOR_TABLE_SCHEMA
from terroir.sources.batches import append_batches, read_batches, rewrite_batches

VIEW_NAME = "sensor_data"


def append_sensor_data(rows: DataFrame, path: str, batch_id: str | Column, rebalance: bool = True) -> None:
    """Append ``rows`` as batch ``batch_id``; the table is created if absent.

    ``batch_id`` is a literal for one batch or a column giving each row's
    batch. Columns are written by name. Rows are rebalanced on ``date``
    first (adaptive execution splits a large date across tasks and packs
    small ones together), so each date gets a few files sized by its data
    rather than one file per task. A small micro-batch, already packed into
    a task or two, may skip that shuffle (``rebalance=False``).
    """
    out = rows.select(*SENSOR_TABLE_COLUMNS)
    append_batches(_clustered(out) if rebalance else out, path, batch_id, partition_by=("date",))


def _clustered(rows: DataFrame) -> DataFrame:
    # Files sorted by site then time let Parquet row-group statistics skip
    # most of a date's files for a one-site lookup.
    return rows.hint("rebalance", "date").sortWithinPartitions("date", "site_id", "probe_id", "local_time")


def write_sensor_table(rows: DataFrame, path: str) -> None:
    """Write a full load of sensor rows as the first batch of the table at ``path``."""
    append_sensor_data(rows, path, "full load")


def read_sensor_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table's 35 columns, newest finished write of every batch."""
    return read_batches(spark, path, SENSOR_TABLE_SCHEMA)


def rewrite_sensor_data(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to all stored rows, in place, and return the table.

    Batches stay replaceable by their ids, readers see the old rows until the
    new ones are complete, and a run that breaks off can simply be repeated.
    ``change`` must keep columns it does not know.
    """
    rewrite_batches(spark, path, SENSOR_TABLE_SCHEMA, lambda rows: _clustered(change(rows)), ("date",))
    return read_sensor_table(spark, path)


def compact_sensor_table(spark: SparkSession, path: str) -> DataFrame:
    """Merge the many small files of a streamed table into a few per date."""
    return rewrite_sensor_data(spark, path, lambda rows: rows)


def query_sensor_data(spark: SparkSession, table: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Run the caller's SQL over the sensor table, visible as ``sensor_data``.

    Named parameters (``:site``) are bound from ``args`` as literals.
    """
    table.createOrReplaceTempView(VIEW_NAME)
    return spark.sql(sql, args=args or None)
