"""Data-quality reports over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.operators import probes as PR
from terroir.operators import quality as Q
from terroir.operators.envelope import flatten_envelope
from terroir.plans import common


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable readings per site and day, by reason."""
    return Q.reading_quality(common.readings(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delays of messages per site and reading day."""
    return Q.late_messages(flatten_envelope(common.messages(spark, data_dir)))


def probe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and received readings per probe and day, from whole logger uploads."""
    return PR.probe_health(common.logger_uploads(spark, data_dir))
