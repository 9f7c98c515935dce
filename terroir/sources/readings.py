"""The readings file: one row per probe reading, every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.schemas import READINGS_SCHEMA


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Scan the readings file with its declared all-text schema.

    Nothing is parsed or cleaned; repeated rows and nulls are kept. The
    declared schema avoids inference and lets Spark prune and push filters
    into the Parquet scan.
    """
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def read_readings_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """The readings folder as an unbounded stream of new files.

    ``file_pattern`` keeps only matching file names (``pathGlobFilter``).
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
