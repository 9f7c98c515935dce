"""The message folder: one JSON envelope per line or per Parquet row.

Publishers append JSON-lines files (``write_messages``); the transform reads
the folder as a stream (``read_message_stream``). An archive of delivered
messages (``received_at``, ``topic``, ``value``) in Parquet is read the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.parsing import ANY_OBJECT, is_json_object, is_whole_object, json_values
from terroir.schemas import MESSAGES_SCHEMA

# Envelopes repeat their day's weather and all member names, so gzip leaves a small part of them.
COMPRESSION = "gzip"
# A compressed file is read by one task: more lines than these go to a further file.
MAX_LINES = 500_000


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Messages as a batch DataFrame of ``received_at``, ``topic``, ``value``.

    ``fmt="text"`` reads a JSON-lines folder written by ``write_messages``;
    its ``received_at`` is the landing file's modification time.
    """
    if fmt == "parquet":
        return spark.read.schema(MESSAGES_SCHEMA).parquet(path)
    if fmt == "text":
        return _from_lines(spark.read.format("text").load(path))
    raise ValueError(f"unsupported message format: {fmt}")


def read_message_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """The message folder as an unbounded stream.

    Every delivered message is a row: repeats, redeliveries, malformed and
    null values are all kept. Progress lives in the query's checkpoint, so a
    restarted query neither loses nor repeats a file. ``file_pattern`` keeps
    only matching file names (``pathGlobFilter``).
    """
    reader = spark.readStream
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(MESSAGES_SCHEMA).parquet(path)
    if fmt == "text":
        return _from_lines(reader.format("text").load(path))
    raise ValueError(f"unsupported message format: {fmt}")


def _from_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("string").alias("topic"),
        F.col("value"),
    )


def write_messages(envelopes: DataFrame, path: str, mode: str = "append") -> None:
    """Append envelopes (column ``value``) to ``path`` as JSON lines, compressed.

    Writing is an append, as a publisher's is: the same input written twice
    lands twice. ``mode="errorifexists"`` writes a folder that must be new.
    ``to_json`` never emits a raw line break, so every line is one envelope.
    """
    lines = envelopes.select("value").write.mode(mode).format("text")
    lines.option("compression", COMPRESSION).option("maxRecordsPerFile", MAX_LINES).save(path)


def read_written_messages(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a message folder, one row per envelope."""
    return spark.read.format("text").load(path).select("value")


def object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object.

    A filter would parse each value for every mention of what was found in it.
    Exploding the one object of a message parses it once, also on a stream.
    """
    found = messages.withColumn("__found", json_values("value", ANY_OBJECT))
    only = found.withColumn("__found", F.explode(F.when(is_whole_object("__found", "value"), F.array(F.lit(True)))))
    return only.drop("__found")


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is present but is not a JSON object."""
    return messages.where(F.col("value").isNotNull() & ~is_json_object("value")).select(
        "received_at", "topic", "value"
    )


def quarantine_corrupt_messages(messages: DataFrame, path: str) -> None:
    """Append malformed messages to a quarantine folder for inspection or replay."""
    corrupt_messages(messages).write.mode("append").parquet(path)
