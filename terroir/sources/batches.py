"""Tables made of replaceable batches, without deleting anything.

Every write has a run folder of its own, and every row carries the attempt that
stored its batch. Once a write has succeeded, a log beside the rows records
which attempt of which batch it holds. Readers take the newest finished attempt
of every batch from the log, so a retried batch counts once, an unfinished
write is never seen, and a batch rewritten without rows is empty. They list and
open only the folders of runs that still hold such an attempt. Batch ids are
data, not folder names, and may hold any character.

The rows can also be rewritten as a whole (``rewrite_batches``): they move to a
new run but keep their attempts, so each batch stays replaceable by its id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.sources.versions import new_id

ATTEMPT = "attempt"
RUN = "run"
LOG_SCHEMA = "batch string, attempt string, run string"


def rows_path(path: str) -> str:
    return f"{path}/rows"


def _run_path(path: str, run: str) -> str:
    return f"{rows_path(path)}/{RUN}={run}"


def _write_rows(rows: DataFrame, path: str, run: str, partition_by: tuple[str, ...]) -> None:
    rows.write.partitionBy(*partition_by).parquet(_run_path(path, run))


def _log(attempts: DataFrame, path: str, run: str) -> None:
    # One file, so that readers see all of a write or none of it, in a folder of
    # its own, so that several writers can finish at once.
    attempts.select("batch", ATTEMPT, F.lit(run).alias(RUN)).coalesce(1).write.parquet(f"{path}/log/{run}")


def append_batches(rows: DataFrame, path: str, batch_id: str | Column, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as batch ``batch_id``, or as one batch per value of a column."""
    spark, run = rows.sparkSession, new_id()
    literal = isinstance(batch_id, str)
    batch = (F.lit(batch_id) if literal else batch_id).cast("string")
    attempt = F.concat(F.lit(f"{run}-"), F.coalesce(F.md5(batch), F.lit("null")))
    _write_rows(rows.withColumn(ATTEMPT, attempt), path, run, partition_by)
    named = (spark.range(1, numPartitions=1) if literal else rows).select(batch.alias("batch"), attempt.alias(ATTEMPT))
    _log(named if literal else named.distinct(), path, run)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """``batch``, ``attempt`` and ``run`` of every finished write, rewrites included."""
    try:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def finished_attempts(log: DataFrame) -> DataFrame:
    """``batch``, its newest finished ``attempt`` and the newest ``run`` that holds it."""
    # The log has one short row per batch and write; one task sums it up without a shuffle.
    newest = log.coalesce(1).groupBy("batch").agg(F.max(F.struct(ATTEMPT, RUN)).alias("newest"))
    return newest.select("batch", "newest.*")


def _current_rows(spark: SparkSession, path: str, schema: T.StructType, log: DataFrame) -> DataFrame:
    # ``log`` fixed its list of files when it was made: whatever it names is
    # found, even beside a running rewrite.
    logged = log.coalesce(1).groupBy("batch").agg(
        F.max(F.struct(ATTEMPT, RUN)).alias("newest"), F.collect_set(F.struct(ATTEMPT, RUN)).alias("all")
    )
    writes = logged.select("newest", F.explode("all").alias("write"))
    runs = writes.groupBy(F.col(f"write.{RUN}").alias(RUN)).agg(
        F.bool_or(F.col("write") == F.col("newest")).alias("live"),
        F.bool_and(F.col("write") == F.col("newest")).alias("whole"),
    ).where("live").collect()
    full = T.StructType([*schema.fields, T.StructField(ATTEMPT, T.StringType()), T.StructField(RUN, T.StringType())])
    if not runs:
        return spark.createDataFrame([], full)
    folders = [_run_path(path, row[RUN]) for row in runs]
    rows = spark.read.schema(full).option("basePath", rows_path(path)).parquet(*folders)
    if all(row["whole"] for row in runs):
        return rows
    return rows.join(finished_attempts(log), [ATTEMPT, RUN], "left_semi")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch's newest finished attempt; none when nothing was ever written."""
    return _current_rows(spark, path, schema, read_log(spark, path)).select(*schema.fieldNames())


def rewrite_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    change: Callable[[DataFrame], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write the table's current rows anew, after ``change``.

    ``change`` gets the rows with one more column, ``attempt``, and must keep
    it. Readers switch from the old files to the new ones when the log entry
    lands; a rewrite that breaks off changes nothing. Batches written meanwhile
    are kept. Run one rewrite of a table at a time: of two at once, the later
    one wins.
    """
    run, log = new_id(), read_log(spark, path)
    rows = _current_rows(spark, path, schema, log).drop(RUN)
    _write_rows(change(rows).select(*schema.fieldNames(), ATTEMPT), path, run, partition_by)
    _log(finished_attempts(log), path, run)
