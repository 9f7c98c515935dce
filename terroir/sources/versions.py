"""Replace stored results without deleting: versioned folders, latest wins.

A job that must replace a table (a rerun, an upsert) writes a new folder named
by a time-ordered id. Once the write has succeeded, the id is logged, and
readers open the newest logged folder only. A write that breaks off is never
seen. Nothing is removed; superseded folders stay until they are expired.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def new_id() -> str:
    """A fresh id that sorts after every id made before it."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(frame: DataFrame, path: str) -> str:
    """Write ``frame`` as a new version of the table at ``path``; returns its id."""
    vid = new_id()
    frame.write.mode("errorifexists").parquet(f"{path}/{VERSION}={vid}")
    finished = frame.sparkSession.range(1).select(F.lit(vid).alias(VERSION))
    finished.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return vid


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table at ``path``, or None when there is none."""
    try:
        log = spark.read.schema(f"{VERSION} string").parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = log.agg(F.max(VERSION)).first()[0]
    return None if newest is None else spark.read.parquet(f"{path}/{VERSION}={newest}")
