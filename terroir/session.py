"""Where jobs keep their state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private folders of local sessions that run without the setting.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present and point at storage every
    executor can reach. Only a local session without it gets a private
    folder of its own, which is also registered as the checkpoint folder so
    that ``DataFrame.checkpoint()`` works.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    key = spark.conf.get("spark.app.id", "local")
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="terroir-")
    _ensure_checkpoint_dir(spark, _LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) take the
        # checkpoint folder from their server's settings.
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)


def default_parallelism(spark: SparkSession, fallback: int = 8) -> int:
    """The session's default parallelism, or ``fallback`` when it is not known."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", str(fallback)))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for shuffles that are to keep it.

    Rows that repeat each other compress well, so adaptive execution, which
    goes by compressed size, packs very many of them into one task's sort. It
    leaves a repartition into a given number alone.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/terroir/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` for a file stream, be it one Parquet file or a folder of them.

    The name is written as a pattern of one match, since the file source takes
    a plain path for a folder.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"
