"""Input tables, stored intermediate results and text helpers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.session import run_dir, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps scan the finished files, prune columns and
    survive lost executors without repeating the work above. Each call has a
    folder of its own under ``<shared folder>/terroir/<job>/``, which can be
    expired once the job's result has been written.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(docs: DataFrame) -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def unused_name(stem: str, taken: Iterable[str]) -> str:
    """``stem``, with underscores added until no column has that name."""
    names = {name.lower() for name in taken}
    while stem.lower() in names:
        stem += "_"
    return stem
