"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals are never recounted. A batch of changes lists signed rows: plus one for
an inserted document with its tokens, minus one for a deleted one, and both
for a document whose text, source or language was revised. A batch is summed
per group and stored under its id, and the totals are the sums over all
finished batches. Committing a batch again replaces it, so a retry counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.llm.packing import word_encoder
from terroir.llm.tables import text_of
from terroir.sources.batches import append_batches, read_batches

GROUP = ("source", "lang", "tokenizer")
ROLLUP_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in GROUP]
    + [T.StructField(name, T.LongType()) for name in ("documents", "tokens")]
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens`` of every row.

    A null or empty text has no tokens but counts as a document, and equal
    rows count each time. Null sources and languages form groups of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, 0)
        width = len(encoder(""))
        for batch in batches:
            tokens = [len(encoder(text)) // width - 1 for text in batch.column("text").to_pylist()]
            columns = {name: batch.column(name) for name in ("doc_id", "source", "lang")}
            yield pa.record_batch(columns | {"tokens": pa.array(np.array(tokens, "int64"))})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    columns = [F.col(name).cast("string").alias(name) for name in ("source", "lang")]
    counted = docs.select("doc_id", *columns, text_of(docs).alias("text")).mapInArrow(
        count, f"doc_id {doc_type}, source string, lang string, tokens long"
    )
    return counted.withColumn("tokenizer", F.lit(PurePosixPath(tokenizer_path).stem))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes that lead from one state of some documents to another.

    Both have the columns of ``count_tokens``; None stands for no rows.
    Documents that did not change cancel out when the batch is summed.
    """
    parts = [rows.withColumn("sign", F.lit(sign)) for rows, sign in ((before, -1), (after, 1)) if rows is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit_changes(changes: DataFrame, store: str, batch_id: str) -> None:
    """Add a batch of signed changes to the totals at ``store``; again with the same id, replace it."""
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    append_batches(sums.filter("documents != 0 or tokens != 0"), store, batch_id)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, groups without any left out.

    A store without commits has no totals.
    """
    totals = read_batches(spark, store, ROLLUP_SCHEMA).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.filter("documents != 0 or tokens != 0")
