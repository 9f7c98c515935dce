"""Passages repeated across documents, found by their sentences.

From every sentence on, and up to every sentence, the shortest run of at least
``RUN_SENTENCES`` sentences and ``RUN_WORDS`` words is hashed, so the runs
overlap and cover a repeated passage from its first sentence to its last. Equal runs are brought together over the whole corpus. Each
run's first occurrence stays, and every sentence covered by a later one is
removed. Single sentences that many texts share, such as greetings, are too
short to be a run and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, takewhile

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of

RUN_SENTENCES = 2
RUN_WORDS = 15
SENTENCE_END = re.compile(r"[.!?]\s+|\n\s*")


def split_sentences(text: str) -> list[str]:
    """Sentences with the white space that follows them; joined, they are the text."""
    ends = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(ends, ends[1:]) if a < b]


def sentence_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """``(first sentence, last sentence, hash)`` of each run; white space does not count."""
    words = [sentence.encode().split() for sentence in split_sentences(text)]
    hashes = [xxhash.xxh64_digest(b" ".join(sentence)) for sentence in words]
    before = list(accumulate(map(len, words), initial=0))
    first = -1  # where the shortest run up to the sentence before starts
    for last in range(len(words)):
        # Runs from these sentences on end here; if there are none, one more run ends here.
        starts = range(first + 1, last + 2 - RUN_SENTENCES)
        found = [*takewhile(lambda start: before[last + 1] - before[start] >= RUN_WORDS, starts)]
        first = found[-1] if found else first
        for start in found or [first] * (first >= 0):
            digest = xxhash.xxh64_intdigest(b"".join(hashes[start : last + 1]))
            yield start, last, digest - (1 << 63)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows, firsts, lasts, hashes = [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                for first, last, digest in sentence_runs(text):
                    rows.append(i)
                    firsts.append(first)
                    lasts.append(last)
                    hashes.append(digest)
            take = pa.array(rows, "int64")
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(take), "row": part.column("row").take(take),
                "first": pa.array(firsts, "int32"), "last": pa.array(lasts, "int32"), "run": pa.array(hashes, "int64"),
            })


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, covered in zip(texts, spans):
        sentences = split_sentences(text)
        gone = set()
        for span in covered if covered is not None else ():
            gone.update(range(span["first"], span["last"] + 1))
        kept = "".join(s for i, s in enumerate(sentences) if i not in gone) if gone else text
        rows.append((kept, len(sentences), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_sentences`` and ``n_removed`` of every row.

    Of equal runs the one in the smallest ``doc_id`` is the first, then the
    one earliest in its text; null ids come last. A null text is returned as
    empty, and a text that only repeats others ends up empty.
    """
    rows = stored(
        docs.select("doc_id", text_of(docs).alias("text"), F.monotonically_increasing_id().alias("row")),
        "sentence_dedup",
    )
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    runs = stored(
        rows.mapInArrow(_runs, f"doc_id {doc_type}, row long, first int, last int, run long"), "sentence_dedup"
    )
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "first")
    repeated = stored(
        runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("kept")).filter("n > 1")
        .select("run", F.col("kept.row").alias("kept_row"), F.col("kept.first").alias("kept_first")),
        "sentence_dedup",
    )
    later = runs.join(repeated, "run").filter("row != kept_row or first != kept_first")
    # One document's runs only; a text has no more runs than sentences.
    covered = later.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    without = F.pandas_udf(_without, "text string, n_sentences long, n_removed long")
    joined = rows.join(covered, "row", "left")
    return joined.select("doc_id", without("text", "spans").alias("out")).select("doc_id", "out.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return remove_repeated_passages(documents(spark, data_dir))
