"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits. Each bit is set if it is set in more than half of
the hashes of the text's word shingles, so texts that share most shingles
differ in few bits. Two fingerprints link if they differ in at most
``max_bits`` bits, and linked documents form one group.

Fingerprints are cut into ``max_bits + 2`` parts. Two linked ones agree on at
least two parts, so they meet in the bucket of that pair of parts. Inside the
buckets they are compared bit-sliced: the fingerprints are stored as 64 bit
planes, 64 fingerprints to a machine word. Comparing one fingerprint with a
word of others takes one exclusive-or per plane, whose results are summed in
carry-save counters, one bit of each count per word. A comparison is abandoned
as soon as every count in the word has passed ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.components import connected_components, join_roots
from terroir.llm.tables import documents, stored, text_of, unused_name

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3

# A bucket with more fingerprints is compared in pieces, each pair of pieces in
# a group of its own, so that no task holds a large bucket.
BUCKET_ROWS = 32_768
BATCH_ROWS = 131_072
FULL = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    A-Z is lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, "int64")
    for at in range(0, len(starts), 65_536):
        part = [digest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + 65_536], ends[at : at + 65_536])]
        octets = np.array(part, "<u8").view("u1").reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    bits = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], "u8").view("i8"))

    return prints(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Planes ``[bit, word]``: bit l of a word is that bit of fingerprint ``64 * word + l``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _low_bits(n: np.ndarray) -> np.ndarray:
    """Words with the lowest ``n`` bits set, ``n`` clipped to 0..64."""
    n = np.clip(n, 0, 64)
    return np.where(n > 0, FULL >> np.where(n > 0, 64 - n, 0).astype("u8"), np.uint64(0))


def group_near(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked to, directly or not.

    ``ends[i]`` is the end (exclusive) of the bucket that holds position i;
    buckets lie one after the other.
    """
    planes, roots = bit_planes(prints), np.arange(len(prints))
    counter_bits = max(1, max_bits.bit_length())
    preset = 2**counter_bits - 1 - max_bits  # makes the counters overflow at max_bits + 1
    query = np.flatnonzero(ends - roots > 1)
    word = query // 64
    while len(query):
        ahead = _low_bits(ends[query] - 64 * word) & ~_low_bits(query + 1 - 64 * word)
        at, where, over = query, word, ~ahead
        own = prints[at]
        counts = [np.full(len(at), FULL if preset >> k & 1 else 0, "u8") for k in range(counter_bits)]
        for bit in range(BITS):
            carry = planes[bit][where] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
            for k in range(counter_bits):
                carry, counts[k] = counts[k] & carry, counts[k] ^ carry
            over = over | carry
            if bit % 8 == 7:
                open_ = over != FULL
                if not open_.all():
                    at, where, over, own = at[open_], where[open_], over[open_], own[open_]
                    counts = [c[open_] for c in counts]
        for lane in range(64) if len(at) else ():
            hit = (~over >> np.uint64(lane) & np.uint64(1)).astype(bool)
            if hit.any():
                join_roots(roots, at[hit], 64 * where[hit] + lane)
        word = word + 1
        more = ends[query] > 64 * word
        query, word = query[more], word[more]
    return roots


def _bucket_keys(fp: Column, max_bits: int) -> Column:
    """One key per pair of parts of the fingerprint."""
    parts, at = [], 0
    for i in range(max_bits + 2):
        width = (BITS - at) // (max_bits + 2 - i)
        parts.append(F.shiftrightunsigned(fp, at).bitwiseAND(2**width - 1))
        at += width
    return F.array(*[F.xxhash64(F.lit(i), *pair) for i, pair in enumerate(combinations(parts, 2))])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column, ``fp``, without repeats. Each bucket
    returns a spanning set of links rather than all of its pairs.
    """
    keyed = prints.select("fp", F.explode(_bucket_keys(F.col("fp"), max_bits)).alias("key"))
    large = stored(
        keyed.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS)
        .select("key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("pieces")),
        "simhash",
    )
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), pieces).cast("int")
    # A piece meets every piece of its bucket, itself included, once.
    split = keyed.join(large, "key", "left").select(
        "key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other")
    )
    buckets = split.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fp"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), "i8")
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            held = np.concatenate([held, new], axis=1)
            if held.shape[1] >= BATCH_ROWS:
                # The last bucket may go on in the next batch.
                cut = int(np.searchsorted(held[0], held[0, -1]))
                if cut:
                    yield links(held[:, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        bucket, prints = rows
        ends = np.searchsorted(bucket, bucket, side="right")
        roots = group_near(np.ascontiguousarray(prints).view("u8"), ends, max_bits)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.record_batch({"a": prints[linked], "b": prints[roots[linked]]})

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long").distinct()


def near_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fp, grp)`` for the fingerprints in ``rows`` that link to another one."""
    return connected_components(near_links(rows.select("fp").distinct(), max_bits)).toDF("fp", "grp")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's group; null only
    where the whole group has null ids. Null texts count as empty; all texts
    without words share fingerprint 0.
    """
    rows = stored(docs.select("doc_id", fingerprint_column(text_of(docs), shingle_words).alias("fp")), "simhash")
    groups = stored(near_groups(rows, max_bits), "simhash")
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(groups, "fp", "left")
    firsts = stored(firsts.withColumn("grp", F.coalesce("grp", "fp")), "simhash")
    lowest = firsts.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    names = stored(firsts.join(lowest, "grp").select("fp", "component_id"), "simhash")
    return rows.join(names, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest ``doc_id``.

    Columns are unchanged. Null ids come last; of rows repeated with the same
    id one stays.
    """
    fp, row = unused_name("simhash_fp", docs.columns), unused_name("simhash_row", docs.columns)
    held = stored(
        docs.withColumn(fp, fingerprint_column(text_of(docs), shingle_words)).withColumn(
            row, F.monotonically_increasing_id()
        ),
        "simhash",
    )
    rows = held.select("doc_id", F.col(fp).alias("fp"), F.col(row).alias("row"))
    groups = stored(near_groups(rows, max_bits), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first")).join(groups, "fp", "left")
    kept = firsts.groupBy(F.coalesce("grp", "fp")).agg(F.min("first").alias("first"))
    return held.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").drop(fp, row)


def mark_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_copies(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
