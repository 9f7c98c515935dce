"""Exact duplicates, found through a Bloom filter of repeated hashes.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space; a null text counts as empty. The first pass
hashes every text and marks, in a blocked Bloom filter, the slots that more
than one row falls into. The second pass tests each row against the filter.
Rows that cannot have a copy pass straight through; only the others are
shuffled and compared by their SHA-256.

The filter has a fixed size (``FILTER_BLOCKS`` blocks of 4 KB, 16 MB in all),
so it can always be broadcast. A fuller filter lets more rows through to the
comparison and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of, unused_name

BLOCK_BITS = 32768  # bits of one bitmap made by bitmap_construct_agg
FILTER_BLOCKS = 4096
PROBES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space runs replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256))


def _block(digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(FILTER_BLOCKS))


def _bit(digest: Column, probe: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(BLOCK_BITS)).cast("int")


def repeated_filter(digests: DataFrame, hits: int = 2) -> DataFrame:
    """Bloom filter blocks ``(block, bits)`` of the slots hit at least ``hits`` times.

    ``digests`` has one column, ``digest``. Only slot numbers and their
    counts move, combined per task first, so a text with very many copies
    costs no more than any other.
    """
    slots = digests.select(
        _block(F.col("digest")).alias("block"),
        F.explode(F.array(*[_bit(F.col("digest"), p) for p in range(PROBES)])).alias("bit"),
    )
    repeated = slots.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= hits)
    return repeated.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def flag_possible_copies(rows: DataFrame, digest: str, blooms: DataFrame, flag: str) -> DataFrame:
    """``rows`` with boolean ``flag``: false only if ``digest`` is not in the filter."""
    block, bits = unused_name("bloom_block", rows.columns), unused_name("bloom_bits", rows.columns)
    blooms = F.broadcast(blooms.select(F.col("block").alias(block), F.col("bits").alias(bits)))

    def is_set(probe: int) -> Column:
        bit = _bit(F.col(digest), probe)
        byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), bit.bitwiseAND(7)) == 1

    test = is_set(0)
    for probe in range(1, PROBES):
        test = test & is_set(probe)
    joined = rows.join(blooms, _block(F.col(digest)) == F.col(block), "left")
    return joined.withColumn(flag, F.coalesce(test, F.lit(False))).drop(block, bits)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document stands for its text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``digest`` (SHA-256 bytes). Rows repeated
    with the kept id all count as kept. A null id is never preferred; it is
    kept only where every equal text has a null id.
    """
    hashed = stored(docs.select("doc_id", text_digest(text_of(docs)).alias("digest")), "exact_dedup")
    blooms = stored(repeated_filter(hashed.select("digest")), "exact_dedup")
    flagged = flag_possible_copies(hashed, "digest", blooms, "possible")
    possible = flagged.filter("possible").drop("possible")
    groups = stored(
        possible.groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1"),
        "exact_dedup",
    )
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    grouped = possible.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "digest",
    )
    alone = flagged.filter(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return grouped.unionByName(alone).select(
        *columns[:3], F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the smallest ``doc_id``.

    All columns are returned unchanged. Of rows repeated with that id one
    stays; null ids come last. Rows without a possible copy are not shuffled.
    """
    digest, flag = (unused_name(name, docs.columns) for name in ("text_digest", "possible_copy"))
    hashed = docs.withColumn(digest, text_digest(text_of(docs)))
    blooms = stored(repeated_filter(hashed.select(F.col(digest).alias("digest"))), "exact_dedup")
    flagged = flag_possible_copies(hashed, digest, blooms, flag)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))
    first = (
        flagged.filter(F.col(flag))
        .groupBy(digest)
        .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), order).alias("row"))
        .select("row.*")
    )
    return flagged.filter(~F.col(flag)).select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(first)


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stands for its text and the text's SHA-256."""
    copies = exact_copies(documents(spark, data_dir))
    return copies.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
