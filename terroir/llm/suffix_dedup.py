"""Byte strings that a document shares with an earlier one.

Two suffixes that agree on their first ``LENGTH`` bytes are neighbours in the
corpus's suffix array. The array is never built whole; as in difference-cover
sorting, a sample of the suffixes is brought into order first, and the others
follow from the sampled one ahead of them:

* Whole copies of an earlier text are set aside first: all their bytes are shared,
  and what they share with others the earlier text has as well.
* Sampled are the positions whose ``SEED``-byte string has the least hash among
  all that start within some ``LENGTH``-byte string. The choice depends on the
  bytes alone, so equal strings contain a sampled position at the same distance.
* A first pass counts the seeds in a filter of fixed size. Samples whose seed
  occurs only once in the corpus have nothing to cover and stay where they are.
* Spark groups the other samples by their seeds. Each carries the stretch of text that
  holds every string it was chosen in. Stretches travel in compressed blocks, and
  of equal ones in one part of the corpus only those of the first document travel.
* Inside a group, strings are named by triples: three 8-byte words give the name
  of 24 bytes, and three such names that of the whole string. Strings are sorted
  by name and neighbours are compared byte by byte.
* Seeds with very many samples, as in a licence that most documents hold, are not
  kept together. Their strings travel one by one, grouped by two names each, and of
  equal strings in one part of the corpus only those of the first document.

Every string that also starts in a document with a smaller id is covered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.exact_dedup import flag_possible_copies, repeated_filter
from terroir.llm.tables import documents, stored, text_of

LENGTH = 50
SEED = 16
STARTS = LENGTH - SEED + 1  # seeds that start within one string
WIDTH = LENGTH + STARTS - 1  # longest stretch a sample stands for
CHUNK = 1 << 21  # bytes handled at a time; a longer document is handled whole
BUCKET_BYTES = 1 << 23  # text whose samples are compared in one task
GROUP_ROWS = 20_000
# Slots of the seed filter, one bit each when it is sent to the tasks: 32 MB. More
# seeds fill it and let more samples travel; they never change the result.
FILTER_SLOTS = 1 << 28
FILTER_PARTS = 64
# Seeds are counted in finer slots, eight of which share a bit of the filter. So two
# seeds rarely pass for a repeated one, and only repeated ones take up bits.
COUNT_SLOTS = 1 << 31
MOST = 2**16 - 1  # counts stop here
FLUSH_SEEDS = 1 << 20
LAST = 2**63 - 1  # order of documents without an id

RUNS = ("doc", "row", "start", "stop")


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8-byte words that start at every byte of ``data`` but the last seven."""
    return np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))


def name(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """One 64-bit name for each triple."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    for other in (b, c):
        x = (x ^ (x >> np.uint64(29)) ^ other) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def sample(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions with their seed's hash, and the first and last string each was chosen in.

    ``data`` holds documents one after the other, with ``ends``, and 8 bytes of padding.
    """
    size = int(ends[-1]) if len(ends) else 0
    if size < LENGTH:
        none = np.zeros(0, "i8")
        return none, none.astype("u8"), none, none
    words = words_at(data)
    hashes = name(words[: size - SEED + 1], words[8 : size - SEED + 9], np.uint64(SEED))
    # The position in the low bits makes the leftmost of equal seeds the least.
    bits = np.uint64(max(1, int(size).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype="u8")
    span = 1
    while 2 * span <= STARTS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < STARTS:
        least = np.minimum(least[: len(least) - (STARTS - span)], least[STARTS - span :])
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
    # Strings must end within their document.
    first = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(size + 1, "i4")
    long_enough = ends - first >= LENGTH
    np.add.at(inside, first[long_enough], 1)
    np.add.at(inside, ends[long_enough] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(inside)[: len(chosen)] > 0)
    chosen = chosen[strings]
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1])])) if len(chosen) else strings
    last = np.concatenate([new[1:] - 1, [len(chosen) - 1]]) if len(chosen) else strings
    return chosen[new], hashes[chosen[new]], strings[new], strings[last]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, slice]]:
    """Texts of about ``CHUNK`` bytes laid end to end, with their ends and rows."""
    sizes, at = np.cumsum([0, *pc.binary_length(batch.column("bytes")).to_pylist()]), 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(sizes, sizes[at] + CHUNK, side="right")) - 1)
        texts = batch.column("bytes").slice(at, upto - at).to_pylist()
        yield b"".join(texts) + bytes(8), sizes[at + 1 : upto + 1] - sizes[at], slice(at, upto)
        at = upto


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count slots of all sampled seeds, as compressed gaps between sorted slots, by part of the filter."""
    width, held = COUNT_SLOTS // FILTER_PARTS, []

    def flush() -> pa.RecordBatch:
        slots = np.sort(np.concatenate(held))
        cuts = np.searchsorted(slots, np.arange(FILTER_PARTS + 1) * width)
        parts = [np.diff(slots[a:b], prepend=i * width).astype("<u4") for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        held.clear()
        return pa.record_batch({
            "part": pa.array(range(FILTER_PARTS), "int32"),
            "seeds": pa.array([len(x) for x in parts], "int32"),
            "gaps": pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in parts], "binary"),
        })

    for batch in batches:
        for data, ends, _ in _chunks(batch):
            held.append((sample(np.frombuffer(data, "u1"), ends)[1] % np.uint64(COUNT_SLOTS)).astype("i8"))
            if sum(map(len, held)) >= FLUSH_SEEDS:
                yield flush()
    if held:
        yield flush()


def _repeated_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part of the filter: bits of the count slots that two or more seeds fall into, and the crowded slots."""
    width, part = COUNT_SLOTS // FILTER_PARTS, 0
    counts = np.zeros(width, "u2")
    for batch in batches:
        for part, seeds, gaps in zip(*(batch.column(name).to_pylist() for name in ("part", "seeds", "gaps"))):
            slots = np.cumsum(np.frombuffer(pa.decompress(gaps, 4 * seeds, "zstd"), "<u4"), dtype="i8")
            heads = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])[: len(slots)])
            more = np.diff(np.append(heads, len(slots)))
            counts[slots[heads]] = np.minimum(counts[slots[heads]] + more, MOST)
    repeated = (counts > 1).reshape(-1, FILTER_SLOTS // FILTER_PARTS).any(axis=0)
    bits = np.packbits(repeated, bitorder="little").tobytes()
    crowded = (np.flatnonzero(counts > GROUP_ROWS) + part * width).astype("<i8").tobytes()
    yield pa.record_batch({
        "part": pa.array([part], "int32"), "bits": pa.array([bits], "binary"), "crowded": pa.array([crowded], "binary"),
    })


def filter_slots(counted: np.ndarray) -> np.ndarray:
    """The filter slot that each count slot shares with seven others."""
    part, width = counted // np.uint64(COUNT_SLOTS // FILTER_PARTS), np.uint64(FILTER_SLOTS // FILTER_PARTS)
    return part * width + counted % width


def repeated_seeds(texts: DataFrame) -> Broadcast[tuple[bytes, bytes]]:
    """Filter of ``FILTER_SLOTS`` bits that holds every seed sampled twice or more in column ``bytes``.

    With it come the count slots, as 8-byte numbers, that hold more than ``GROUP_ROWS`` samples.
    """
    counted = texts.select("bytes").mapInArrow(_slot_counts, "part int, seeds int, gaps binary")
    rows = counted.groupBy("part").applyInArrow(_repeated_slots, "part int, bits binary, crowded binary").collect()
    found = {row["part"]: bytes(row["bits"]) for row in rows}
    empty = bytes(FILTER_SLOTS // FILTER_PARTS // 8)
    bits = b"".join(found.get(i, empty) for i in range(FILTER_PARTS))
    return texts.sparkSession.sparkContext.broadcast((bits, b"".join(bytes(row["crowded"]) for row in rows)))


def _later_copies(
    words: np.ndarray, first: np.ndarray, last: np.ndarray, ahead: np.ndarray, doc: np.ndarray
) -> np.ndarray:
    """Whether an equal stretch belongs to a document with a smaller id."""
    names = name(string_names(words, first), string_names(words, last), (64 * (last - first) + ahead).astype("u8"))
    _, group = np.unique(names, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, LAST)
    np.minimum.at(least, group, doc)
    return doc > least[group]


def in_smaller_doc(doc: np.ndarray, names: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Whether a string with the same two names belongs to a smaller ``doc``."""
    order = np.lexsort((doc, checks, names))
    doc, names, checks = doc[order], names[order], checks[order]
    heads = np.append(True, (names[1:] != names[:-1]) | (checks[1:] != checks[:-1]))[: len(doc)]
    found = np.zeros(len(doc), bool)
    found[order] = doc > doc[heads][np.cumsum(heads) - 1]
    return found


def _blocks(columns: dict[str, pa.Array], bucket: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The rows of each bucket as a compressed Arrow stream."""
    order = np.argsort(bucket, kind="stable")
    rows = pa.record_batch(columns).take(pa.array(order))
    buckets, heads = np.unique(bucket[order], return_index=True)
    for number, start, stop in zip(buckets.tolist(), heads, [*heads[1:], len(bucket)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows.slice(start, stop - start))
        yield number, sink.getvalue().to_pybytes()


def _samples(
    buckets: int, repeated: Broadcast[tuple[bytes, bytes]]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strings(
        words: np.ndarray, first: np.ndarray, last: np.ndarray, begin: np.ndarray, doc: np.ndarray, row: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """The strings of crowded seeds: runs of those that an earlier text here has, and the others by name."""
        counts = last - first + 1
        owner = np.repeat(np.arange(len(first)), counts)
        at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin, doc, row = begin[owner], doc[owner], row[owner]
        names, checks = string_names(words, at), string_checks(words, at)
        late = in_smaller_doc(doc, names, checks)
        if late.any():
            where = np.flatnonzero(late)
            new = np.append(True, at[where[1:]] != at[where[:-1]] + 1)
            heads, tails = where[new], where[np.append(new[1:], True)]
            runs = doc[heads], row[heads], at[heads] - begin[heads], at[tails] - begin[tails] + LENGTH
            yield from _blocks(dict(zip(RUNS, map(pa.array, runs))), (row[heads] % buckets).astype("i4"))
        if not late.all():
            columns = {"doc": doc, "row": row, "start": at - begin, "name": names, "check": checks}
            yield from _blocks(
                {key: pa.array(x[~late]) for key, x in columns.items()},
                (names[~late] % np.uint64(buckets)).astype("i4"),
            )

    def chunk(bytes_: bytes, ends: np.ndarray, doc: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, bytes]]:
        data, found = np.frombuffer(bytes_, "u1"), np.frombuffer(repeated.value[0], "u1")
        seeds, hashes, first, last = sample(data, ends)
        counted = hashes % np.uint64(COUNT_SLOTS)
        slots = filter_slots(counted)
        again = (found[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1") & 1).astype(bool)
        crowded = again & np.isin(counted, np.frombuffer(repeated.value[1], "<i8").astype("u8"))
        if crowded.any():
            owner = np.searchsorted(ends, first[crowded], side="right")
            begin = np.append(0, ends)[owner]
            yield from strings(words_at(data), first[crowded], last[crowded], begin, doc[owner], row[owner])
            again &= ~crowded
        seeds, hashes, first, last = seeds[again], hashes[again], first[again], last[again]
        owner = np.searchsorted(ends, first, side="right")
        start, ahead = first - np.append(0, ends)[owner], seeds - first
        doc, row, bucket = doc[owner], row[owner], (hashes % np.uint64(buckets)).astype("i4")
        late = _later_copies(words_at(data), first, last, ahead, doc)
        if late.any():
            stop = start + last - first + LENGTH
            yield from _blocks(dict(zip(RUNS, (pa.array(x[late]) for x in (doc, row, start, stop)))), bucket[late])
        kept = ~late
        if kept.any():
            stretches = [bytes_[a : b + LENGTH] for a, b in zip(first[kept].tolist(), last[kept].tolist())]
            yield from _blocks({
                "doc": pa.array(doc[kept]), "row": pa.array(row[kept]), "start": pa.array(start[kept]),
                "ahead": pa.array(ahead[kept].astype("i1")), "stretch": pa.array(stretches, "binary"),
            }, bucket[kept])

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc", "row"))
            for data, ends, rows in _chunks(batch):
                for number, block in chunk(data, ends, doc[rows], row[rows]):
                    yield pa.record_batch({"bucket": pa.array([number], "int32"), "block": pa.array([block], "binary")})

    return samples


def string_names(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Names of the ``LENGTH``-byte strings that start at positions ``at``."""

    def name_24(start: np.ndarray) -> np.ndarray:
        return name(words[start], words[start + 8], words[start + 16])

    return name(name_24(at), name_24(at + 24), name_24(at + LENGTH - 24))


def string_checks(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Second names of the same strings, made in another way: strings equal in both are taken for equal."""
    found = name(words[at + LENGTH - 8], words[at], words[at + 8])
    for step in (16, 32):
        found = name(found, words[at + step], words[at + step + 8])
    return found


def covered_strings(doc: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(stretch, offset)`` of each string that a stretch of a smaller ``doc`` has as well."""
    data = np.frombuffer(b"".join(x.ljust(WIDTH, b"\0") for x in stretches) + bytes(8), "u1")
    words = words_at(data)
    counts = np.array([len(x) for x in stretches]) - LENGTH + 1
    owner = np.repeat(np.arange(len(stretches)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = owner * WIDTH + offset
    names = string_names(words, at)
    order = np.lexsort((doc[owner], names))
    at, names, docs = at[order], names[order], doc[owner[order]]
    # Neighbours with one name are compared on all bytes.
    same = names[1:] == names[:-1]
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same &= words[at[1:] + step] == words[at[:-1] + step]
    heads = np.concatenate([[True], ~same])
    least = docs[np.flatnonzero(heads)][np.cumsum(heads) - 1]
    found = np.sort(order[docs > least])
    return owner[found], offset[found]


def _runs(table: pa.Table) -> pa.Table:
    """Runs of covered bytes in the stretches of some seeds."""
    doc = table["doc"].to_numpy()
    owner, offset = covered_strings(doc, table["stretch"].to_pylist())
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    of, start = owner[first], table["start"].to_numpy()
    columns = doc[of], table["row"].to_numpy()[of], start[of] + offset[first], start[of] + offset[last] + LENGTH
    return pa.table(dict(zip(RUNS, columns)))


def _late_strings(table: pa.Table) -> pa.Table:
    """Runs of one string each: those of crowded seeds that a smaller document has as well."""
    doc, row, start, names, checks = (table[key].to_numpy() for key in ("doc", "row", "start", "name", "check"))
    late = in_smaller_doc(doc, names, checks)
    return pa.table(dict(zip(RUNS, (doc[late], row[late], start[late], start[late] + LENGTH))))


def _compare(bucket: pa.Table) -> pa.Table:
    """All covered runs that the blocks of one bucket hold or lead to."""
    parts = [pa.ipc.open_stream(block.as_buffer()).read_all() for block in bucket["block"]]
    none = pa.table({name: pa.array([], "int64") for name in RUNS})
    found = [none, *(part for part in parts if "stop" in part.column_names)]
    if strings := [part for part in parts if "name" in part.column_names]:
        found.append(_late_strings(pa.concat_tables(strings)))
    del strings
    if stretches := [part for part in parts if "stretch" in part.column_names]:
        table = pa.concat_tables(stretches).combine_chunks()
        del parts, stretches
        found_at = np.cumsum([0, *pc.binary_length(table["stretch"]).to_pylist()])[:-1]
        words = words_at(np.frombuffer(b"".join(x.as_buffer() for x in table["stretch"]), "u1"))
        at = found_at + table["ahead"].to_numpy()
        seed = name(words[at], words[at + 8], np.uint64(SEED))
        del words, at, found_at
        order = np.argsort(seed, kind="stable")
        seed, doc = seed[order], table["doc"].to_numpy()[order]
        heads = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
        # A seed in one document only has nothing to cover.
        shared = np.maximum.reduceat(doc, heads) != np.minimum.reduceat(doc, heads)
        sizes = np.diff(np.append(heads, len(seed)))
        order, sizes = order[np.repeat(shared, sizes)], sizes[shared]
        cuts = np.cumsum(sizes)
        start = 0
        while start < len(order):
            stop = int(cuts[min(np.searchsorted(cuts, start + GROUP_ROWS), len(cuts) - 1)])
            found.append(_runs(table.take(pa.array(order[start:stop]))))
            start = stop
    return pa.concat_tables(found)


def _compress(texts: pd.Series) -> pd.Series:
    return texts.map(zstandard.ZstdCompressor().compress)


def _remove(compressed: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for data, found in zip(compressed.map(zstandard.ZstdDecompressor().decompress), runs):
        change = np.zeros(len(data) + 1, "i4")
        if found is not None:
            np.add.at(change, found >> 32, 1)
            np.add.at(change, found & 0xFFFFFFFF, -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        kept = np.frombuffer(data, "u1")[~gone].tobytes() if spans else data
        rows.append((len(data), int(gone.sum()), spans, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def set_copies_aside(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` without copies of a text with a smaller ``doc``, and those copies.

    Texts without a possible copy are not shuffled, see ``exact_dedup``. Texts
    shorter than ``LENGTH`` bytes share no string and are not set aside.
    """
    marked = texts.withColumn("digest", F.unhex(F.sha2("bytes", 256)))
    blooms = stored(repeated_filter(marked.select("digest")), "suffix_dedup")
    flagged = flag_possible_copies(marked, "digest", blooms, "possible")
    possible = flagged.filter("possible").drop("possible")
    # Stored, so that its size is known: a small table of repeated texts is broadcast, and no text moves.
    groups = possible.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    first = stored(groups.filter("first < last").select("digest", "first"), "suffix_dedup")
    copy = F.coalesce(F.col("doc") > F.col("first"), F.lit(False)) & (F.octet_length("bytes") >= LENGTH)
    possible = stored(possible.join(first, "digest", "left").select(*texts.columns, copy.alias("copy")), "suffix_dedup")
    others = flagged.filter("not possible").select(*texts.columns)
    return others.unionByName(possible.filter("not copy").drop("copy")), possible.filter("copy").drop("copy")


def remove_shared_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every row.

    ``doc_id`` must be an integer; rows without one come after all others and
    do not cover each other, and neither do rows with the same id. A null text
    is empty. Texts shorter than ``LENGTH`` bytes are never changed.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text")).select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"), F.encode("text", "UTF-8").alias("bytes"),
    )
    texts, copies = set_copies_aside(texts)
    size = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    samples = texts.select("doc", "row", "bytes").mapInArrow(
        _samples(-(-size // BUCKET_BYTES) or 1, repeated_seeds(texts)), "bucket int, block binary"
    )
    runs = samples.groupBy("bucket").applyInArrow(_compare, "doc long, row long, start long, stop long")
    found = stored(
        # A set, as rows that are equal in id and text have the same runs.
        # Start and end are below 2**31, the most that a text can hold, and share one number.
        runs.groupBy("doc", "row").agg(F.collect_set(F.shiftleft("start", 32) + F.col("stop")).alias("runs")),
        "suffix_dedup",
    )
    remove = F.pandas_udf(_remove, "n_bytes long, n_removed long, n_spans long, kept binary")
    # Only texts that may have runs are joined to them; the others pass through.
    flagged = flag_possible_copies(texts, "row", repeated_filter(found.select(F.col("row").alias("digest")), 1), "hit")
    # They travel compressed, by about a third smaller than shuffle files are by themselves.
    compress = F.pandas_udf(_compress, "binary")
    hit = flagged.filter("hit").select("doc_id", "doc", "row", compress("bytes").alias("compressed"))
    left = hit.join(found, ["doc", "row"], "left").select("doc_id", remove("compressed", "runs").alias("out"))
    length, none = F.octet_length("bytes").cast("long"), F.lit(0).cast("long")
    others = flagged.filter("not hit").select(
        "doc_id", length.alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("bytes").alias("kept")
    )
    gone = copies.select(
        "doc_id", length.alias("n_bytes"), length.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(b"").alias("kept"),
    )
    return left.select("doc_id", "out.*").unionByName(others).unionByName(gone)


def documents_without_shared_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has them, and a digest of the rest."""
    return remove_shared_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
