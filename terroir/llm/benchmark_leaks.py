"""Passages of benchmark questions and answers that have leaked into training texts.

Items and documents are normalised alike: A-Z in lower case, and words of
digits, letters and non-ASCII characters joined by one space. Every ``WINDOW``
consecutive words of an item are one pattern of an Aho-Corasick automaton, and
an item with fewer words is one pattern as a whole. The automaton reads each
document once, and what it finds is traced back to the original text.

An automaton takes memory for each character of its patterns. Items with more
than ``PART_CHARS`` of them are spread over several automatons, which read the
documents one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of
from terroir.session import table_path

WINDOW = 10
PART_CHARS = 4_000_000
CHUNK_WORDS = 1000  # longer items are cut, so that no row holds very many patterns
SLICE_ROWS = 1000

# Lower-cases A-Z and blanks all other ASCII characters but digits and letters; UTF-8 offsets stay.
WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SCHEMA = "text string, n_words bigint, n_hit bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def normalise(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def _item_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalised items; those cut in several rows keep every window whole in one of them."""
    for batch in batches:
        rows = []
        for item, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = normalise(text)
            for at in range(0, max(1, len(words) - WINDOW + 1) if words else 0, CHUNK_WORDS):
                rows.append((item, b" ".join(words[at : at + CHUNK_WORDS + WINDOW - 1]).decode()))
        items, chunks = zip(*rows) if rows else ((), ())
        yield pa.record_batch({"item_id": pa.array(items, "string"), "words": pa.array(chunks, "string")})


@lru_cache(maxsize=1)
def window_automaton(items: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    """Finds windows between spaces; a match gives the window's word count and the items that have it."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        words = text.encode().split()
        for at in range(max(1, len(words) - WINDOW + 1)):
            owners.setdefault(b" ".join(words[at : at + WINDOW]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, names in owners.items():
        # One character for each byte, as in the documents.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, names))
    automaton.make_automaton()
    return automaton


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the original text, in characters."""
    data = np.frombuffer(text.encode(), "u1")
    inside = np.frombuffer(data.tobytes().translate(WORD_BYTES), "u1") != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return chars[edges[::2]], chars[edges[1::2]]


def find_leaks(text: str, automaton: ahocorasick.Automaton, spans: list, items: list) -> tuple[int, int, list, list]:
    """``(words, words hit, spans, items)``, with what an earlier automaton found included.

    Spans are ``(start, end)`` in characters of ``text``, one for each stretch of hit words.
    """
    words = normalise(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line)) if words and len(automaton) else []
    if not matches and not spans:
        return len(words), 0, [], []
    starts, ends = word_offsets(text)
    depth, found = np.zeros(len(words) + 1, "i8"), set(items)
    np.add.at(depth, np.searchsorted(starts, [span["start"] for span in spans]), 1)
    np.add.at(depth, np.searchsorted(ends, [span["end"] for span in spans], "right"), -1)
    if matches:
        found.update(*(names for _, (_, names) in matches))
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), "u1") == 0x20)
        after = np.searchsorted(spaces, [end for end, _ in matches])  # words up to the match's end
        np.add.at(depth, after, -1)
        np.add.at(depth, after - np.array([size for _, (size, _) in matches]), 1)
    hit = np.cumsum(depth[:-1]) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    merged = [{"start": s, "end": e} for s, e in zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist())]
    return len(words), int(hit.sum()), merged, sorted(found)


def _scan(docs: DataFrame, items: tuple[tuple[str, str], ...]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = window_automaton(items)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = zip(*(part.column(name).to_pylist() for name in ("text", "spans", "items")))
                words, hit, spans, found = zip(*(find_leaks(text, automaton, *before) for text, *before in rows))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text": part.column("text"), "n_words": pa.array(words, "int64"),
                    "n_hit": pa.array(hit, "int64"), "spans": pa.array(spans, SPANS_TYPE),
                    "items": pa.array(found, pa.list_(pa.string())),
                })

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "spans", "items").mapInArrow(scan, f"doc_id {doc_type}, {SCHEMA}")


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``n_hit``, ``spans`` and ``items`` of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. A word is hit if it lies in any
    occurrence of a window. ``spans`` are the stretches of hit words as
    character offsets of ``text``, and ``items`` the ids, as text and in text
    order, whose windows occur. A null document is empty; null, empty and
    wordless items have no windows, rows with one id are one item, and a null
    id counts as ``''``.
    """
    chunks = stored(
        benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("item_id"),
                         text_of(benchmark).alias("text"))
        .mapInArrow(_item_chunks, "item_id string, words string").distinct(),
        "benchmark_leaks",
    )
    chars = chunks.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, -(-chars * WINDOW // PART_CHARS))
    part = F.pmod(F.xxhash64("item_id", "words"), F.lit(parts))
    nothing = F.from_json(F.lit("[]"), "array<struct<start: bigint, end: bigint>>")
    found = docs.select("doc_id", text_of(docs).alias("text"), nothing.alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for i in range(parts):
        # About PART_CHARS / WINDOW characters, whatever the size of the benchmark.
        items = tuple(sorted((row["item_id"], row["words"]) for row in chunks.filter(part == i).collect()))
        found = _scan(found if i == 0 else stored(found, "benchmark_leaks"), items)
    return found


def documents_with_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark items cover, and a digest of those items."""
    marked = mark_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    return marked.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
