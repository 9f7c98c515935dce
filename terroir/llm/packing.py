"""Packing tokenised documents into training sequences of fixed length.

Each document's ids fill as many whole sequences as they can. What remains, its
tail, is shorter than a sequence, and fitting tails together is a cutting-stock
problem. It is solved on the histogram of tail lengths, whose size does not
depend on the number of documents:

* A pattern is a set of length classes that fits into one sequence. A linear
  program chooses how often to use each pattern. Cutting a tail is allowed at a
  small charge, so every histogram has a solution.
* Patterns are made as needed. A knapsack over the program's dual prices finds
  the pattern that would improve it most, until none does.
* Counts are rounded to whole sequences, and tails, ranked by length, take the
  places of the patterns in order. Tails that are left over are laid end to end
  and cut at sequence boundaries.

So most tails stay whole, and only the last sequence is not nearly full.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CLASSES = 256  # length classes of the linear program
CUT_CHARGE = 0.02  # sequences that cutting one tail counts for
MIN_GAIN = 0.002  # share of a sequence that a new pattern must save
MAX_PATTERNS = 4096
RANK_PARTS = 64  # tails of one length are ranked in so many parts
CACHED_WORDS = 1_500_000

# A full stop or comma that ends a word is a token of its own; set apart, both parts are remembered for longer.
WORD_END = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")


@lru_cache(maxsize=2)
def word_encoder(path: str, end_id: int) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 16 or 32-bit numbers.

    For tokenizers that never join characters across white space, nor letters
    with punctuation: words are encoded once and remembered, in bounded memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    kind = id_type(tokenizer.get_vocab_size())
    known: dict[bytes, bytes] = {}
    end = np.array([end_id], kind).tobytes()

    def encode(text: str) -> bytes:
        words = WORD_END.sub(rb" \1", text.encode()).split()
        missing = list({word for word in words if word not in known})
        if missing:
            if len(known) + len(missing) > CACHED_WORDS:
                known.clear()
                missing = list(set(words))
            found = tokenizer.encode_batch_fast([word.decode() for word in missing], add_special_tokens=False)
            known.update(zip(missing, (np.array(e.ids, kind).tobytes() for e in found)))
        return b"".join(map(known.__getitem__, words)) + end

    return encode


def id_type(vocabulary: int) -> str:
    """Smallest number type that holds the ids of a vocabulary."""
    return "<u2" if vocabulary <= 2**16 else "<u4"


def tokenise(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``tokens``, ``tail`` (its length), ``head_ids`` and ``tail_ids`` of every row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, end_id)
        width = len(encoder(""))
        for batch in batches:
            ids = [encoder(text) for text in batch.column("text").to_pylist()]
            cuts = [len(x) // (width * length) * width * length for x in ids]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "tokens": pa.array([len(x) // width for x in ids], "int64"),
                "tail": pa.array([(len(x) - cut) // width for x, cut in zip(ids, cuts)], "int32"),
                "head_ids": pa.array([x[:cut] for x, cut in zip(ids, cuts)], "binary"),
                "tail_ids": pa.array([x[cut:] for x, cut in zip(ids, cuts)], "binary"),
            })

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        encode, f"doc_id {doc_type}, tokens long, tail int, head_ids binary, tail_ids binary"
    )


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of items that fits into ``room``, by dynamic programming."""
    price = np.full(room + 1, -1.0)  # by size; no item of a size is worth less than nothing
    price[sizes] = prices
    value, last = np.zeros(room + 1), np.zeros(room + 1, "int64")
    for space in range(1, room + 1):
        totals = value[space - 1 :: -1] + price[1 : space + 1]
        best = int(totals.argmax())
        if totals[best] > value[space - 1]:
            value[space], last[space] = totals[best], best + 1
        else:
            value[space] = value[space - 1]
    taken, space = np.zeros(room + 1, "int64"), room
    while space > 0:
        taken[last[space]] += last[space] > 0
        space -= last[space] or 1
    return value[room], taken[sizes]


def solve_patterns(demand: np.ndarray, sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of item counts) and how often the linear program uses each.

    Minimises sequences used plus charges for cut tails by the revised simplex
    method. At first every tail is cut; each round brings in the pattern that
    the knapsack finds best at the current dual prices.
    """
    m = len(demand)
    inverse, amount = np.eye(m), demand.astype("float64")
    # A tiny different surplus per class keeps ties from cycling.
    amount += 1e-6 * (1 + np.arange(m) / m)
    cost = sizes / room + CUT_CHARGE
    prices = cost.copy()
    basis: list[np.ndarray | None] = [None] * m
    for _ in range(MAX_PATTERNS):
        gain, pattern = best_pattern(np.maximum(prices, 0), sizes, room)
        if gain <= 1 + MIN_GAIN:
            break
        column = inverse @ pattern
        steps = np.where(column > 1e-9, amount / np.where(column > 1e-9, column, 1), np.inf)
        leaves = int(steps.argmin())
        if not np.isfinite(steps[leaves]):
            break
        pivot = inverse[leaves] / column[leaves]
        prices += (1 - pattern @ prices) * pivot
        inverse -= np.outer(column, pivot)
        inverse[leaves] = pivot
        step = steps[leaves]
        amount = np.maximum(amount - step * column, 0)
        amount[leaves] = step
        basis[leaves] = pattern
    used = [i for i in range(m) if basis[i] is not None]
    if not used:
        return np.zeros((0, m), "int64"), np.zeros(0)
    return np.array([basis[i] for i in used]), amount[used]


def round_patterns(demand: np.ndarray, patterns: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Whole numbers of sequences per pattern that the demand can fill."""
    whole = np.floor(amounts + 1e-4).astype("int64")
    for i in np.argsort(-(amounts - whole), kind="stable"):
        whole[i] += 1  # rounds up where tails are left
        if (whole @ patterns > demand).any():
            whole[i] -= 1
    while (over := whole @ patterns > demand).any():
        whole[np.flatnonzero((patterns[:, over] > 0).any(axis=1) & (whole > 0))[0]] -= 1
    return whole


@dataclass(frozen=True)
class PackingPlan:
    """Where the tail with a given length and rank goes."""

    length: int
    width: int  # tokens of a length class
    counts: np.ndarray  # [tail length] number of tails
    before: np.ndarray  # [tail length] tails of the same class that are shorter
    places: dict[int, list[tuple[int, int, int]]]  # class: (first place, pattern, places a sequence)
    ends: dict[int, int]  # class: number of places in patterns
    patterns: list[tuple[int, list[tuple[int, int, int]]]]  # first sequence; (class, first place, places a sequence)
    cut_start: np.ndarray  # [tail length] position of its first cut tail in the stream
    cut_sequence: int  # sequence in which the stream starts
    sequences: int

    def _length_at(self, cls: int, place: int) -> int:
        low = (cls - 1) * self.width + 1
        return low + bisect_right(self.before[low : low + self.width].tolist(), place) - 1

    def pieces(self, tail: int, rank: int) -> list[tuple[int, int, int, int]]:
        """``(start in the tail, tokens, sequence, offset)`` of the tail's pieces."""
        cls = -(-tail // self.width)
        place = int(self.before[tail]) + rank
        if place < self.ends.get(cls, 0):
            first, pattern, each = self.places[cls][bisect_right(self.places[cls], (place, 1 << 60)) - 1]
            turn, nth = divmod(place - first, each)
            start, items = self.patterns[pattern]
            offset = 0
            for other, begin, n in items:
                stop = nth if other == cls else n
                offset += sum(self._length_at(other, begin + turn * n + k) for k in range(stop))
                if other == cls:
                    return [(0, tail, start + turn, offset)]
        skipped = max(0, self.ends.get(cls, 0) - int(self.before[tail]))
        at, end, out = int(self.cut_start[tail]) + (rank - skipped) * tail, 0, []
        while end < tail:
            sequence, offset = divmod(at + end, self.length)
            size = min(tail - end, self.length - offset)
            out.append((end, size, self.cut_sequence + sequence, offset))
            end += size
        return out


def plan_packing(counts: np.ndarray, length: int) -> PackingPlan:
    """Plan for ``counts[l]`` tails of each length ``l`` below ``length``."""
    width = -(-length // CLASSES)
    classes = -(-(length - 1) // width) if length > 1 else 0
    of = -(-np.arange(length) // width)
    demand = np.bincount(of, counts, classes + 1).astype("int64")
    running = np.cumsum(counts) - counts
    before = running - (np.cumsum(demand) - demand)[of]
    present = np.flatnonzero(demand)
    patterns, amounts = np.zeros((0, len(present)), "int64"), np.zeros(0)
    if len(present):
        patterns, amounts = solve_patterns(demand[present], present, length // width)
    whole = round_patterns(demand[present], patterns, amounts) if len(patterns) else amounts.astype("int64")

    ends: dict[int, int] = {}
    places: dict[int, list[tuple[int, int, int]]] = {}
    chosen, sequence = [], 0
    for pattern, times in zip(patterns, whole):
        if not times:
            continue
        items = []
        for i in np.flatnonzero(pattern):
            cls, each = int(present[i]), int(pattern[i])
            first = ends.get(cls, 0)
            places.setdefault(cls, []).append((first, len(chosen), each))
            ends[cls] = first + each * int(times)
            items.append((cls, first, each))
        chosen.append((sequence, items))
        sequence += int(times)
    placed = np.array([ends.get(int(c), 0) for c in of])
    cut = counts - np.clip(placed - before, 0, counts)
    tokens = cut * np.arange(length)
    total = int(tokens.sum())
    return PackingPlan(
        length, width, counts, before, places, ends, chosen,
        np.cumsum(tokens) - tokens, sequence, sequence + -(-total // length),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pieces of the documents' ids, each with its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; every row is one document, null
    text is empty, and ``end_id`` closes each document. Returns ``doc_id``,
    ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (unsigned
    little-endian 32-bit numbers). A sequence's pieces follow each other from
    offset 0 without gaps. Sequence ids are unique but not consecutive.
    """
    tokens = stored(tokenise(docs, tokenizer_path, length, end_id), "packing")
    part = F.pmod(F.xxhash64("doc_id", "tail_ids"), F.lit(RANK_PARTS)).alias("part")
    tails = stored(tokens.filter("tail > 0").groupBy("tail", part).count(), "packing")
    # At most length * RANK_PARTS rows, whatever the number of documents.
    table = tails.toPandas().sort_values(["tail", "part"])
    counts = np.zeros(length, "int64")
    np.add.at(counts, table["tail"].to_numpy("int64"), table["count"].to_numpy("int64"))
    plan = plan_packing(counts, length)
    first_rank = dict(zip(
        zip(table["tail"].tolist(), table["part"].tolist()),
        (table.groupby("tail")["count"].cumsum() - table["count"]).tolist(),
    ))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")

    def batch_of(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.column("doc_id").type, *["int64"] * 5, "binary"]
        names = [field.split()[0] for field in schema.split(", ")]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def wide(ids: bytes, tokens: int) -> bytes:
        return np.frombuffer(ids, f"<u{len(ids) // tokens}").astype("<u4").tobytes()

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, tokens, tail, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = wide(ids, tokens - tail)
                rows += [(doc, at, length, tokens, None, 0, ids[4 * at : 4 * (at + length)])
                         for at in range(0, tokens - tail, length)]
            yield batch_of(rows, batch)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, tokens, tail, ids, part, nth in zip(*(c.to_pylist() for c in batch.columns)):
                ids = wide(ids, tail)
                for at, size, sequence, offset in plan.pieces(tail, first_rank[tail, part] + nth - 1):
                    piece = ids[4 * at : 4 * (at + size)]
                    rows.append((doc, tokens - tail + at, size, tokens, sequence, offset, piece))
            yield batch_of(rows, batch)

    full = (
        tokens.filter("tokens > tail").select("doc_id", "tokens", "tail", "head_ids").mapInArrow(heads, schema)
        .withColumn("sequence_id", F.lit(plan.sequences) + F.monotonically_increasing_id())
    )
    ranked = tokens.filter("tail > 0").select("doc_id", "tokens", "tail", "tail_ids", part).withColumn(
        "nth", F.row_number().over(Window.partitionBy("tail", "part").orderBy("doc_id"))
    )
    return full.unionByName(ranked.mapInArrow(places, schema))


def tokenizer_file(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
