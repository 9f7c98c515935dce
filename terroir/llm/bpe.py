"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A text is split by a pattern and each piece is encoded on its own. A piece
starts as single bytes; again and again the neighbouring pair with the lowest
rank, the leftmost if several share it, becomes one token. A segment tree over
the byte positions holds each live pair's rank, so the next pair is read from
its root and a merge changes three leaves: a piece of n bytes takes
O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, text_of

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 800_000
CACHED_BYTES = 64  # longer pieces are encoded each time
NONE = 1 << 62


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    leaves = 1 << (n - 1).bit_length()
    # A node holds rank * leaves + position of its least pair: the smallest is
    # the leftmost of the lowest rank.
    tree = [NONE] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            node //= 2
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                return
            tree[node] = least

    def pair(i: int) -> int:
        second = after[i]
        rank = ranks.get(piece[i : after[second]]) if second < n else None
        return NONE if rank is None else rank * leaves + i

    while (least := tree[1]) != NONE:
        i = least % leaves
        gone = after[i]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, NONE)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


@lru_cache(maxsize=2)
def text_encoder(path: str, pattern: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as 32-bit numbers; common pieces are remembered."""
    ranks, split = read_ranks(path), regex.compile(pattern).findall
    known: dict[str, bytes] = {}

    def encode_piece(piece: str) -> bytes:
        data = piece.encode()
        ids = np.array(merge(data, ranks), "<i4").tobytes()
        if len(data) <= CACHED_BYTES:
            if len(known) >= CACHED_PIECES:
                known.clear()
            known[piece] = ids
        return ids

    return lambda text: b"".join([known.get(piece) or encode_piece(piece) for piece in split(text)])


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks_path, pattern)
        for batch in batches:
            ids = [encoder(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="int32")
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, values)})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(encode, f"doc_id {doc_type}, ids array<int>")


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for."""

    def decode(column: pd.Series) -> pd.Series:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        return column.map(lambda row: b"".join(map(tokens.__getitem__, row.tolist())), na_action="ignore")

    return F.pandas_udf(decode, "binary")(ids)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(documents(spark, data_dir), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
