"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Tokenizer A is byte-level BPE, tokenizer B a SentencePiece model that puts a
space before each text; A reads the text behind the same space, so both cover
the same bytes. Where tokens of both end at one byte, the text is cut into
groups, and the two tokens that end there are linked.

Ends are found in lockstep: vectors hold one pointer into the A tokens and one
into the B tokens for every document of a batch, and each step advances all
pointers whose token ends first. Finished documents leave the vectors. Long
texts take part in several places at once, so that steps stay few.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.bpe import SPLIT_PATTERN
from terroir.llm.packing import id_type, tokenizer_file
from terroir.llm.tables import documents, stored, text_of

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"
LANE_BYTES = 1024  # of a text that one place of the vectors covers
SLICE_CHARS = 2_000_000  # of text aligned at once
SLICE_ROWS = 500
TOKENS = ("a_ids", "b_ids", "a_ends", "b_ends")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and up.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def load_a(path: str) -> tuple:
    """Encoder of a byte-level BPE file, and the bytes of each id.

    Ids follow the order of merges, so they serve as ranks; special tokens are left out.
    """
    import tiktoken

    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = lambda text: encoding.encode_to_numpy(text, disallowed_special=())
    return encode, {i: token for token, i in ranks.items()}


@lru_cache(maxsize=1)
def load_b(path: str) -> tuple:
    """Encoder of a SentencePiece model, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {
        i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    }
    return lambda text: model.encode(text, num_threads=1), pieces


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each A and each B token ends together with one of the other side.

    ``ends_*`` are rising byte offsets over all texts of a batch, ``starts``
    where each text starts; both tokenizers end at the last byte of every text.
    """
    linked_a, linked_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    size = int(ends_a[-1]) if len(ends_a) else 0
    lanes = -(-np.diff(starts, append=size) // LANE_BYTES)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    first = np.repeat(starts, lanes) + nth * LANE_BYTES
    a, b = (np.searchsorted(ends, first, "right") for ends in (ends_a, ends_b))
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    while True:
        live = (a < stop_a) & (b < stop_b)
        if not live.all():
            a, b, stop_a, stop_b = a[live], b[live], stop_a[live], stop_b[live]
        if not len(a):
            return linked_a, linked_b
        ahead = ends_a[a] - ends_b[b]
        together = ahead == 0
        linked_a[a[together]] = True
        linked_b[b[together]] = True
        a = a + (ahead <= 0)
        b = b + (ahead >= 0)


def align(texts: list[str], path_a: str, path_b: str) -> dict[str, pa.Array]:
    """``a_ids``, ``b_ids``, ``a_ends`` and ``b_ends`` of every text, see ``align_tokens``."""
    encode_a, bytes_a = load_a(path_a)
    encode_b, bytes_b = load_b(path_b)
    none = np.zeros(0, "u4")
    a_ids, b_ids, sizes = [], [], []
    for text in texts:
        data, a, b = b" " + text.encode(), none, none
        if text:
            a, b = encode_a(" " + text), encode_b(text)
        # Byte-level BPE always gives a text back; the other model may have normalised it.
        if b"".join(map(bytes_b.__getitem__, b)) != data:
            a, b, data = none, none, b""
        a_ids.append(a)
        b_ids.append(np.array(b, "u4"))
        sizes.append(len(data))
    columns, ends, edges = {}, [], []
    for name, ids, known in (("a", a_ids, bytes_a), ("b", b_ids, bytes_b)):
        lengths = np.zeros(max(known) + 1, "i8")
        lengths[list(known)] = [*map(len, known.values())]
        ends.append(np.cumsum(lengths[np.concatenate(ids)]))
        edges.append(np.cumsum([0, *map(len, ids)]).tolist())
        kind = id_type(max(known) + 1)
        columns[f"{name}_ids"] = pa.array([row.astype(kind).tobytes() for row in ids], "binary")
    for name, linked, edge in zip("ab", common_ends(*ends, np.cumsum(sizes) - sizes), edges):
        marks = linked.tobytes()
        columns[f"{name}_ends"] = pa.array([marks[i:j] for i, j in zip(edge, edge[1:])], "binary")
    return columns


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id``, ``a_ids``, ``b_ids``, ``a_ends`` and ``b_ends`` of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Ids are
    little-endian numbers, of 16 bits if the vocabulary allows it. ``a_ends``
    and ``b_ends`` have a byte for each token: 1 if it ends a group, else 0.
    The i-th tokens marked in both are linked. Special tokens in a text are
    read as plain text. A null or empty text, and one that the SentencePiece
    model does not give back byte by byte, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            blocks = np.cumsum([len(text) for text in texts]) // SLICE_CHARS
            cuts = (np.flatnonzero(np.diff(blocks)) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(texts)]):
                if start < end:
                    ids = batch.column("doc_id").slice(start, end - start)
                    yield pa.record_batch({"doc_id": ids, **align(texts[start:end], path_a, path_b)})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(f"{name} binary" for name in TOKENS)
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, f"doc_id {doc_type}, {schema}")


def _tokens(ids: pa.Array, ends: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, and whether each ends a group."""
    flat, marks = b"".join(ids.to_pylist()), b"".join(ends.to_pylist())
    width = len(flat) // max(1, len(marks)) or 2
    return np.frombuffer(flat, f"<u{width}").astype("i8"), np.frombuffer(marks, bool)


def _link_keys(a_ids: pa.Array, b_ids: pa.Array, a_ends: pa.Array, b_ends: pa.Array) -> np.ndarray:
    """Both ids of every link, in one number."""
    a, b = (ids[marks] for ids, marks in (_tokens(a_ids, a_ends), _tokens(b_ids, b_ends)))
    return a << 32 | b


def _slices(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
    for at in range(0, len(columns[0]), SLICE_ROWS):
        yield [column.slice(at, SLICE_ROWS) for column in columns]


def count_links(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id`` and ``n``, the number of links between them in the whole corpus.

    Of two linked tokens one ends with the other, so there are at most as many
    pairs as the tokens of both vocabularies have bytes, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals = np.zeros(0, "i8"), np.zeros(0, "i8")
        for batch in batches:
            for columns in _slices(batch.columns):
                new, n = np.unique(_link_keys(*columns), return_counts=True)
                keys, at = np.unique(np.concatenate((keys, new)), return_inverse=True)
                totals = np.bincount(at, np.concatenate((totals, n)), len(keys)).astype("i8")
        yield pa.record_batch({"a_id": (keys >> 32).astype("i4"), "b_id": keys.astype("i4"), "n": totals})

    links = aligned.select(*TOKENS).mapInArrow(count, "a_id int, b_id int, n bigint")
    return links.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def link_strength(counts: DataFrame) -> Column:
    """``n_links``, ``n_best`` and ``count_sum`` of a row of aligned tokens, as a struct.

    ``n_links`` is also the number of groups. ``n_best`` counts the links that their B token has more often than or as
    often as any other, and ``count_sum`` adds up the corpus counts of all.
    """
    table = counts.toArrow().to_pandas()  # bounded by the vocabularies, see count_links
    table["best"] = table["n"] == table.groupby("b_id")["n"].transform("max")
    table["key"] = table["a_id"].astype("int64") * 2**32 + table["b_id"]
    table = table.sort_values("key")
    keys, n, best = (table[name].to_numpy() for name in ("key", "n", "best"))

    def strength(*columns: pa.Array) -> pa.Array:
        sums = [np.zeros((3, 0), "i8")]
        for part in _slices(columns):
            at = np.searchsorted(keys, _link_keys(*part))
            links = [marks.count(1) for marks in part[2].to_pylist()]
            running = [np.concatenate(([0], np.cumsum(values[at], dtype="i8"))) for values in (best, n)]
            sums.append([links, *(np.diff(total[np.cumsum([0, *links])]) for total in running)])
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(sums, axis=1))], names)

    names = ["n_links", "n_best", "count_sum"]
    return F.arrow_udf(strength, ", ".join(f"{name} bigint" for name in names))(*TOKENS)


@lru_cache(maxsize=1)
def _written_ids(size: int) -> list[bytes]:
    """Decimal ids, each with a comma, a bar and a semicolon."""
    return [b"%d%c" % (i, end) for i in range(size) for end in b",|;"]


def written_groups(a_ids: pa.Array, b_ids: pa.Array, a_ends: pa.Array, b_ends: pa.Array) -> Iterator[bytes]:
    """Every row's groups as text, such as ``1,2|3;4|5,6``: A ids, a bar and B ids."""
    (a, last_a), (b, last_b) = _tokens(a_ids, a_ends), _tokens(b_ids, b_ends)
    # A token comes after its own side's earlier ones and the other side's groups before it.
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    line = np.empty(len(a) + len(b), "i8")
    line[np.arange(len(a)) + np.concatenate(([0], ends_b))[group_a]] = 3 * a + last_a
    line[np.arange(len(b)) + ends_a[group_b]] = 3 * b + 2 * last_b
    known = _written_ids(1 << max(16, int(line.max(initial=0) // 3).bit_length()))
    start = 0
    for n in (len(x) + len(y) for x, y in zip(a_ends.to_pylist(), b_ends.to_pylist())):
        yield b"".join(map(known.__getitem__, line[start : start + n].tolist()))[:-1]
        start += n


def _digests(*columns: pa.Array) -> pa.Array:
    texts = (text for part in _slices(columns) for text in written_groups(*part))
    return pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in texts], "string")


def documents_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the tokens of both tokenizers, their groups and links, and how common those links are."""
    paths = tokenizer_file(TOKENIZER_A), tokenizer_file(TOKENIZER_B)
    aligned = stored(align_tokens(documents(spark, data_dir), *paths), "token_alignment")
    count = lambda marks: F.octet_length(marks).cast("long")
    return aligned.select(
        "doc_id",
        count("a_ends").alias("n_a"),
        count("b_ends").alias("n_b"),
        link_strength(count_links(aligned)).alias("links"),
        F.arrow_udf(_digests, "string")(*TOKENS).alias("groups_sha256"),
    ).select(
        "doc_id", "n_a", "n_b", F.col("links.n_links").alias("n_groups"),
        "links.n_links", "links.n_best", "links.count_sum", "groups_sha256",
    )
