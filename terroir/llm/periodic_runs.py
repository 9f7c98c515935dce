"""Passages that repeat themselves back to back, such as a sentence printed over and over.

A run is a stretch of consecutive words with a smallest period ``q``: words
``q`` apart are equal throughout, and no neighbouring word extends it. Runs of
at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods count.

A suffix automaton reads the words one by one. The suffix links of its states
form a tree, and the path from a new prefix's state to the root holds all
suffixes that end there. A link-cut structure keeps that tree in paths whose
states share their last occurrence, so recolouring the path of an appended word
visits one segment per earlier end. If the ends are ``p`` words apart and the
common suffix has ``p`` words or more, both together are a square of period
``p``, which is then extended to its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terroir.llm.tables import text_of

MIN_WORDS = 24
MIN_PERIODS = 3
# Any so many consecutive words of a run occur in it again, one period away.
WINDOW = min(max(MIN_WORDS, MIN_PERIODS * q) - 2 * q for q in range(1, MIN_WORDS + 1))
SLICE_ROWS = 500

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def repeating_stretches(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the parts in which every word lies in a repeated window.

    Each run lies inside one of them, so the rest of a text needs no automaton.
    """
    if len(words) < MIN_WORDS:
        return
    windows, width = np.fromiter(map(hash, words), "i8", len(words)).view("u8"), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while width < WINDOW:
        step = min(width, WINDOW - width)
        with np.errstate(over="ignore"):
            windows = (windows[:-step] ^ (windows[:-step] >> np.uint64(29))) * factor + windows[step:]
        width += step
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return
    depth = np.zeros(len(words) + 1, "i8")
    repeated = np.union1d(order[1:][equal], order[:-1][equal])
    depth[repeated] += 1
    depth[repeated + WINDOW] -= 1
    covered = np.diff((np.cumsum(depth) > 0).astype("i1"), prepend=0)
    for start, end in zip(np.flatnonzero(covered > 0).tolist(), np.flatnonzero(covered < 0).tolist()):
        if end - start >= MIN_WORDS:
            yield start, end


def squares(words: list) -> Iterator[tuple[int, int, int]]:
    """``(end, period, common)``: the ``common`` words up to ``end`` also end ``period`` words earlier.

    Only pairs with ``period <= common`` are given, and for each suffix only its last earlier end.
    """
    # The automaton; state 0 is the empty suffix.
    longest, link, following = [0], [-1], [{}]
    # Splay trees of paths, ordered by depth. The parent of a tree's top is the state above its path.
    upper, lower, parent, seen = [-1], [-1], [-1], [-1]

    def add(length: int, to: dict) -> int:
        longest.append(length)
        link.append(0)
        following.append(to)
        upper.append(-1)
        lower.append(-1)
        parent.append(-1)
        seen.append(-1)
        return len(link) - 1

    def rotate(x: int, p: int) -> None:
        above = parent[p]
        if upper[p] == x:
            moved = upper[p] = lower[x]
            lower[x] = p
        else:
            moved = lower[p] = upper[x]
            upper[x] = p
        if moved >= 0:
            parent[moved] = p
        parent[p], parent[x] = x, above
        if above >= 0:
            if upper[above] == p:
                upper[above] = x
            elif lower[above] == p:
                lower[above] = x

    def splay(x: int) -> None:
        while (p := parent[x]) >= 0 and (upper[p] == x or lower[p] == x):
            above = parent[p]
            seen[x] = seen[p]  # the top holds the last occurrence of the whole path
            if above >= 0 and (upper[above] == p or lower[above] == p):
                seen[x] = seen[above]
                rotate(*((p, above) if (upper[p] == x) == (upper[above] == p) else (x, p)))
            rotate(x, parent[x])

    last = 0
    for end, word in enumerate(words):
        new, state = add(end + 1, {}), last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        above = 0
        if state >= 0:
            above = following[state][word]
            if longest[above] != longest[state] + 1:
                # Shorter suffixes get a state of their own, right above the old one on its path.
                old, above = above, add(longest[state] + 1, following[above].copy())
                link[above], link[old] = link[old], above
                splay(old)
                upper[above], parent[above], upper[old] = upper[old], old, above
                if upper[above] >= 0:
                    parent[upper[above]] = above
                while state >= 0 and following[state].get(word) == old:
                    following[state][word] = above
                    state = link[state]
        link[new] = parent[new] = above
        last = path = new
        while above >= 0:
            splay(above)
            period = end - seen[above]
            if seen[above] >= 0 and period <= longest[above]:
                yield end, period, longest[above]
            if lower[above] >= 0:
                seen[lower[above]] = seen[above]  # what lies below keeps its last occurrence
            lower[above] = path
            path, above = above, parent[above]
        seen[path] = end


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period."""
    runs = []
    for first, stop in repeating_stretches(words):
        part, known = words[first:stop], {}
        for end, period, common in squares(part):
            if known.get(period, -1) >= end:
                continue
            start, end = end - period - common + 1, end + 1
            while end < len(part) and part[end] == part[end - period]:
                end += 1
            known[period] = end - 1
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((first + start, end - start, period))
    return sorted(runs)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with one period left of each run."""
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~gone).tolist()] if runs else words


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are what ASCII white space separates. ``runs`` holds start, length and
    period in words, and ``collapsed`` the words outside later periods, joined
    by one space. A null, empty or blank text has no words, no runs and an
    empty ``collapsed``; equal rows give equal results.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                words = [text.encode().split() for text in part.column("text").to_pylist()]
                runs = [find_runs(row) for row in words]
                named = [[dict(zip(("start", "length", "period"), run)) for run in row] for row in runs]
                kept = [b" ".join(without_repeats(*row)).decode() for row in zip(words, runs)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(map(len, words), "int64"),
                    "runs": pa.array(named, RUNS_TYPE), "collapsed": pa.array(kept, "string"),
                })

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        collapse, f"doc_id {doc_type}, n_words bigint, runs {RUNS}, collapsed string"
    )
