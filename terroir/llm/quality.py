"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes that it is prose, votes that
it is junk, or abstains. No rule decides alone. Expectation-maximisation over
the votes of the whole corpus estimates how often each rule is right on prose
and on junk, without labels, and a document is kept when the posterior
probability that it is prose reaches ``KEEP_AT``. Several rules see each common
kind of junk, so a rule is trusted as far as the others bear it out: where its
junk votes mostly stand alone, it is taken to be often wrong on prose.

The votes of a document form one of at most ``3 ** len(RULES)`` patterns, so
the corpus reaches the estimator as a table of pattern counts whose size does
not grow with the data.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of, unused_name

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
KEEP_AT = 0.5

# Each rule: trait, value up to which it votes prose, value from which it votes junk.
RULES = (
    ("symbols_per_word", 0.02, 0.1),
    ("repeated_share", 0.2, 0.5),
    ("repeated_lines", 0.15, 0.35),
    ("capitals", 0.15, 0.3),
    ("exclamations_per_word", 0.05, 0.2),
    ("digits", 0.1, 0.3),
    ("long_words", 0.8, 0.92),
    ("odd_word_length", 2.5, 4.0),
    ("symbol_runs_per_word", 0.02, 0.1),
    ("punctuation", 0.06, 0.1),
)
SYMBOL_RUN = re.compile(rb"[#*$%&|<>]+")
PUNCTUATION = string.punctuation.encode()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_features(text: str) -> tuple[int, int, int, int, int, int]:
    """Counts of one text and its rules' votes as a base-3 number."""
    data = text.encode()
    words = data.split()  # splits bytes at ASCII white space only
    n = len(words)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(data.count, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    if not n:
        return 0, 0, symbols, dup_lines, 0, sum(3**i for i in range(len(RULES)))
    letters = text.encode("ascii", "replace")  # one byte a character, in any script
    traits = (
        symbols / n,
        repeats / n,
        dup_lines / len(lines),
        sum(map(str.isupper, text)) / word_chars if not text.islower() else 0.0,
        data.count(b"!") / n,
        sum(map(data.count, b"0123456789")) / word_chars,
        sum(len(word) > 3 for word in letters.split()) / n,
        abs(word_chars / n - 5.5),
        len(SYMBOL_RUN.findall(data)) / n if symbols else 0.0,
        (len(data) - len(data.translate(None, PUNCTUATION))) / word_chars,
    )
    votes = 0
    for i, (value, (_, prose, junk)) in enumerate(zip(traits, RULES)):
        votes += 3**i * (2 if value <= prose else 0 if value >= junk else 1)
    return n, word_chars, symbols, dup_lines, repeats, votes


def _features(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_features(text) for text in texts], columns=[*COUNTS, "votes"])


@dataclass(frozen=True)
class VoteModel:
    """What the votes of a corpus say about its rules and documents."""

    right: np.ndarray  # [rule] share of prose votes on prose
    wrong: np.ndarray  # [rule] share of prose votes on junk
    posterior: np.ndarray  # [pattern] probability of prose


def weigh_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Estimate every rule's accuracy, and with them each vote pattern's probability of prose.

    ``patterns`` holds one row of votes (2 prose, 1 abstain, 0 junk) per
    pattern and ``counts`` its number of documents. The model has a share of
    prose and, per rule, the chance of a prose vote on prose and on junk;
    abstentions say nothing. It starts from rules that are usually right, and
    ten made-up documents hold each estimate where the corpus says little.
    """
    prose_vote, junk_vote = (patterns == 2).astype("f8"), (patterns == 0).astype("f8")
    votes = prose_vote + junk_vote
    right, wrong = (np.full(patterns.shape[1], start) for start in (0.95, 0.7))
    share, posterior = 0.9, np.full(len(patterns), 0.9)
    for _ in range(rounds):
        odds = np.log(share / (1 - share))
        odds = odds + prose_vote @ np.log(right / wrong) + junk_vote @ np.log((1 - right) / (1 - wrong))
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        good, bad = counts * updated, counts * (1 - updated)
        share = (good.sum() + 9) / (counts.sum() + 10)
        right = (good @ prose_vote + 9.5) / (good @ votes + 10)
        wrong = (bad @ prose_vote + 7) / (bad @ votes + 10)
        done = np.abs(updated - posterior).max(initial=0) < 1e-9
        posterior = updated
        if done:
            break
    return VoteModel(right, wrong, posterior)


def score_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality``.

    Its fields are the text's counts (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (too
    short or mostly repeating itself), ``probability`` that the text is prose
    and ``kept``. A null or empty text has no words and fails. Any ``quality``
    column of ``docs`` is replaced.
    """
    docs = docs.drop("quality")
    found, votes = (unused_name(name, docs.columns) for name in ("text_features", "vote_pattern"))
    features = F.pandas_udf(_features, ", ".join(f"{name} long" for name in (*COUNTS, "votes")))
    scored = stored(docs.withColumn(found, features(text_of(docs))), "quality")
    seen = scored.groupBy(F.col(f"{found}.votes").alias("votes")).count().toPandas()
    codes = seen["votes"].to_numpy("int64")
    patterns = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    posterior = weigh_votes(patterns, seen["count"].to_numpy("float64")).posterior
    table = docs.sparkSession.createDataFrame(
        [(int(code), float(p)) for code, p in zip(codes, posterior)], f"{votes} long, {votes}_p double"
    )
    words, repeats = F.col(f"{found}.n_words"), F.col(f"{found}.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > 50 * words)
    return scored.join(F.broadcast(table), F.col(f"{found}.votes") == F.col(votes), "left").select(
        *[F.col(f"`{name}`") for name in docs.columns],
        F.struct(
            *[F.col(f"{found}.{name}") for name in COUNTS],
            failed.alias("base_failed"),
            F.col(f"{votes}_p").alias("probability"),
            (~failed & (F.col(f"{votes}_p") >= KEEP_AT)).alias("kept"),
        ).alias("quality"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, columns unchanged."""
    name = unused_name("quality", docs.columns)
    if name != "quality":
        docs, clash = docs.withColumnRenamed("quality", name), True
    else:
        clash = False
    kept = score_quality(docs).filter("quality.kept").drop("quality")
    return kept.withColumnRenamed(name, "quality") if clash else kept


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, prose probability and verdict of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality.*")
