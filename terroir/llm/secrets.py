"""Secrets in texts: known formats, and strings too random to be words.

Three patterns find secrets by their form: assignments to names such as
``password`` or ``api_key``, access keys that start with ``AKIA``, and long
lower-case hexadecimal strings. A fourth finder needs no known form. It slides
a window over every long unbroken string and measures the Shannon entropy of
the window's characters, updating the counts by one character in and one out.
Once a window counts as random, the whole string is taken for a secret.
What counts as random depends on the string's character class. Strings of an
allowed form, such as UUIDs or web addresses, are passed over.

Spans are given in code points, with the end exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, text_of, unused_name

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")

ONE_CASE = re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+")

# Character classes from narrow to wide, with the entropy in bits per
# character from which a window counts as random. Numbers are left to the
# personal-data scan. Long words of one case reach as many bits as random
# letters do and are told from them by their letter pairs.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.1),
    (ONE_CASE, 3.3),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z]+"), 3.9),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)

# Forms that look random and are no secret: UUIDs, paths and compound words
# whose parts are all words or numbers, and published sample keys.
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"[/_=-]*(([A-Z]?[a-z]{2,14}|[A-Z]{2,14}|[0-9]{1,8})([/_=-]+|$))+"),
    re.compile(r".*EXAMPLE(KEY)?"),
)

# For each letter, those that follow it in at least one of 1000 letter pairs of
# English, German, French, Spanish, Italian, Dutch, Portuguese or Swedish text.
FOLLOWERS = (
    "a:abcdghijklmnprstuvyz b:aeijlorsu c:acehiklortu d:adeinorstu e:abcdefghiklmnpqrstuvxyz f:aefilortu "
    "g:aeghilnorstu h:aeilnortu i:abcdefgjklmnopqrstuvz j:aen k:aenorstv l:adehijklnostuy m:abeimnopsu "
    "n:abcdefghiklnoprstuvwz o:bcdegiklmnoprstuvw p:aceilmoprstuz q:u r:abcdegiklmnorstuvwyz "
    "s:aceghiklopstuy t:abdefhinoprstuvyz u:abcdefgilmnprstvwxz v:aeios w:aehio x:ceipt y:cpt z:aeiotuz"
)
COMMON_PAIRS = {row[0] + letter for row in FOLLOWERS.split() for letter in row[2:]}
RARE_PAIRS = 6  # other pairs in a window from which its letters are no words

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_windows(text: str, threshold: float) -> Iterator[int]:
    """Starts of the windows of ``text`` whose entropy reaches ``threshold``."""
    counts: dict[str, int] = {}
    total = 0.0
    # Entropy is log2(WINDOW) - total / WINDOW, with total the sum of n * log2(n).
    limit = (math.log2(WINDOW) - threshold) * WINDOW + 1e-9
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += _TERM[n + 1] - _TERM[n] if n < WINDOW else 0.0
        counts[char] = n + 1
        if i >= WINDOW - 1:
            if total <= limit:
                yield i - WINDOW + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1


def unlike_words(letters: str) -> bool:
    """Whether ``letters`` has too many pairs that words seldom have."""
    lower = letters.lower()
    return sum(a + b not in COMMON_PAIRS for a, b in zip(lower, lower[1:])) >= RARE_PAIRS


def is_random(text: str, threshold: float) -> bool:
    """Whether a window of ``text`` reaches ``threshold`` and, if all letters have one case, is unlike words."""
    windows = random_windows(text, threshold)
    if ONE_CASE.fullmatch(text):
        return any(unlike_words(text[start : start + WINDOW]) for start in windows)
    return next(windows, None) is not None


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` ordered by start, then kind as in ``KINDS``."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for match in CANDIDATE.finditer(text):
        found, start = match[0], match.start()
        # Any long hexadecimal run lies inside a candidate.
        spans += [("hex", start + m.start(), start + m.end()) for m in HEX.finditer(found)]
        if any(form.fullmatch(found) for form in ALLOWED):
            continue
        threshold = next(limit for kind, limit in CLASSES if kind.fullmatch(found))
        # One random window gives the whole string away: a part left over would still be a part of the secret.
        if threshold < math.log2(WINDOW) and is_random(found, threshold):
            spans.append(("entropy", start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str = "[SECRET]") -> str:
    """``text`` with every stretch covered by spans replaced by ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts])


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: mask_spans(text, find_secrets(text)), na_action="ignore")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; no spans for null or empty text."""
    spans = F.pandas_udf(_spans, "array<struct<kind: string, start: long, end: long>>")
    return docs.select("doc_id", spans(text_of(docs)).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; every row stays.

    ``n_chars``, where present, follows the new text of changed rows. Null
    texts stay null and texts without secrets are unchanged.
    """
    masked = unused_name("masked_text", docs.columns)
    out = docs.withColumn(masked, F.pandas_udf(_masked, "string")(F.col("text").cast("string")))
    columns = {"text": F.col(masked)}
    if "n_chars" in docs.columns:
        same = F.col(masked).eqNullSafe(F.col("text"))
        columns["n_chars"] = F.when(same, F.col("n_chars")).otherwise(
            F.length(masked).cast(docs.schema["n_chars"].dataType)
        )
    return out.withColumns(columns).drop(masked)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those, and all spans."""
    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
