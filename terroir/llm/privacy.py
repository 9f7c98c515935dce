"""Personal data in texts, and the words that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Their neighbourhood can reveal them as well: a name or a place
that appears almost only beside one address identifies its owner. How much a
term reveals is measured over the corpus. An entity that one text in N has
carries ``log2 N`` bits; seeing a term leaves ``-log2 P(entity | term)`` of
them. Where a term gives away at least ``DISCLOSED`` of the bits, all its
occurrences are marked too.

Everything runs as built-in column functions. Spans are in code points, with
the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm.tables import documents, stored, text_of, unused_name

# Lookbehinds and possessive repeats keep the search linear on very long runs
# of letters or digits; they find the same matches as the plain forms.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN = "struct<kind:string,start:int,end:int,value:string>"

TERM = r"\p{L}{4,}+"
NEAR = 60  # code points on either side of an entity
MIN_TEXTS = 3  # different texts in which a term must stand beside an entity
DISCLOSED = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.reverse(digits).substr(i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _small_part(part: Column) -> Column:
    value = F.regexp_replace(part, "^0+", "")
    return (F.length(value) < 3) | ((F.length(value) == 3) & (value <= "255"))


CHECKS = {
    "ip": lambda value: F.forall(F.split(value, r"\."), _small_part),
    "card": lambda value: F.length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _locate(kind: str, found: Column, between: Column) -> Column:
    """Spans of the matches ``found``, given the stretches of text between them."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, value: Column) -> Column:
        begin = state["at"] + F.length(F.get(between, state["i"]))
        end = begin + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(
            end.alias("at"), (state["i"] + 1).alias("i"), F.array_append(state["spans"], span).alias("spans")
        )

    return F.aggregate(found, start, step, lambda state: state["spans"])


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str | Column], out: str) -> DataFrame:
    """``rows`` with array ``out`` of the patterns' matches in ``text``: by kind, then by start."""
    found = {kind: unused_name(f"found_{kind}", rows.columns) for kind in patterns}
    between = {kind: unused_name(f"between_{kind}", rows.columns) for kind in patterns}
    regex = {kind: F.lit(p) if isinstance(p, str) else p for kind, p in patterns.items()}
    rows_found = rows.withColumns(
        {found[kind]: F.regexp_extract_all(F.col(text), regex[kind], F.lit(0)) for kind in patterns}
    )
    split = rows_found.withColumns(
        {between[k]: F.when(F.size(found[k]) > 0, F.split(F.col(text), regex[k], -1)) for k in patterns}
    )

    def located(kind: str) -> Column:
        spans = _locate(kind, F.col(found[kind]), F.col(between[kind]))
        if kind in CHECKS:
            spans = F.filter(spans, lambda span: CHECKS[kind](span["value"]))
        return F.when(F.col(between[kind]).isNull(), F.array().cast(f"array<{SPAN}>")).otherwise(spans)

    spans = [located(kind) for kind in patterns]
    return split.withColumn(out, F.concat(*spans)).drop(*found.values(), *between.values())


def revealing_terms(texts: DataFrame) -> DataFrame:
    """``(key, terms)``: the terms in each text that give an entity away.

    ``texts`` has ``key``, ``text`` and ``spans`` (the entities found). Copies
    of a text count once throughout: they neither make its words revealing nor
    hide a word that is.
    """
    texts = texts.withColumn("digest", F.xxhash64("text"))
    span = texts.select("digest", "text", F.explode("spans").alias("span"))
    # One more character on either side shows whether a word is cut there; such a word is left out.
    start, wide = F.col("span.start"), F.lit(NEAR + 1)
    before = F.substring("text", F.greatest(start - NEAR, F.lit(1)), F.least(start, wide))
    after = F.substring("text", F.col("span.end") + 1, wide)
    around = F.concat(
        F.when(start > NEAR, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before),
        F.lit(" | "),
        F.when(F.length(after) > NEAR, F.regexp_replace(after, r"(?<!\p{L})\p{L}++$", "")).otherwise(after),
    )
    contexts = span.select("digest", F.col("span.value").alias("entity"), F.lower(around).alias("around"))
    terms = F.array_distinct(F.regexp_extract_all("around", F.lit(TERM), F.lit(0)))
    beside = (
        contexts.select("digest", "entity", F.explode(terms).alias("term")).distinct().groupBy("term", "entity").count()
    )
    # Terms that stand beside many entities reveal none; most drop out here.
    candidates = stored(
        beside.groupBy("term").agg(F.max("count").alias("beside"), F.sum("count").alias("all"))
        .filter((F.col("beside") >= MIN_TEXTS) & (2 * F.col("beside") > F.col("all"))).select("term", "beside"),
        "privacy",
    )
    words = texts.select(
        "key", "digest",
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"),
    )
    uses = stored(words.join(candidates, "term").select("key", "digest", "term", "beside"), "privacy")
    total = F.lit(float(max(2, texts.select("digest").distinct().count())))
    known = uses.groupBy("term", "beside").agg(F.count_distinct("digest").alias("texts"))
    left = -F.log2(F.least(F.col("beside") / F.col("texts"), F.lit(1.0)))
    strong = known.filter(1 - left / F.log2(total / F.col("beside")) >= DISCLOSED).select("term")
    return uses.join(strong, "term").groupBy("key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every row.

    Spans come by kind (``email``, ``ip``, ``card``, ``phone``, then ``term``)
    and start. A null text is read as empty and has none.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    found = with_matches(texts, "text", PATTERNS, "spans")
    terms = stored(revealing_terms(found), "privacy")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    joined = found.join(terms, "key", "left").withColumn("pattern", pattern)
    marked = with_matches(joined, "text", {"term": F.col("pattern")}, "term_spans")
    none = F.array().cast(f"array<{SPAN}>")
    return marked.select("doc_id", "text", F.concat("spans", F.coalesce("term_spans", none)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with entities generalised to their kind and revealing terms removed."""
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        mask = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        longer = F.concat(state["text"], before, mask)
        text = F.when(span["start"] >= state["at"], longer).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text")))

    return find_personal_data(docs).select("doc_id", F.aggregate(spans, start, step, finish).alias("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest of those, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "term")
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
