"""Parsing of the text fields that loggers and services send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# ISO-8601 local time: date, 'T' or one space, HH:mm:ss, an optional fraction
# of one to six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
LOCAL_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# White space of any kind around a text, no-break and wide spaces included.
SURROUNDING_SPACE = r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+\z"

MICROS_PER_DAY = 86_400_000_000

# Reads any JSON object without keeping its members.
ANY_OBJECT = T.StructType([T.StructField("_", T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_value(text: Column | str) -> Column:
    """The number in ``text``, or null.

    Surrounding white space is removed; anything that is not a plain decimal
    number (``n/a``, ``16,5``, fault messages) is null, and so are NaN and
    values that overflow to infinity. ``-9999`` stays a number.
    """
    t = F.regexp_replace(_col(text), SURROUNDING_SPACE, "")
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def exact_decimal(text: Column | str, scale: int = 12) -> Column:
    """The number in ``text`` as ``decimal(38, scale)``, for exact sums.

    Null when the text is not a number, does not fit or would lose digits;
    callers fall back to double arithmetic in that case.
    """
    t = F.regexp_replace(_col(text), SURROUNDING_SPACE, "")
    return F.when(t.rlike(NUMBER_PATTERN), _lossless(t.try_cast(f"decimal(38,{scale})"), t.try_cast("double")))


def lossless_decimal(value: Column, scale: int) -> Column:
    """A double as ``decimal(38, scale)``, null when that would change it."""
    return _lossless(value.try_cast(f"decimal(38,{scale})"), value)


def _lossless(decimal: Column, value: Column) -> Column:
    return F.when(decimal.cast("double") == value, decimal)


def calendar_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a DATE when it names a real day, else null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def local_time_parts(text: Column | str) -> Column:
    """Split ISO local time into its wall-clock parts, ignoring any offset.

    Returns a struct of ``date`` (``yyyy-MM-dd``), ``time`` (``HH:mm:ss``,
    plus the fraction padded to six digits unless it is all zeros),
    ``event_time`` (TIMESTAMP_NTZ) and ``wall_micros`` (microseconds since
    1970-01-01 00:00 on the same wall clock). All four are null when the text
    is not a valid ISO time naming a real calendar time.

    One regular expression checks the shape; the fixed-width fields are then
    cut out by position, and only the fraction needs a second match.
    """
    t = _col(text)
    ok = t.rlike(LOCAL_TIME_PATTERN)
    date_text = F.substring(t, 1, 10)
    hh = F.substring(t, 12, 2).try_cast("int")
    mi = F.substring(t, 15, 2).try_cast("int")
    ss = F.substring(t, 18, 2).try_cast("int")
    frac = F.regexp_extract(t, r"^.{19}\.([0-9]{1,6})", 1)
    frac_micros = F.coalesce(F.rpad(frac, 6, "0").try_cast("long"), F.lit(0).cast("long"))
    day = F.try_to_date(date_text, "yyyy-MM-dd")
    valid = ok & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    micros_of_day = (hh.cast("long") * 3600 + mi * 60 + ss) * 1_000_000 + frac_micros
    sec = ((ss.cast("long") * 1_000_000 + frac_micros).cast("decimal(14,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    time_text = F.concat(
        F.substring(t, 12, 8),
        F.when(frac.rlike("[1-9]"), F.concat(F.lit("."), F.rpad(frac, 6, "0"))).otherwise(F.lit("")),
    )
    event_time = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).try_cast("int"), F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"), hh, mi, sec,
    )
    return F.when(
        valid,
        F.struct(
            date_text.alias("date"),
            time_text.alias("time"),
            event_time.alias("event_time"),
            (F.unix_date(day).cast("long") * MICROS_PER_DAY + micros_of_day).alias("wall_micros"),
        ),
    )


def ntz_from_wall_micros(micros: Column | str) -> Column:
    """TIMESTAMP_NTZ for microseconds since 1970-01-01 00:00 wall clock.

    Independent of the session time zone, unlike a cast from TIMESTAMP.
    """
    m = _col(micros)
    day = F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))
    rest = m - F.unix_date(day).cast("long") * MICROS_PER_DAY
    hh = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    mi = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    sec = ((rest % F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mi, sec)


def _digest(text: Column | str) -> Column:
    return F.sha2(_col(text).cast("binary"), 256)


def json_values(text: Column | str, schema: T.StructType) -> Column:
    """The JSON objects that make up ``text``, and one more that marks its end, as an array of ``schema``.

    The text is parsed inside brackets, followed by an object with its own
    SHA-256, so text that closes the bracket itself is told from a whole
    object; see ``is_whole_object``.
    """
    marked = T.StructType([*schema.fields, T.StructField("__digest", T.StringType())])
    closed = F.concat(F.lit("["), _col(text), F.lit(',{"__digest":"'), _digest(text), F.lit('"}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(closed, T.ArrayType(marked), options)


def is_whole_object(found: Column | str, text: Column | str) -> Column:
    """True when ``text``, whose ``json_values`` are ``found``, is one JSON object."""
    first, last = (F.get(_col(found), F.lit(i)) for i in (0, 1))
    return (F.size(_col(found)) == 2) & first.isNotNull() & (last["__digest"] == _digest(text))


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is a JSON object, false for other text, null for null."""
    found = json_values(text, ANY_OBJECT)
    return F.when(_col(text).isNotNull(), F.coalesce(is_whole_object(found, text), F.lit(False)))
