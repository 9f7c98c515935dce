"""Periods that overlap, joined without pairing all of them.

Both sides are cut into blocks of days. Periods meet in every block they share,
and the pair is kept in the first of them only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.parsing import calendar_date

BLOCK_DAYS = 32


def _block(date: Column | str) -> Column:
    return F.floor(F.unix_date(F.col(date) if isinstance(date, str) else date) / F.lit(BLOCK_DAYS))


def overlapping(left: DataFrame, right: DataFrame, left_dates: Sequence[str], right_dates: Sequence[str]) -> DataFrame:
    """Pairs of rows whose periods share a day, with ``n_shared_days``.

    ``*_dates`` name the first and last day of each side, both included.
    Column names must differ between the sides. Null days match nothing.
    """
    (a, b), (c, d) = left_dates, right_dates
    cut = lambda rows, dates: rows.withColumn("__block", F.explode(F.sequence(*map(_block, dates))))
    start, end = F.greatest(F.col(a), F.col(c)), F.least(F.col(b), F.col(d))
    pairs = cut(left, left_dates).join(cut(right, right_dates), "__block")
    met = pairs.where((F.col(a) <= F.col(d)) & (F.col(c) <= F.col(b)) & (F.col("__block") == _block(start)))
    return met.withColumn("n_shared_days", F.date_diff(end, start).cast("long") + 1).drop("__block")


def dry_spells(weather: DataFrame) -> DataFrame:
    """``spell_start`` and ``spell_end`` of every unbroken run of days without rain.

    ``weather`` has one row per ``date`` (text) with ``precipitation_sum``; a
    day that is missing or has no figure ends a spell.
    """
    days = weather.select(calendar_date("date").alias("day")).where((F.col("precipitation_sum") == 0) & F.col("day").isNotNull())
    # Within a run, the day less its rank stays the same. One row per calendar day: one task is enough.
    numbered = days.withColumn("run", F.date_sub("day", F.row_number().over(Window.orderBy("day"))))
    return numbered.groupBy("run").agg(F.min("day").alias("spell_start"), F.max("day").alias("spell_end")).drop("run")


def episodes_in_dry_spells(episodes: DataFrame, weather: DataFrame) -> DataFrame:
    """Each alert episode with every dry spell it overlaps, and once without a spell if it meets none."""
    keys = ["site_id", "probe_id", "rule", "started_at"]
    dated = episodes.select(*keys, "last_at", F.to_date("started_at").alias("__first"), F.to_date("last_at").alias("__last"))
    met = overlapping(dated, dry_spells(weather), ("__first", "__last"), ("spell_start", "spell_end"))
    joined = episodes.select(*keys, "last_at").join(met.select(*keys, "spell_start", "spell_end", "n_shared_days"), keys, "left")
    return joined.withColumn("n_shared_days", F.coalesce("n_shared_days", F.lit(0).cast("long")))
