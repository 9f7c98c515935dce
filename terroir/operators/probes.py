"""Which probes report as they should."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.parsing import MICROS_PER_DAY, local_time_parts


def logging_intervals(times: DataFrame) -> DataFrame:
    """Each site's most frequent gap between consecutive instants (``interval``, microseconds).

    ``times`` has ``site_id`` and ``wall_micros``. Ties go to the shortest gap;
    a site with a single instant has no row. All probes of a site report
    together, so its distinct instants are few, however many readings it has.
    """
    order = Window.partitionBy("site_id").orderBy("wall_micros")
    instants = times.select("site_id", "wall_micros").distinct()
    gaps = instants.select("site_id", (F.col("wall_micros") - F.lag("wall_micros").over(order)).alias("gap"))
    counts = gaps.where(F.col("gap").isNotNull()).groupBy("site_id", "gap").count()
    return counts.groupBy("site_id").agg(F.max_by("gap", F.struct("count", -F.col("gap"))).alias("interval"))


def probe_health(readings: DataFrame) -> DataFrame:
    """Per probe and day, logging slots expected and received, and outages.

    A day is cut into slots of the site's logging interval. A slot counts as
    received when the probe has a reading in it, whatever its value, so copies
    change nothing; an outage is an unbroken run of empty slots within the
    day. Each probe gets a row for every day on which any probe of the table
    reported, from its own first day on: silent days show no reading and one
    outage. Readings without a valid time, site or probe are left out.
    """
    kept = readings.select("site_id", "probe_id", local_time_parts("local_time")["wall_micros"].alias("wall_micros"))
    kept = kept.where("site_id IS NOT NULL AND probe_id IS NOT NULL AND wall_micros IS NOT NULL")
    kept = kept.withColumn("date", F.date_from_unix_date(F.floor(F.col("wall_micros") / MICROS_PER_DAY).cast("int")))
    intervals = logging_intervals(kept)

    slot = F.floor(F.pmod("wall_micros", F.lit(MICROS_PER_DAY)) / F.col("interval"))
    received = kept.join(intervals, "site_id").groupBy("site_id", "probe_id", "date").agg(
        F.collect_set(slot).alias("slots")
    )
    calendar = kept.agg(F.collect_set("date")).scalar()
    first = kept.groupBy("site_id", "probe_id").agg(F.min("date").alias("first_date"))
    days = first.withColumn("calendar", calendar).select(
        "site_id", "probe_id", F.explode(F.filter("calendar", lambda day: day >= F.col("first_date"))).alias("date")
    )
    all_days = days.join(intervals, "site_id").join(received, ["site_id", "probe_id", "date"], "left")

    expected = F.ceil(F.lit(MICROS_PER_DAY) / F.col("interval"))
    slots = F.coalesce("slots", F.array().cast("array<bigint>"))
    # The received slots between the day's two ends: every step of more than one is an outage.
    marks = F.array_sort(F.concat(F.array(F.lit(-1).cast("long")), slots, F.array(expected)))
    steps = F.zip_with(F.slice("marks", 2, F.size("marks") - 1), F.slice("marks", 1, F.size("marks") - 1), lambda b, a: b - a)
    return all_days.withColumn("marks", marks).select(
        "site_id", "probe_id", "date",
        (F.col("interval") / 1_000_000).alias("interval_seconds"),
        expected.alias("n_expected"),
        (F.size("marks") - 2).cast("long").alias("n_received"),
        F.size(F.filter(steps, lambda step: step > 1)).cast("long").alias("n_outages"),
    )
