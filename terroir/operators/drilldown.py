"""Readings with all their subtotals, for dashboards that drill down."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.units import is_allowed_unit, normalise_unit
from terroir.operators.values import measured

PLACES = {"all": [], "site": ["site_id"], "probe": ["site_id", "probe_id"]}
PERIODS = {"all": [], "month": ["month"], "day": ["month", "day"]}


def readings_drilldown(readings: DataFrame) -> DataFrame:
    """Count, mean, least and greatest value per unit, for every place and period.

    ``place`` is ``all``, ``site`` or ``probe`` and ``period`` ``all``,
    ``month`` or ``day``; columns below that level are null. Copies of a
    reading count once, and readings without a site, probe, time, number or
    allowed unit are left out. Readings are first summed per probe and day, so
    the nine subtotals are made from far fewer rows.
    """
    keys = ["site_id", "probe_id"]
    rows = measured(readings).where(is_allowed_unit("unit")).dropna(subset=[*keys, "v"])
    day = F.to_date("event_time")
    # Distinct copies and daily sums share one shuffle.
    rows = rows.withColumn("unit", normalise_unit("unit")).repartition(*keys, day).distinct()
    # Exact sums where decimals hold the values, so results do not depend on the order of rows.
    exact = F.when(F.count("dec") == F.count("v"), F.try_sum("dec"))
    daily = rows.groupBy("unit", *keys, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), exact.alias("exact"), F.sum("v").alias("rounded"),
        F.min("v").alias("low"), F.max("v").alias("high"),
    ).withColumn("month", F.trunc("day", "month").cast("date"))
    columns = [F.col(name) for name in ("unit", *keys, "month", "day")]
    sets = [[F.col(name) for name in ("unit", *place, *period)] for place, period in product(PLACES.values(), PERIODS.values())]
    total = F.coalesce(F.when(F.count("exact") == F.count(F.lit(1)), F.try_sum("exact")).cast("double"), F.sum("rounded"))
    level = lambda levels: F.coalesce(
        *[F.when(F.grouping(names[-1]) == 0, F.lit(name)) for name, names in reversed(levels.items()) if names], F.lit("all")
    )
    return daily.groupingSets(sets, *columns).agg(
        level(PLACES).alias("place"), level(PERIODS).alias("period"), F.sum("n").alias("n_readings"),
        (total / F.sum("n")).alias("mean_value"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
    ).select(
        "unit", "place", "period", *keys, F.coalesce("day", "month").alias("period_start"),
        "n_readings", "mean_value", "min_value", "max_value",
    )
