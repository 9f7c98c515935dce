"""Each row beside the latest earlier value of its series (an as-of join).

Rows of both kinds are read as one series in time order, so nothing is paired
up. A busy series is cut into days: a window finds the latest value within the
day, and a small table with one row per series and day carries the last value
of earlier days forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.units import CELSIUS, VWC
from terroir.operators.metrics import mean_over
from terroir.operators.values import measured
from terroir.session import shuffle_partitions


DAY_KEYS = ("__series", "__day")


def _day_keys(series: str, time: str) -> dict[str, Column]:
    # Never null: a join on them adds no filter to one side only, so both sides share one scan and shuffle.
    day = F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date"))
    return dict(zip(DAY_KEYS, (F.coalesce(F.col(series).cast("string"), F.lit("")), day)))


def with_latest(rows: DataFrame, value: str, series: str, time: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the series at or before each row's time.

    Rows of one time see each other's values, of which any may be taken, so
    they should be equal. Rows without a series or time get null.
    """
    known = F.col(series).isNotNull() & F.col(time).isNotNull()
    # Rows that come with these keys are already shuffled by them.
    keyed = rows if DAY_KEYS[0] in rows.columns else rows.withColumns(_day_keys(series, time))
    dated = keyed.withColumn("__value", F.when(known, F.col(value)))
    so_far = F.last("__value", ignorenulls=True).over(Window.partitionBy(*DAY_KEYS).orderBy(time))
    ends = dated.groupBy(*DAY_KEYS).agg(
        F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col(time))).alias("__end")
    )
    earlier = Window.partitionBy(DAY_KEYS[0]).orderBy(DAY_KEYS[1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*DAY_KEYS, F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    joined = dated.withColumn("__so_far", so_far).join(carried, list(DAY_KEYS), "left")
    found = F.when(known, F.coalesce("__so_far", "__carried"))
    return joined.withColumn(out, found).drop(*DAY_KEYS, "__value", "__so_far", "__carried")


def moisture_with_temperature(readings: DataFrame) -> DataFrame:
    """Each moisture reading with the soil temperature last measured at its site.

    The temperature is the mean of the site's probes at the latest time, not
    after the reading, at which any of them has a number. Copies of a reading
    count once. Readings without a valid time are left out, and those before
    the first temperature, or without a site, have none.
    """
    rows = measured(readings).where(F.col("unit").isin(VWC, CELSIUS)).withColumns(_day_keys("site_id", "event_time"))
    # One shuffle by site and day serves the distinct, the means and the series.
    rows = rows.repartition(shuffle_partitions(readings.sparkSession), *DAY_KEYS).distinct()
    instant = Window.partitionBy(*DAY_KEYS, "site_id", "event_time")
    warm = {name: F.when(F.col("unit") == CELSIUS, F.col(name)) for name in ("v", "dec")}
    temperature = mean_over(warm["v"], warm["dec"], instant)
    at = F.when(temperature.isNotNull(), F.struct(temperature.alias("temperature"), F.col("event_time").alias("at")))
    found = with_latest(rows.withColumn("known", at), "known", "site_id", "event_time", "latest")
    return found.where(F.col("unit") == VWC).select(
        "id", "site_id", "probe_id", "event_time", F.col("v").alias("moisture"),
        F.col("latest.temperature").alias("temperature"), F.col("latest.at").alias("temperature_time"),
    )
