"""Daily site insights, irrigation classes and alerts for the dashboard.

All of them read the sensor table's rows. Per-day tables group by
(site_id, date) with map-side partial aggregation, so a busy site's day is
combined in every task before the shuffle; running totals then walk each
site's days, which are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions import metrics as m
from terroir.functions.parsing import exact_decimal, local_time_parts, lossless_decimal

MEAN_SCALE = 12  # scale of exact decimal sums behind means
TOTAL_SCALE = 9  # scale of exact decimal sums of weather values

RULES = ("irrigate_now", "water_stress")


def _exact_mean_of_text(values: Column, text: Column) -> Column:
    dec = F.when(values.isNotNull(), exact_decimal(text, MEAN_SCALE))
    exact = F.when(
        F.count(dec) == F.count(values),
        F.try_divide(F.try_sum(dec).cast("double"), F.count(dec).cast("double")),
    )
    return F.coalesce(exact, F.avg(values))


def _daily_aggregates() -> list[Column]:
    moisture = F.col("soil_moisture_content")
    return [
        F.count(F.lit(1)).alias("n_readings"),
        _exact_mean_of_text(moisture, F.col("soil_value")).alias("mean_moisture"),
        F.max("daily_temperature_2m_mean").alias("temperature"),
        F.max("daily_precipitation_sum").alias("precipitation"),
        F.max("daily_et0_fao_evapotranspiration").alias("et0"),
    ]


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("site_id").isNotNull() & F.col("date").isNotNull())


def site_daily(rows: DataFrame) -> DataFrame:
    """One row per site and day: readings, mean moisture and the day's weather.

    The weather is the largest value among the day's rows, so it is counted
    once however many readings carry it.
    """
    return _keyed(rows).groupBy("site_id", "date").agg(*_daily_aggregates())


def irrigation_status(rows: DataFrame, low: float = m.IRRIGATE_BELOW, high: float = m.ADEQUATE_ABOVE) -> DataFrame:
    """Classify each moisture reading: adequate, monitor or irrigate_now (null without moisture)."""
    return rows.select(
        "id", "site_id", "probe_id", "local_time", "soil_moisture_content",
        m.irrigation_class(F.col("soil_moisture_content"), low, high).alias("irrigation_status"),
    )


def water_stress_flag(rows: DataFrame, threshold: float = m.STRESS_ABOVE) -> DataFrame:
    """Flag moisture readings whose water stress index is above ``threshold``.

    The index rises as soil gets wetter, so wet soil is both adequate and
    stressed; the rule is kept as the deployment defines it.
    """
    return rows.select(
        "id", "site_id", "local_time", "water_stress_index",
        m.water_stress(F.col("water_stress_index"), F.col("soil_moisture_content"), threshold).alias("water_stress"),
    )


def _fired_rules(low: float, high: float, threshold: float) -> Column:
    moisture = F.col("soil_moisture_content")
    return F.array_compact(
        F.array(
            F.when(m.irrigation_class(moisture, low, high) == "irrigate_now", F.lit(RULES[0])),
            F.when(m.water_stress(F.col("water_stress_index"), moisture, threshold), F.lit(RULES[1])),
        )
    )


def alerts(
    rows: DataFrame,
    low: float = m.IRRIGATE_BELOW,
    high: float = m.ADEQUATE_ABOVE,
    threshold: float = m.STRESS_ABOVE,
) -> DataFrame:
    """One alert per row and rule that fires: ``irrigate_now`` or ``water_stress``.

    Each alert depends only on its own row, so this runs unchanged on a
    stream.
    """
    return rows.select(
        "id", "site_id", "probe_id", "local_time", "date",
        F.explode(_fired_rules(low, high, threshold)).alias("rule"),
        "soil_moisture_content",
    )


def alert_episodes(
    rows: DataFrame,
    low: float = m.IRRIGATE_BELOW,
    high: float = m.ADEQUATE_ABOVE,
    threshold: float = m.STRESS_ABOVE,
) -> DataFrame:
    """One row per probe, rule and unbroken spell of alerts, for notifications.

    A probe's instants are the distinct times of its moisture readings; a rule
    fires at an instant when it does for any reading there. A spell ends at the
    probe's next instant without the rule (``ended_at``), or is still open
    (null). Copies are merged before the shuffle, so a series holds one row per
    instant.
    """
    fired = _fired_rules(low, high, threshold)
    readings = rows.select(
        "site_id", "probe_id", local_time_parts("local_time")["event_time"].alias("at"), "soil_moisture_content",
        *[F.array_contains(fired, rule).alias(rule) for rule in RULES],
    ).dropna(subset=["site_id", "probe_id", "at", "soil_moisture_content"])
    instants = readings.groupBy("site_id", "probe_id", "at").agg(*[F.bool_or(rule).alias(rule) for rule in RULES])
    probe = Window.partitionBy("site_id", "probe_id").orderBy("at")
    # Within a spell the number of quiet instants so far stays the same.
    spells = {f"{rule}_spell": F.count_if(~F.col(rule)).over(probe) for rule in RULES}
    numbered = instants.withColumns({"next_at": F.lead("at").over(probe), **spells})
    by_rule = F.array(
        *[F.when(F.col(r), F.struct(F.lit(r).alias("rule"), F.col(f"{r}_spell").alias("spell"))) for r in RULES]
    )
    alerting = numbered.select("site_id", "probe_id", "at", "next_at", F.inline(F.array_compact(by_rule)))
    return alerting.groupBy("site_id", "probe_id", "rule", "spell").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_at"),
        F.max_by("next_at", "at").alias("ended_at"), F.count(F.lit(1)).alias("n_instants"),
    ).drop("spell")


def site_daily_alerts(alert_rows: DataFrame) -> DataFrame:
    """Alerts per site, day and rule, with the number of distinct probes."""
    return (
        _keyed(alert_rows)
        .groupBy("site_id", "date", "rule")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("probe_id").alias("n_probes"))
    )


def _running(values: Column) -> Column:
    w = Window.partitionBy("site_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec = lossless_decimal(values, TOTAL_SCALE)
    exact = F.when(F.count(dec).over(w) == F.count(values).over(w), F.try_sum(dec).over(w).cast("double"))
    return F.coalesce(exact, F.sum(values).over(w))


def running_etc(daily: DataFrame, kc: float = 1.0) -> DataFrame:
    """Running total per site of crop evapotranspiration, ``kc`` times ET0.

    A null ET0 adds nothing; the total is null until the first known day.
    """
    return daily.select("site_id", "date", "et0", _running(F.col("et0") * F.lit(float(kc))).alias("running_etc"))


def running_rainfall(daily: DataFrame) -> DataFrame:
    """Running total per site of daily precipitation."""
    return daily.select("site_id", "date", "precipitation", _running(F.col("precipitation")).alias("running_rainfall"))


def moisture_variability(rows: DataFrame) -> DataFrame:
    """Sample standard deviation of moisture per site and day (null below two values)."""
    moisture = F.col("soil_moisture_content")
    return _keyed(rows).groupBy("site_id", "date").agg(
        F.count(moisture).alias("n_values"), F.stddev_samp(moisture).alias("moisture_stddev")
    )


def site_daily_water_balance(
    rows: DataFrame,
    kc: float = 1.0,
    low: float = m.IRRIGATE_BELOW,
    high: float = m.ADEQUATE_ABOVE,
) -> DataFrame:
    """The dashboard's daily table: moisture, weather, running balance, spread and status.

    One aggregation per (site, day) gives the daily columns and the spread;
    one window per site adds the running totals.
    """
    moisture = F.col("soil_moisture_content")
    daily = _keyed(rows).groupBy("site_id", "date").agg(
        *_daily_aggregates(), F.stddev_samp(moisture).alias("moisture_stddev")
    )
    return daily.select(
        "site_id", "date", "n_readings", "mean_moisture", "temperature", "precipitation", "et0",
        _running(F.col("et0") * F.lit(float(kc))).alias("running_etc"),
        _running(F.col("precipitation")).alias("running_rainfall"),
        "moisture_stddev",
        m.irrigation_class(F.col("mean_moisture"), low, high).alias("status"),
    )
