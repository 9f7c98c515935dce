"""The transform: message envelopes to the 35-column sensor table.

Per reading it derives soil moisture, salinity, moisture deficit, growing
degree days, water stress index and depletion rate; per site and instant
(``site_id``, ``local_time``) it attaches the mean value and the day's
evapotranspiration and rainfall summed over the instant's readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from terroir.functions import metrics as m
from terroir.functions.parsing import calendar_date, exact_decimal, lossless_decimal, numeric_value
from terroir.operators.envelope import daily_scalars, flatten_envelope
from terroir.operators.series import lagged_difference, partition_columns
from terroir.schemas import SENSOR_TABLE_COLUMNS

# Scale of the exact decimal sums behind means and totals.
VALUE_SCALE = 12


def exact_mean(values: Column, decimals: Column) -> Column:
    """Mean computed from exact decimal sums, rounded once to double.

    Falls back to the double mean when a value does not fit the decimal unchanged
    (the decimal count then differs from the double count) or the decimal
    sum overflows.
    """
    dsum = F.try_sum(decimals)
    exact = F.when(
        F.count(decimals) == F.count(values),
        F.try_divide(dsum.cast("double"), F.count(decimals).cast("double")),
    )
    return F.coalesce(exact, F.avg(values))


def exact_sum(values: Column, scale: int = 9) -> Column:
    """Sum of doubles through ``decimal(38, scale)``; null when all are null."""
    dec = lossless_decimal(values, scale)
    return F.coalesce(F.when(F.count(dec) == F.count(values), F.try_sum(dec).cast("double")), F.sum(values))


def with_row_metrics(
    flat: DataFrame,
    field_capacity: float = m.FIELD_CAPACITY,
    base_temperature: float = m.BASE_TEMPERATURE,
    clamp_gdd: bool = False,
    moisture_only: bool = False,
) -> DataFrame:
    """Add ``v`` and the five per-row metrics that need no other row.

    By default the deficit and stress index use the value whatever its unit.
    With ``moisture_only`` they use soil moisture (null on other units), and
    so do the depletion rate and per-instant mean computed from ``v`` later.
    """
    v = numeric_value("soil_value")
    d = flat.withColumn("v", v)
    moisture = m.soil_moisture_content(F.col("unit"), F.col("v"))
    if moisture_only:
        d = d.withColumn("v", moisture)
    return d.withColumns(
        {
            "soil_moisture_content": moisture if not moisture_only else F.col("v"),
            "soil_salinity": m.soil_salinity(F.col("unit"), numeric_value("soil_value")),
            "soil_moisture_deficit": m.soil_moisture_deficit(F.col("v"), field_capacity),
            "GDD": m.growing_degree_days(F.col("daily_temperature_2m_mean"), base_temperature, clamp_gdd),
            "water_stress_index": m.water_stress_index(F.col("v"), field_capacity),
        }
    )


def site_instant_aggregates(flat: DataFrame) -> DataFrame:
    """Per (site_id, local_time), both non-null: mean value, ET0 and rain totals.

    The mean takes every numeric value whatever its unit; the totals are the
    day's value summed over the instant's readings (not running totals).
    """
    d = flat.where(F.col("site_id").isNotNull() & F.col("local_time").isNotNull())
    d = d.withColumns({"v": numeric_value("soil_value"), "__dec": exact_decimal("soil_value", VALUE_SCALE)})
    return d.groupBy("site_id", "local_time").agg(
        exact_mean(F.col("v"), F.col("__dec")).alias("average_soil_moisture_content"),
        exact_sum(F.col("daily_et0_fao_evapotranspiration")).alias("cumulative_evapotranspiration"),
        exact_sum(F.col("daily_precipitation_sum")).alias("cumulative_rainfall"),
    )


def mean_over(values: Column, decimals: Column, window: WindowSpec) -> Column:
    """``exact_mean`` over a window."""
    count = F.count(decimals).over(window)
    total = F.try_sum(decimals).over(window).cast("double")
    exact = F.when(count == F.count(values).over(window), F.try_divide(total, count.cast("double")))
    return F.coalesce(exact, F.avg(values).over(window))


def total_over(name: str, window: WindowSpec, scale: int = 9) -> Column:
    """``exact_sum`` of a column over a window."""
    dec = lossless_decimal(F.col(name), scale)
    exact = F.when(F.count(dec).over(window) == F.count(name).over(window), F.try_sum(dec).over(window).cast("double"))
    return F.coalesce(exact, F.sum(name).over(window))


def attach_site_aggregates(
    rows: DataFrame, partition: list[str] | None = None, moisture_only: bool = False
) -> DataFrame:
    """Copy the per-site, per-instant aggregates onto every row.

    Written as a window over (site_id, local_time) rather than a join back
    to a grouped copy, so it needs no extra pass over the input; a row with
    a null site or time gets null aggregates. ``partition`` may name key
    columns that identify the site and are functions of (site_id,
    local_time), such as the depletion rate's bucket keys; the window is
    then keyed by them and ``local_time`` and reuses that shuffle and sort.
    """
    keys = [*partition, "local_time"] if partition else ["site_id", "local_time"]
    w = Window.partitionBy(*keys)
    keyed = F.col("site_id").isNotNull() & F.col("local_time").isNotNull()
    v = F.col("v") if "v" in rows.columns else numeric_value("soil_value")
    dec = exact_decimal("soil_value", VALUE_SCALE)
    d = rows.withColumn("__dec", F.when(v.isNotNull(), dec) if moisture_only else dec)
    mean = mean_over(v, F.col("__dec"), w)

    return d.withColumns(
        {
            "average_soil_moisture_content": F.when(keyed, mean),
            "cumulative_evapotranspiration": F.when(keyed, total_over("daily_et0_fao_evapotranspiration", w)),
            "cumulative_rainfall": F.when(keyed, total_over("daily_precipitation_sum", w)),
        }
    ).drop("__dec")


def with_depletion_rate(
    rows: DataFrame,
    series: tuple[str, ...] = ("site_id",),
    bucket_chars: int | None = 13,
    keep_partition: bool = False,
) -> DataFrame:
    """Add ``soil_moisture_depletion_rate``: value minus the series' previous value.

    The series is one site across all its probes by default; pass
    ``("site_id", "probe_id")`` for one series per probe. Rows are ordered
    by ``local_time`` then ``id`` as text, nulls first.
    """
    d = rows if "v" in rows.columns else rows.withColumn("v", numeric_value("soil_value"))
    return lagged_difference(
        d,
        value="v",
        series=series,
        order=("local_time", "id"),
        out="soil_moisture_depletion_rate",
        bucket_chars=bucket_chars,
        tiebreak=("soil_value",),
        keep_partition=keep_partition,
    )


def message_rows(
    flat: DataFrame,
    field_capacity: float = m.FIELD_CAPACITY,
    base_temperature: float = m.BASE_TEMPERATURE,
    clamp_gdd: bool = False,
    moisture_only: bool = False,
) -> DataFrame:
    """The part of the transform that looks at each flattened envelope by itself, so that it also fits a stream."""
    d = daily_scalars(flat).withColumn("date", calendar_date("date"))
    return with_row_metrics(d, field_capacity, base_temperature, clamp_gdd, moisture_only)


def complete_rows(rows: DataFrame, moisture_only: bool = False, few: bool = False) -> DataFrame:
    """Add what depends on other rows to ``message_rows`` and give the sensor table's 35 columns in order.

    ``few`` rows, as of a small micro-batch, are completed in one task, without any shuffle.
    """
    d = with_depletion_rate(rows.coalesce(1) if few else rows, bucket_chars=None if few else 13, keep_partition=True)
    d = attach_site_aggregates(d, partition=partition_columns(("site_id",)), moisture_only=moisture_only)
    return d.select(*SENSOR_TABLE_COLUMNS)


def transform_rows(
    flat: DataFrame,
    field_capacity: float = m.FIELD_CAPACITY,
    base_temperature: float = m.BASE_TEMPERATURE,
    clamp_gdd: bool = False,
    moisture_only: bool = False,
) -> DataFrame:
    """Flattened envelopes to sensor rows (35 columns, in order)."""
    return complete_rows(message_rows(flat, field_capacity, base_temperature, clamp_gdd, moisture_only), moisture_only)


def build_sensor_data(
    messages: DataFrame,
    field_capacity: float = m.FIELD_CAPACITY,
    base_temperature: float = m.BASE_TEMPERATURE,
    clamp_gdd: bool = False,
    moisture_only: bool = False,
) -> DataFrame:
    """The transform: messages to the sensor table's rows.

    Messages that are not JSON objects are left out; every other message is
    a row, repeats included. Window and group metrics see the whole input.
    ``clamp_gdd`` floors growing degree days at zero; ``moisture_only``
    restricts the value-based metrics to moisture readings. Both are off by
    default, which keeps the metrics as the deployment defines them.
    """
    return transform_rows(flatten_envelope(messages), field_capacity, base_temperature, clamp_gdd, moisture_only)
