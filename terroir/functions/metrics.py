"""Per-reading agronomy metrics.

The formulas are deliberately simple and kept as the field deployment
defines them: the deficit, stress index and depletion use the reading's
value whatever its unit, and the stress index rises as soil gets wetter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions.units import MICROSIEMENS, VWC, normalise_unit

FIELD_CAPACITY = 100.0  # volumetric water content at field capacity, percent
BASE_TEMPERATURE = 12.0  # growing-degree-day base temperature, degrees C
IRRIGATE_BELOW = 12.5  # moisture below this: irrigate now
ADEQUATE_ABOVE = 37.5  # moisture above this: adequate
STRESS_ABOVE = 0.4  # water stress index above this raises a flag


def soil_moisture_content(unit: Column, v: Column) -> Column:
    """``v`` when the unit is exactly ``%VWC``, else null."""
    return F.when(unit == F.lit(VWC), v)


def soil_salinity(unit: Column, v: Column) -> Column:
    """``v`` when the unit is microsiemens per centimetre (either micro sign)."""
    return F.when(normalise_unit(unit) == F.lit(MICROSIEMENS), v)


def soil_moisture_deficit(v: Column, field_capacity: float = FIELD_CAPACITY) -> Column:
    """Field capacity minus ``v``; negative when ``v`` exceeds it."""
    return F.lit(float(field_capacity)) - v


def growing_degree_days(
    temperature: Column, base_temperature: float = BASE_TEMPERATURE, clamp: bool = False
) -> Column:
    """Daily mean temperature minus the base; not accumulated.

    Negative on cold days unless ``clamp``, which floors at zero while a
    missing temperature stays null.
    """
    gdd = temperature - F.lit(float(base_temperature))
    return F.when(gdd.isNotNull(), F.greatest(gdd, F.lit(0.0))) if clamp else gdd


def water_stress_index(v: Column, field_capacity: float = FIELD_CAPACITY) -> Column:
    """``v`` divided by field capacity."""
    return F.try_divide(v, F.lit(float(field_capacity)))


def irrigation_class(
    moisture: Column, low: float = IRRIGATE_BELOW, high: float = ADEQUATE_ABOVE
) -> Column:
    """``adequate`` above ``high``, ``irrigate_now`` below ``low``, else ``monitor``."""
    return (
        F.when(moisture > F.lit(float(high)), F.lit("adequate"))
        .when(moisture < F.lit(float(low)), F.lit("irrigate_now"))
        .when(moisture.isNotNull(), F.lit("monitor"))
    )


def water_stress(index: Column, moisture: Column, threshold: float = STRESS_ABOVE) -> Column:
    """True when the index is above ``threshold`` on moisture readings, else null."""
    return F.when(moisture.isNotNull(), F.coalesce(index > F.lit(float(threshold)), F.lit(False)))
