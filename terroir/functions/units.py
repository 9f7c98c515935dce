"""Measurement units and their two micro-sign spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEK_MU = "μ"  # U+03BC, as some loggers and clients write micro
MICRO_SIGN = "µ"  # U+00B5, the spelling the metrics compare with

VWC = "%VWC"  # volumetric water content, percent
CELSIUS = "°C"  # soil temperature
MICROSIEMENS = MICRO_SIGN + "S/cm"  # electrical conductivity (salinity)

# Units a lookup may ask for, after mapping Greek mu to the micro sign.
ALLOWED_UNITS = (VWC, CELSIUS, MICROSIEMENS)


def normalise_unit(unit: Column | str) -> Column:
    """Map Greek mu to the micro sign; case and white space are kept."""
    u = F.col(unit) if isinstance(unit, str) else unit
    return F.translate(u, GREEK_MU, MICRO_SIGN)


def normalise_unit_text(unit: str) -> str:
    return unit.replace(GREEK_MU, MICRO_SIGN)


def is_allowed_unit(unit: Column | str) -> Column:
    """True when the unit is one of the three allowed, in either micro sign."""
    return normalise_unit(unit).isin(*ALLOWED_UNITS)
