"""Column expressions: pure ``Column -> Column`` building blocks.

They compile to Catalyst expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from terroir.functions.parsing import (
    calendar_date,
    exact_decimal,
    is_json_object,
    local_time_parts,
    numeric_value,
    ntz_from_wall_micros,
)
from terroir.functions.units import ALLOWED_UNITS, is_allowed_unit, normalise_unit

__all__ = [
    "ALLOWED_UNITS",
    "calendar_date",
    "exact_decimal",
    "is_allowed_unit",
    "is_json_object",
    "local_time_parts",
    "normalise_unit",
    "numeric_value",
    "ntz_from_wall_micros",
]
