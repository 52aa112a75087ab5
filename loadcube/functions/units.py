"""Energy units and their conversion factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Energy units accepted for conversion, as kWh per unit (names compared in lower case).
# One trillion Btu is 293,071,070 kWh.
KWH_PER_UNIT = {
    "kwh": 1.0,
    "mwh": 1000.0,
    "trillion_btu": 293071070.0,
}


def kwh_per_unit(unit: Column) -> Column:
    """kWh in one ``unit`` (case ignored); an unknown or non-energy unit raises at run time."""
    u = F.lower(F.trim(unit))
    expr = None
    for name, factor in KWH_PER_UNIT.items():
        expr = F.when(u == name, F.lit(factor)) if expr is None else expr.when(u == name, F.lit(factor))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("not an energy unit: "), F.coalesce(unit, F.lit("null"))))
    )
