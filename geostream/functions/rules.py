"""The producer's validation rules as one array-of-violations column.

Every field is required. Four fields carry range rules: latitude in [-90, 90],
longitude in [-180, 180], speed >= 0 and direction in [0, 360). NaN breaks every
range rule (``NaN >= 0`` is true in Spark, so it is tested explicitly).
Elevation and the text fields accept any value, including NaN, infinities and
empty text. Rules apply to 64-bit numbers, before narrowing to 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geostream.schema import LOCATION_FIELDS


@dataclass(frozen=True)
class RangeRule:
    field: str
    lo: float | None
    hi: float | None
    hi_open: bool = False

    def broken(self) -> Column:
        c = F.col(self.field)
        bad = F.isnan(c)
        if self.lo is not None:
            bad = bad | (c < F.lit(self.lo))
        if self.hi is not None:
            bad = bad | ((c >= F.lit(self.hi)) if self.hi_open else (c > F.lit(self.hi)))
        return c.isNotNull() & bad


# Range rules of the location record, in field order.
LOCATION_RULES = (
    RangeRule("latitude", -90.0, 90.0),
    RangeRule("longitude", -180.0, 180.0),
    RangeRule("speed", 0.0, None),
    RangeRule("direction", 0.0, 360.0, hi_open=True),
)


def violations(fields=LOCATION_FIELDS, rules=LOCATION_RULES) -> Column:
    """Array of broken rules in field order: ``<field>_missing`` then ``<field>_range``."""
    by_field = {r.field: r for r in rules}
    checks = []
    for name in fields:
        checks.append(F.when(F.col(name).isNull(), F.lit(f"{name}_missing")))
        if name in by_field:
            checks.append(F.when(by_field[name].broken(), F.lit(f"{name}_range")))
    return F.array_compact(F.array(*checks))


def is_valid(fields=LOCATION_FIELDS, rules=LOCATION_RULES) -> Column:
    """True when a row breaks no rule (same logic as ``violations``, without the array)."""
    ok = F.lit(True)
    for name in fields:
        ok = ok & F.col(name).isNotNull()
    for r in rules:
        ok = ok & ~r.broken()
    return ok
