"""Guarded ratios and rounding.

ANSI mode is on, so a zero denominator would fail: ratios go through
``try_divide`` and each metric applies its own 0-or-NULL default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(num: Column, den: Column, scale: int = 1, default: float | None = 0.0) -> Column:
    """``num / den * 100`` rounded half-even to ``scale`` decimals; ``default`` when ``den`` is 0."""
    r = F.bround(F.try_divide(num.cast("double"), den.cast("double")) * 100.0, scale)
    r = F.when(den != 0, r)
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def ratio(num: Column, den: Column, scale: int = 2, default: float | None = 0.0) -> Column:
    """``num / den`` rounded half-even to ``scale`` decimals; ``default`` when ``den`` is 0."""
    r = F.when(den != 0, F.bround(F.try_divide(num.cast("double"), den.cast("double")), scale))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def money(c: Column, scale: int | None = None, default: float | None = 0.0) -> Column:
    """A decimal amount as double, optionally rounded half-even, NULL replaced by ``default``."""
    v = c if scale is None else F.bround(c, scale)
    v = v.cast("double")
    return v if default is None else F.coalesce(v, F.lit(float(default)))
