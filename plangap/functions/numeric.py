"""Numeric helpers: trend percentage, emitter tier, safe ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.config import (
    LARGE_EMITTER_THRESHOLD,
    TIER_LARGE,
    TIER_REPORTING,
    TIER_TOP,
    TOP_EMITTER_THRESHOLD,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(latest: Column | str, base: Column | str, places: int = 2) -> Column:
    """``(latest - base) / base * 100`` rounded half-even; null if base is null or 0.

    Both operands are cast to decimal(18,2) and multiplied by 100 before the
    division, so the quotient keeps 15 decimal places before rounding.
    """
    lat = _col(latest).cast("decimal(18,2)")
    b = _col(base).cast("decimal(18,2)")
    q = F.try_divide((lat - b) * F.lit(100).cast("decimal(3,0)"), F.when(b != 0, b))
    return F.bround(q, places)


def emitter_tier(c: Column | str, top: float = TOP_EMITTER_THRESHOLD, large: float = LARGE_EMITTER_THRESHOLD) -> Column:
    """Tier label; everything below ``large``, null included, is the reporting tier."""
    v = _col(c)
    return F.when(v >= top, F.lit(TIER_TOP)).when(v >= large, F.lit(TIER_LARGE)).otherwise(F.lit(TIER_REPORTING))


def safe_ratio(n: Column | str, d: Column | str) -> Column:
    """Non-integer division; null when the denominator is 0 or null."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def pct_of(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half-even on the exact decimal quotient, as double."""
    p = _col(part).cast("decimal(20,0)")
    w = _col(whole).cast("decimal(20,0)")
    q = F.try_divide(p * F.lit(100).cast("decimal(3,0)"), F.when(w != 0, w))
    return F.bround(q, places).cast("double")


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Decimal rounding with halves away from zero."""
    return F.round(_col(c), places)
