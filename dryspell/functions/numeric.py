"""Numeric expressions whose rounding must match the forecast products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_half_even(x: Column) -> Column:
    """Scale by 100, round half to even on the double, unscale: 0.575 gives 0.57.

    ``rint`` rounds the binary value, as array libraries do; decimal rounding
    (``bround``) would give 0.58.
    """
    return F.rint(x * 100) / 100


def interpolate(lo: Column, hi: Column, h: Column) -> Column:
    """v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])."""
    return lo + (h - F.floor(h)) * (hi - lo)


def trunc_toward_zero(x: Column) -> Column:
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")
