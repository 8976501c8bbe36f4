"""Numeric helpers shared by the aggregates and the dashboard arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated(value) -> Column:
    """A reading value truncated toward zero to a 64-bit whole number (10.9 -> 10, -1.9 -> -1)."""
    return _col(value).cast("long")


def half_up_average(total_sum, total_count) -> Column:
    """``total_sum / total_count`` rounded half away from zero to two decimals, computed exactly.

    Rounding the binary double quotient can go the wrong way on ties (201/200
    would give 1.00), so the rounding is done in exact decimal integers:
    ``sign(s) * floor((200|s| + c) / 2c) / 100``, with the floor taken as an
    exact multiple so that large counts cannot round the quotient up.  Null for
    a zero or null count and for a null sum.
    """
    s = _col(total_sum)
    c = _col(total_count)
    n = F.abs(s.cast("decimal(38,0)")) * F.lit(200) + c.cast("decimal(38,0)")
    d = c.cast("decimal(38,0)") * F.lit(2)
    q = ((n - F.pmod(n, d)) / d).cast("double")
    avg = F.signum(s.cast("double")) * q / F.lit(100.0)
    return F.when((c != 0) & s.isNotNull(), avg)
