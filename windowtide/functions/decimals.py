"""Exact decimal means.

Measures are ``DECIMAL(38,18)``.  Spark's ``avg`` on that type widens to
``DECIMAL(38,22)`` and overflows early, so means are always computed as an
exact sum divided by a count.  Spark divides decimals with HALF_UP rounding,
which is "half away from zero" for negative values too, so
``sum / count`` at scale 18 is the exact mean rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: Column | str, count: Column | str, scale: int = 18) -> Column:
    """``total / count`` rounded once, half away from zero, to ``scale`` places.

    ``total`` is cast to ``DECIMAL(38,18)`` so the quotient ``q`` has 18
    fractional digits.  For ``scale < 18``, ``round(q, scale)`` can differ
    from rounding the exact mean only when ``q`` lands exactly on a half-way
    point that the exact mean does not reach.  Then ``q`` has ``scale + 1``
    decimals, so ``q * count`` is exact and its comparison with ``total``
    tells on which side of the half-way point the exact mean lies.  Null
    when ``count`` is 0 or null, so empty partials never divide by zero.
    """
    total, count = _col(total), _col(count)
    exact = total.cast(MEASURE_TYPE)
    quotient = exact / count
    if scale < 18:
        rounded = F.round(quotient, scale)
        short = quotient.cast(f"decimal(38,{scale + 1})")
        halfway = (quotient == short.cast(MEASURE_TYPE)) & (
            F.pmod(F.abs(short * F.lit(10 ** (scale + 1))), F.lit(10)) == F.lit(5)
        )
        # Both sides at scale 18: a wider common type would drop decimals.
        below = F.abs(exact) < F.abs((short * count.cast("decimal(20,0)")).cast(MEASURE_TYPE))
        step = F.lit(10 ** -scale).cast(f"decimal(38,{scale})") * F.signum(quotient).cast("int")
        quotient = F.when(halfway & below, rounded - step).otherwise(rounded)
    return F.when(count > 0, quotient.cast(f"decimal(38,{scale})"))


def round_half_away(value: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero (``1.00005 -> 1.0001``,
    ``-1.00005 -> -1.0001``)."""
    return F.round(_col(value), scale).cast(f"decimal(38,{scale})")
