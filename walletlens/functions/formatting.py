"""Text forms used in report columns: percent strings and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` of two integers, rounded half away from zero.

    Computed with integer arithmetic only: ``q = (2|n|·10^p + d) div 2d`` is
    the rounded magnitude in units of ``10^-p``.  A decimal division would
    first round its quotient to a limited scale, which can turn ``x.xx4999…``
    into ``x.xx5`` for large denominators.  NULL when the denominator is 0 or
    NULL; the result is ``decimal(38, places)``.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    two_d = d * F.lit(2).cast("decimal(1,0)")
    scaled = F.abs(n) * F.lit(2 * 10**places).cast(f"decimal({places + 2},0)") + d
    magnitude = (scaled - F.pmod(scaled, two_d)) / two_d
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10**places).cast(f"decimal({places + 1},0)")).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def percent_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact ``100 * numerator / denominator`` rounded half away from zero to 2 places.

    1/32 is 3.13, -1/32 is -3.13 and 23/160 is 14.38.  NULL when the
    denominator is 0 or NULL.
    """
    n = _col(numerator).cast("decimal(38,0)") * F.lit(100).cast("decimal(3,0)")
    return rounded_ratio(n, denominator, 2)


def percent_string(numerator: Column | str, denominator: Column | str) -> Column:
    """Percent text such as ``33.33%``, ``-50.00%`` or ``1,250.00%``."""
    ratio = percent_ratio(numerator, denominator)
    return F.when(ratio.isNotNull(), F.concat(F.format_number(ratio, 2), F.lit("%")))


def period_label(year: Column | str, month: Column | str) -> Column:
    """Four-digit year and two-digit month, e.g. ``201903``."""
    return F.format_string("%04d%02d", _col(year), _col(month))
