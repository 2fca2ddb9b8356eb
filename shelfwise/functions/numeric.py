"""Exact rounded ratios.

Integer counts are divided as decimals and rounded half away from zero, so 41/40
gives 1.03 where a double would give 1.02. A zero divisor gives NULL instead of an
error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(30,0)"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def ratio(n, d, scale: int = 2) -> Column:
    """``n / d`` rounded half away from zero to ``scale`` places, as a double."""
    q = F.try_divide(_col(n).cast(_WHOLE), _col(d).cast(_WHOLE))
    return F.round(q, scale).cast("double")


def pct(n, d, scale: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero, as a double."""
    return ratio(_col(n).cast(_WHOLE) * F.lit(100), d, scale)
