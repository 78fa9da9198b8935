"""Null- and zero-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den; NULL when either side is NULL or den is 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.try_divide(n.cast("double"), d.cast("double")))


def clamp(c, lo, hi) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def numeric_text(c) -> Column:
    """Text that reads as a plain decimal number → double; anything else → NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


def mean_rounded(c, digits: int, in_scale: int = 6) -> Column:
    """Mean rounded half away from zero, computed in decimal so exact ties round as written
    (a double mean of 0.8611 and 0.9444 lands just below 0.90275 and would round down)."""
    x = _col(c).cast(f"decimal(28,{in_scale})")
    return F.round(F.avg(x), digits).cast("double")
