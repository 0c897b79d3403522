"""The normal temperature band and the verdicts derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The normal band of body temperature in degrees Celsius; both ends are normal.
NORMAL_LOW = 36.3
NORMAL_HIGH = 37.2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(temp: str | Column) -> Column:
    """True for a temperature that is a number: neither null nor NaN."""
    t = _col(temp)
    return t.isNotNull() & ~F.isnan(t)


def in_band(temp: str | Column, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    """True inside ``[low, high]``; null and NaN are never in band (never null itself)."""
    t = _col(temp)
    return F.coalesce(usable(t) & (t >= F.lit(low)) & (t <= F.lit(high)), F.lit(False))


def out_of_band(temp: str | Column, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    """The complement of :func:`in_band`, so null and NaN count as out of band."""
    return ~in_band(temp, low, high)


def outside_numeric(temp: str | Column, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    """True for a number strictly below ``low`` or above ``high`` (false for NaN, null for null)."""
    t = _col(temp)
    return usable(t) & ((t < F.lit(low)) | (t > F.lit(high)))


def verdict(temp: str | Column, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    return F.when(in_band(temp, low, high), F.lit("normal")).otherwise(F.lit("abnormal"))


def usable_or_null(temp: str | Column) -> Column:
    """The temperature where usable, else null, so that ``max``/``min``/``sum`` skip NaN too."""
    t = _col(temp)
    return F.when(usable(t), t)
