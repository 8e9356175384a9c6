"""Null-safe arithmetic and window building blocks.

NULL is the only missing value: NaN and infinity are turned into NULL on input,
and every division goes through ``try_divide`` so that x/0 is NULL instead of an
error (ANSI mode) or infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from signalframe.schema import TIE_BREAK_COLUMNS

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value as a double, with NaN and +/-infinity replaced by NULL."""
    c = _col(c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(c)


def ratio(a, b) -> Column:
    """a / b, NULL when either is NULL or b is zero."""
    return F.try_divide(_col(a), _col(b))


def rate(a, b) -> Column:
    """a / b - 1, NULL when either is NULL or b is zero."""
    return ratio(a, b) - F.lit(1.0)


def half_even(c, places: int) -> Column:
    """Round half to even at the given number of decimal places."""
    return F.bround(_col(c), places)


def series_window(
    partition: Sequence[str] = ("symbol",), tie_break: Sequence[str] = TIE_BREAK_COLUMNS
) -> WindowSpec:
    """One time series per symbol in date order; rows that share a date are
    ordered by their values ascending (nulls first) so the order is total."""
    order = [F.col("date").asc()] + [F.col(c).asc_nulls_first() for c in tie_break]
    return Window.partitionBy(*partition).orderBy(*order)
