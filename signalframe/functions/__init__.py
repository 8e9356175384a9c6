"""Column-expression helpers; everything stays inside Spark's JVM codegen."""

from signalframe.functions.columns import (
    finite,
    half_even,
    rate,
    ratio,
    series_window,
)

__all__ = ["finite", "half_even", "rate", "ratio", "series_window"]
