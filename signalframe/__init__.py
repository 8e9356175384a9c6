"""signalframe: a daily trading-signal system expressed as Spark DataFrame jobs.

Bars are loaded and checked, per-symbol technical indicators and forward-return
labels are derived with window functions, the labelled table is split by time,
MLlib classifiers are trained and compared, their predictions are backtested,
requests are validated and scored in batch or as a stream, and the prediction
log is monitored for feature drift and accuracy decay.

Every operator takes and returns a DataFrame and builds a lazy plan; nothing is
computed until the caller runs an action.
"""

from signalframe.schema import (
    BAR_COLUMNS,
    DEFAULT_SETTINGS,
    FEATURE_COLUMNS,
    FeatureSettings,
    feature_columns,
)

__all__ = [
    "BAR_COLUMNS",
    "DEFAULT_SETTINGS",
    "FEATURE_COLUMNS",
    "FeatureSettings",
    "feature_columns",
]
