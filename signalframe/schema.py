"""Column names, types and default settings shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw price and volume fields of a bar; a bar with all six missing is empty.
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

# The bar table: key columns first, then the six values.
BAR_COLUMNS = ["date", "symbol", *VALUE_COLUMNS]

BAR_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)

# Order of rows that share (symbol, date) inside a series: every value
# ascending, nulls first, so that repeated keys still give one fixed order.
TIE_BREAK_COLUMNS = ["adj_close", "volume", "close", "open", "high", "low"]

# Columns that are never model inputs.
NON_FEATURE_COLUMNS = ["date", "symbol", *VALUE_COLUMNS, "forward_return", "signal"]

# Columns that tag rows of a split table and are not model inputs either.
SPLIT_TAG_COLUMNS = ["split", "row_index"]


@dataclass(frozen=True)
class FeatureSettings:
    """Window lengths (in rows) and label settings of the feature build."""

    momentum_windows: tuple[int, ...] = (5, 10, 21)
    volatility_windows: tuple[int, ...] = (10, 21)
    ma_windows: tuple[int, ...] = (5, 10, 21, 50)
    rsi_window: int = 14
    volume_window: int = 10
    forward_days: int = 5
    signal_threshold: float = 0.0


DEFAULT_SETTINGS = FeatureSettings()


def feature_columns(settings: FeatureSettings = DEFAULT_SETTINGS) -> list[str]:
    """Feature names in feature-table order for the given window settings."""
    names = ["daily_return", "log_return"]
    names += [f"momentum_{n}d" for n in settings.momentum_windows]
    names += [f"volatility_{n}d" for n in settings.volatility_windows]
    for n in settings.ma_windows:
        names += [f"sma_{n}d", f"price_to_sma_{n}d"]
    names.append(f"rsi_{settings.rsi_window}")
    names += [f"volume_sma_{settings.volume_window}", "volume_ratio", "volume_change"]
    names += ["high_low_range", "close_open_range", "upper_shadow", "lower_shadow"]
    return names


# The 23 default features, in the order models and logs expect them.
FEATURE_COLUMNS = feature_columns()

FEATURE_TABLE_COLUMNS = [*BAR_COLUMNS, *FEATURE_COLUMNS, "forward_return", "signal"]


def feature_table_schema(settings: FeatureSettings = DEFAULT_SETTINGS) -> T.StructType:
    fields = list(BAR_SCHEMA.fields)
    fields += [T.StructField(c, T.DoubleType()) for c in feature_columns(settings)]
    fields += [
        T.StructField("forward_return", T.DoubleType()),
        T.StructField("signal", T.IntegerType()),
    ]
    return T.StructType(fields)


PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
