"""Per-symbol technical indicators and the forward-return label.

Every indicator is a window function over one shared window specification:
one time series per symbol in date order, rows that share a date ordered by
their values. A series holds one row per trading day (about 252 a year), so
each window partition is bounded by the calendar rather than by the size of
the data set; the whole feature build needs a single shuffle on ``symbol`` and
one sort, and every window node reuses them.

A rolling value needs a full window of non-missing inputs: a frame that is
short (start of a series) or holds a gap yields NULL rather than an average of
fewer rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.columns import finite, rate, series_window
from signalframe.operators.cleaning import drop_incomplete
from signalframe.schema import (
    BAR_COLUMNS,
    DEFAULT_SETTINGS,
    NON_FEATURE_COLUMNS,
    SPLIT_TAG_COLUMNS,
    TIE_BREAK_COLUMNS,
    FeatureSettings,
    feature_columns,
)

SERIES_COLUMNS = ["symbol", "date", "adj_close", "volume"]

# The shared series window in SQL: one series per symbol in date order, rows
# of the same date ordered by their values (nulls first).
SERIES_WINDOW = "PARTITION BY symbol ORDER BY date ASC, " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in TIE_BREAK_COLUMNS
)


def series_bars(bars: DataFrame) -> DataFrame:
    """Bars that belong to a series: rows with a NULL symbol or date have no
    place in any series and are left out (the filter reaches the scan)."""
    return bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def _price() -> Column:
    return F.col("adj_close")


# --- the staged indicator build ---
#
# Stage 1 takes every lag and lead of the shared window, stage 2 turns them
# into returns, price changes and candle ratios with plain column arithmetic,
# stage 3 runs the rolling frames over those columns and stage 4 forms the
# final ratios. Two Window nodes share one shuffle and one sort, and every
# expression stays small, which keeps planning cheap.


def _over(window: str, frame: str = "") -> str:
    return f"OVER ({window}{(' ' + frame) if frame else ''})"


def _stage_lags(s: DataFrame, settings: FeatureSettings, window: str) -> DataFrame:
    w = _over(window)
    lags = [f"lag(volume, 1) {w} AS _v1"]
    lags += [f"lag(adj_close, {n}) {w} AS _p{n}" for n in sorted({1, *settings.momentum_windows})]
    lags.append(f"lead(adj_close, {settings.forward_days}) {w} AS _pf")
    return s.selectExpr("*", *lags)


def _stage_changes(s: DataFrame) -> DataFrame:
    # greatest() skips NULL, so a missing price change counts as 0
    return s.selectExpr(
        "*",
        "try_divide(adj_close, _p1) - 1D AS _ret",
        "ln(try_divide(adj_close, _p1)) AS _logret",
        "greatest(adj_close - _p1, 0D) AS _gain",
        "greatest(_p1 - adj_close, 0D) AS _loss",
    )


def _full_sql(agg: str, x: str, n: int, window: str) -> str:
    """agg(x) over this row and the n - 1 before it, NULL unless all n present."""
    frame = _over(window, f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


def _stage_frames(s: DataFrame, settings: FeatureSettings, window: str) -> DataFrame:
    cols = [f"{_full_sql('stddev_samp', '_ret', n, window)} AS _vol{n}" for n in settings.volatility_windows]
    cols += [f"{_full_sql('avg', 'adj_close', n, window)} AS _sma{n}" for n in settings.ma_windows]
    n = settings.rsi_window
    cols += [
        f"{_full_sql('avg', '_gain', n, window)} AS _gain_mean",
        f"{_full_sql('avg', '_loss', n, window)} AS _loss_mean",
    ]
    cols.append(f"{_full_sql('avg', 'volume', settings.volume_window, window)} AS _vsma")
    return s.selectExpr("*", *cols)


def _finite_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN NULL ELSE {x} END"


def _indicator_sql(settings: FeatureSettings, label: bool) -> dict[str, str]:
    out = {"daily_return": "_ret", "log_return": "_logret"}
    for n in settings.momentum_windows:
        out[f"momentum_{n}d"] = f"try_divide(adj_close, _p{n}) - 1D"
    for n in settings.volatility_windows:
        out[f"volatility_{n}d"] = f"_vol{n}"
    for n in settings.ma_windows:
        out[f"sma_{n}d"] = f"_sma{n}"
        out[f"price_to_sma_{n}d"] = f"try_divide(adj_close, _sma{n})"
    out[f"rsi_{settings.rsi_window}"] = (
        "CASE WHEN _loss_mean > 0 THEN 100D - 100D / (1D + _gain_mean / _loss_mean) END"
    )
    out[f"volume_sma_{settings.volume_window}"] = "_vsma"
    out["volume_ratio"] = "try_divide(volume, _vsma)"
    out["volume_change"] = "try_divide(volume, _v1) - 1D"
    out["high_low_range"] = "try_divide(high - low, close)"
    out["close_open_range"] = "try_divide(close - open, open)"
    out["upper_shadow"] = "try_divide(high - greatest(open, close), close)"
    out["lower_shadow"] = "try_divide(least(open, close) - low, close)"
    out = {k: _finite_sql(x) for k, x in out.items()}
    if label:
        fwd = _finite_sql("try_divide(_pf, adj_close) - 1D")
        out["forward_return"] = fwd
        threshold = repr(float(settings.signal_threshold))
        out["signal"] = f"CAST(CASE WHEN {fwd} > {threshold}D THEN 1 ELSE 0 END AS INT)"
    return out


def _staged(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    lagged = _stage_lags(series_bars(bars).select(*BAR_COLUMNS), settings, SERIES_WINDOW)
    return _stage_frames(_stage_changes(lagged), settings, SERIES_WINDOW)


def indicator_table(bars: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, label: bool = True) -> DataFrame:
    """Raw bars plus every indicator (and, with ``label``, the forward label),
    one row per series bar, before any row is dropped. A series has one row per
    trading day, so the window of one symbol stays small at any table size."""
    cols = _indicator_sql(settings, label)
    return _staged(bars, settings).selectExpr(*BAR_COLUMNS, *[f"{x} AS {n}" for n, x in cols.items()])


# --- single-indicator queries (unused windows are pruned by the optimizer) ---


def _series_query(bars: DataFrame, names: list[str], settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    cols = _indicator_sql(settings, label=True)
    return _staged(bars, settings).selectExpr(*SERIES_COLUMNS, *[f"{cols[n]} AS {n}" for n in names])


def _with(settings: FeatureSettings, **kw) -> FeatureSettings:
    return dataclasses.replace(settings, **kw)


def returns(bars: DataFrame) -> DataFrame:
    """Daily simple and log returns of the adjusted close per symbol."""
    return _series_query(bars, ["daily_return", "log_return"])


def returns_filled(bars: DataFrame) -> DataFrame:
    """Daily return with a missing adjusted close filled forward from the last
    known price of the symbol, so a gap row gets 0 and the next row the return
    across the gap."""
    w = series_window()
    filled = F.coalesce(
        _price(), F.last(_price(), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    s = series_bars(bars).select(*BAR_COLUMNS, filled.alias("_q"))
    s = s.select("*", F.lag("_q", 1).over(w).alias("_q1"))
    return s.select(*SERIES_COLUMNS, finite(rate("_q", "_q1")).alias("daily_return"))


def momentum(bars: DataFrame, windows=DEFAULT_SETTINGS.momentum_windows) -> DataFrame:
    """Price momentum p / p[n rows back] - 1 for each window."""
    settings = _with(DEFAULT_SETTINGS, momentum_windows=tuple(windows))
    return _series_query(bars, [f"momentum_{n}d" for n in windows], settings)


def volatility(bars: DataFrame, windows=DEFAULT_SETTINGS.volatility_windows) -> DataFrame:
    """Sample standard deviation of the last n daily returns (not annualised)."""
    settings = _with(DEFAULT_SETTINGS, volatility_windows=tuple(windows))
    return _series_query(bars, [f"volatility_{n}d" for n in windows], settings)


def moving_averages(bars: DataFrame, windows=DEFAULT_SETTINGS.ma_windows) -> DataFrame:
    """Simple moving averages of the adjusted close and price relative to each."""
    settings = _with(DEFAULT_SETTINGS, ma_windows=tuple(windows))
    names = [x for n in windows for x in (f"sma_{n}d", f"price_to_sma_{n}d")]
    return _series_query(bars, names, settings)


def rsi(bars: DataFrame, n: int = DEFAULT_SETTINGS.rsi_window) -> DataFrame:
    """Relative strength index with simple means over n rows."""
    return _series_query(bars, [f"rsi_{n}"], _with(DEFAULT_SETTINGS, rsi_window=n))


def volume_features(bars: DataFrame, n: int = DEFAULT_SETTINGS.volume_window) -> DataFrame:
    """n-row average volume, volume relative to it and day-on-day change."""
    return _series_query(
        bars, [f"volume_sma_{n}", "volume_ratio", "volume_change"], _with(DEFAULT_SETTINGS, volume_window=n)
    )


def forward_label(
    bars: DataFrame,
    horizon: int = DEFAULT_SETTINGS.forward_days,
    threshold: float = DEFAULT_SETTINGS.signal_threshold,
) -> DataFrame:
    """Forward return over the next ``horizon`` rows and the buy label."""
    settings = _with(DEFAULT_SETTINGS, forward_days=horizon, signal_threshold=threshold)
    return _series_query(bars, ["forward_return", "signal"], settings)


def candle_features(bars: DataFrame) -> DataFrame:
    """Per-bar candle ratios; needs no window, so no shuffle."""
    cols = _indicator_sql(DEFAULT_SETTINGS, label=False)
    names = ["high_low_range", "close_open_range", "upper_shadow", "lower_shadow"]
    return series_bars(bars).selectExpr(
        "symbol", "date", "open", "high", "low", "close", *[f"{cols[n]} AS {n}" for n in names]
    )


# --- the full feature table ---


def build_features(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    counts: dict | None = None,
) -> DataFrame:
    """The labelled feature table: raw columns, every indicator, the forward
    return and the buy label, keeping only rows where all of them are present.
    With default windows a clean series of n rows keeps n - 54 rows."""
    table = indicator_table(bars, settings, label=True)
    return drop_incomplete(table, counts=counts)


def features_unlabelled(bars: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Feature table that also keeps the newest bars, whose forward return is
    not known yet: a row is kept when its raw columns and features are
    complete, whatever its label."""
    table = indicator_table(bars, settings, label=True)
    required = [*BAR_COLUMNS, *feature_columns(settings)]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return table.where(cond)


def latest_features(bars: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest complete feature row of each symbol, ready to be scored.

    A max-by aggregate per symbol (combined map-side) picks the row with the
    greatest date and, among rows of that date, the last in series order.
    """
    return latest_rows(features_unlabelled(bars, settings), feature_columns(settings))


def latest_rows(table: DataFrame, feats: list[str]) -> DataFrame:
    order_key = F.struct("date", "adj_close", "volume", "close", "open", "high", "low")
    best = table.groupBy("symbol").agg(F.max_by(F.struct("date", *feats), order_key).alias("_row"))
    return best.select("symbol", "_row.date", *[F.col(f"_row.{c}").alias(c) for c in feats])


def model_feature_names(table: DataFrame) -> list[str]:
    """Model inputs of a feature table: every column except raw bar columns,
    the label columns and split tags, in column order."""
    skip = set(NON_FEATURE_COLUMNS) | set(SPLIT_TAG_COLUMNS)
    return [c for c in table.columns if c not in skip]


def assemble_features(table: DataFrame) -> DataFrame:
    """The model matrix: symbol, date, the features as an ordered array and the
    label. The ordered name list travels in the column's metadata."""
    names = model_feature_names(table)
    arr = F.array(*[F.col(c).cast("double") for c in names]).alias(
        "features", metadata={"feature_names": names}
    )
    return table.select("symbol", "date", arr, "signal")


# --- reference SQL (DuckDB) over the raw ``bars`` table ---

# Bars as the loader returns them: NaN/infinity as NULL, all-empty rows gone,
# and only rows with a symbol and a date.
SERIES_BARS_SQL = """
WITH typed AS (
  SELECT date, symbol,
    CASE WHEN isnan(open) OR isinf(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) OR isinf(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) OR isinf(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) OR isinf(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume
  FROM bars
), loaded AS (
  SELECT * FROM typed
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL
     OR close IS NOT NULL OR adj_close IS NOT NULL OR volume IS NOT NULL
), s AS (SELECT * FROM loaded WHERE symbol IS NOT NULL AND date IS NOT NULL)
"""

SERIES_WINDOW_SQL = """
WINDOW w AS (PARTITION BY symbol ORDER BY date, adj_close NULLS FIRST, volume NULLS FIRST,
             close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST)
"""

RETURNS_SQL = SERIES_BARS_SQL + """
SELECT symbol, date, adj_close, volume,
  adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS daily_return,
  CASE WHEN adj_close / NULLIF(lag(adj_close) OVER w, 0) > 0
       THEN ln(adj_close / NULLIF(lag(adj_close) OVER w, 0)) END AS log_return
FROM s
""" + SERIES_WINDOW_SQL

RETURNS_FILLED_SQL = SERIES_BARS_SQL + """
, q AS (
  SELECT symbol, date, adj_close, volume, close, open, high, low,
    coalesce(adj_close, last_value(adj_close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS q
  FROM s
""" + SERIES_WINDOW_SQL + """
)
SELECT symbol, date, adj_close, volume, q / NULLIF(lag(q) OVER w, 0) - 1 AS daily_return
FROM q
""" + SERIES_WINDOW_SQL

MOMENTUM_SQL = SERIES_BARS_SQL + """
SELECT symbol, date, adj_close, volume,
  adj_close / NULLIF(lag(adj_close, 5) OVER w, 0) - 1 AS momentum_5d,
  adj_close / NULLIF(lag(adj_close, 10) OVER w, 0) - 1 AS momentum_10d,
  adj_close / NULLIF(lag(adj_close, 21) OVER w, 0) - 1 AS momentum_21d
FROM s
""" + SERIES_WINDOW_SQL

VOLATILITY_SQL = SERIES_BARS_SQL + """
, r AS (
  SELECT *, adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS daily_return FROM s
""" + SERIES_WINDOW_SQL + """
)
SELECT symbol, date, adj_close, volume,
  CASE WHEN count(daily_return) OVER (w ROWS 9 PRECEDING) = 10
       THEN stddev_samp(daily_return) OVER (w ROWS 9 PRECEDING) END AS volatility_10d,
  CASE WHEN count(daily_return) OVER (w ROWS 20 PRECEDING) = 21
       THEN stddev_samp(daily_return) OVER (w ROWS 20 PRECEDING) END AS volatility_21d
FROM r
""" + SERIES_WINDOW_SQL


def _sma_sql(n: int) -> str:
    return (
        f"CASE WHEN count(adj_close) OVER (w ROWS {n - 1} PRECEDING) = {n} "
        f"THEN avg(adj_close) OVER (w ROWS {n - 1} PRECEDING) END"
    )


MOVING_AVERAGES_SQL = SERIES_BARS_SQL + f"""
SELECT symbol, date, adj_close, volume,
  {_sma_sql(5)} AS sma_5d, adj_close / NULLIF({_sma_sql(5)}, 0) AS price_to_sma_5d,
  {_sma_sql(10)} AS sma_10d, adj_close / NULLIF({_sma_sql(10)}, 0) AS price_to_sma_10d,
  {_sma_sql(21)} AS sma_21d, adj_close / NULLIF({_sma_sql(21)}, 0) AS price_to_sma_21d,
  {_sma_sql(50)} AS sma_50d, adj_close / NULLIF({_sma_sql(50)}, 0) AS price_to_sma_50d
FROM s
""" + SERIES_WINDOW_SQL

RSI_SQL = SERIES_BARS_SQL + """
, d AS (
  SELECT *, coalesce(greatest(adj_close - lag(adj_close) OVER w, 0), 0) AS gain,
            coalesce(greatest(lag(adj_close) OVER w - adj_close, 0), 0) AS loss
  FROM s
""" + SERIES_WINDOW_SQL + """
), m AS (
  SELECT *,
    CASE WHEN count(*) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(gain) OVER (w ROWS 13 PRECEDING) END AS g,
    CASE WHEN count(*) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(loss) OVER (w ROWS 13 PRECEDING) END AS l
  FROM d
""" + SERIES_WINDOW_SQL + """
)
SELECT symbol, date, adj_close, volume,
  CASE WHEN l > 0 THEN 100 - 100 / (1 + g / l) END AS rsi_14
FROM m
"""

VOLUME_FEATURES_SQL = SERIES_BARS_SQL + """
SELECT symbol, date, adj_close, volume,
  CASE WHEN count(volume) OVER (w ROWS 9 PRECEDING) = 10 THEN avg(volume) OVER (w ROWS 9 PRECEDING) END AS volume_sma_10,
  volume / NULLIF(CASE WHEN count(volume) OVER (w ROWS 9 PRECEDING) = 10
                       THEN avg(volume) OVER (w ROWS 9 PRECEDING) END, 0) AS volume_ratio,
  volume / NULLIF(lag(volume) OVER w, 0) - 1 AS volume_change
FROM s
""" + SERIES_WINDOW_SQL

FORWARD_LABEL_SQL = SERIES_BARS_SQL + """
, f AS (
  SELECT symbol, date, adj_close, volume,
    lead(adj_close, 5) OVER w / NULLIF(adj_close, 0) - 1 AS forward_return
  FROM s
""" + SERIES_WINDOW_SQL + """
)
SELECT symbol, date, adj_close, volume, forward_return,
  CAST(CASE WHEN forward_return > 0.0 THEN 1 ELSE 0 END AS INTEGER) AS signal
FROM f
"""

CANDLE_FEATURES_SQL = SERIES_BARS_SQL + """
SELECT symbol, date, open, high, low, close,
  (high - low) / NULLIF(close, 0) AS high_low_range,
  (close - open) / NULLIF(open, 0) AS close_open_range,
  (high - greatest(open, close)) / NULLIF(close, 0) AS upper_shadow,
  (least(open, close) - low) / NULLIF(close, 0) AS lower_shadow
FROM s
"""

# The 33-column indicator table before the incomplete-row drop.
INDICATOR_TABLE_SQL = SERIES_BARS_SQL + f"""
, r AS (
  SELECT *, adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS daily_return,
    coalesce(greatest(adj_close - lag(adj_close) OVER w, 0), 0) AS gain,
    coalesce(greatest(lag(adj_close) OVER w - adj_close, 0), 0) AS loss
  FROM s
""" + SERIES_WINDOW_SQL + f"""
), t AS (
  SELECT date, symbol, open, high, low, close, adj_close, volume,
    daily_return,
    CASE WHEN adj_close / NULLIF(lag(adj_close) OVER w, 0) > 0
         THEN ln(adj_close / NULLIF(lag(adj_close) OVER w, 0)) END AS log_return,
    adj_close / NULLIF(lag(adj_close, 5) OVER w, 0) - 1 AS momentum_5d,
    adj_close / NULLIF(lag(adj_close, 10) OVER w, 0) - 1 AS momentum_10d,
    adj_close / NULLIF(lag(adj_close, 21) OVER w, 0) - 1 AS momentum_21d,
    CASE WHEN count(daily_return) OVER (w ROWS 9 PRECEDING) = 10
         THEN stddev_samp(daily_return) OVER (w ROWS 9 PRECEDING) END AS volatility_10d,
    CASE WHEN count(daily_return) OVER (w ROWS 20 PRECEDING) = 21
         THEN stddev_samp(daily_return) OVER (w ROWS 20 PRECEDING) END AS volatility_21d,
    {_sma_sql(5)} AS sma_5d, adj_close / NULLIF({_sma_sql(5)}, 0) AS price_to_sma_5d,
    {_sma_sql(10)} AS sma_10d, adj_close / NULLIF({_sma_sql(10)}, 0) AS price_to_sma_10d,
    {_sma_sql(21)} AS sma_21d, adj_close / NULLIF({_sma_sql(21)}, 0) AS price_to_sma_21d,
    {_sma_sql(50)} AS sma_50d, adj_close / NULLIF({_sma_sql(50)}, 0) AS price_to_sma_50d,
    CASE WHEN count(*) OVER (w ROWS 13 PRECEDING) = 14 AND avg(loss) OVER (w ROWS 13 PRECEDING) > 0
         THEN 100 - 100 / (1 + avg(gain) OVER (w ROWS 13 PRECEDING) / avg(loss) OVER (w ROWS 13 PRECEDING))
    END AS rsi_14,
    CASE WHEN count(volume) OVER (w ROWS 9 PRECEDING) = 10 THEN avg(volume) OVER (w ROWS 9 PRECEDING) END AS volume_sma_10,
    volume / NULLIF(CASE WHEN count(volume) OVER (w ROWS 9 PRECEDING) = 10
                         THEN avg(volume) OVER (w ROWS 9 PRECEDING) END, 0) AS volume_ratio,
    volume / NULLIF(lag(volume) OVER w, 0) - 1 AS volume_change,
    (high - low) / NULLIF(close, 0) AS high_low_range,
    (close - open) / NULLIF(open, 0) AS close_open_range,
    (high - greatest(open, close)) / NULLIF(close, 0) AS upper_shadow,
    (least(open, close) - low) / NULLIF(close, 0) AS lower_shadow,
    lead(adj_close, 5) OVER w / NULLIF(adj_close, 0) - 1 AS forward_return
  FROM r
""" + SERIES_WINDOW_SQL + """
), indicators AS (
  SELECT * EXCLUDE (forward_return), forward_return,
    CAST(CASE WHEN forward_return > 0.0 THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM t
)
"""

_FEATURE_LIST_SQL = """daily_return, log_return, momentum_5d, momentum_10d, momentum_21d,
  volatility_10d, volatility_21d, sma_5d, price_to_sma_5d, sma_10d, price_to_sma_10d,
  sma_21d, price_to_sma_21d, sma_50d, price_to_sma_50d, rsi_14, volume_sma_10,
  volume_ratio, volume_change, high_low_range, close_open_range, upper_shadow, lower_shadow"""

# Labelled feature table: every one of the 33 columns present.
LABELLED_FEATURES_SQL = INDICATOR_TABLE_SQL + """
, labelled AS (SELECT * FROM indicators WHERE COLUMNS(*) IS NOT NULL)
"""

BUILD_FEATURES_SQL = LABELLED_FEATURES_SQL + "SELECT * FROM labelled"

DROP_INCOMPLETE_SQL = BUILD_FEATURES_SQL

FEATURES_UNLABELLED_SQL = INDICATOR_TABLE_SQL + f"""
SELECT * FROM indicators
WHERE COLUMNS(* EXCLUDE (forward_return, signal)) IS NOT NULL
"""

LATEST_FEATURES_SQL = INDICATOR_TABLE_SQL + f"""
, complete AS (
  SELECT * FROM indicators WHERE COLUMNS(* EXCLUDE (forward_return, signal)) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, adj_close DESC, volume DESC,
                                close DESC, open DESC, high DESC, low DESC) AS rn
  FROM complete
)
SELECT symbol, date, {_FEATURE_LIST_SQL}
FROM ranked WHERE rn = 1
"""

ASSEMBLE_FEATURES_SQL = LABELLED_FEATURES_SQL + f"""
SELECT symbol, date, [{_FEATURE_LIST_SQL}]::DOUBLE[] AS features, signal FROM labelled
"""
