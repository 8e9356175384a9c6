"""Loading the bar, index and company inputs.

Columns are always found by header name and cast by name, never bound by
position: a CSV whose columns come in another order still loads correctly, and
numbers are read as text first so that ``100.0`` in an integer-looking column
still parses.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.columns import finite
from signalframe.operators.cleaning import drop_empty_bars, sort_bars
from signalframe.schema import VALUE_COLUMNS

log = logging.getLogger(__name__)

# Header spellings of the bar file's columns (case and spaces ignored).
BAR_HEADER_NAMES = {
    "date": "date",
    "symbol": "symbol",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adjclose": "adj_close",
    "adj_close": "adj_close",
    "volume": "volume",
}

# Company attributes kept by the loader, in output order, with their types.
COMPANY_COLUMNS = [
    ("symbol", "string"),
    ("shortname", "string"),
    ("sector", "string"),
    ("industry", "string"),
    ("currentprice", "double"),
    ("marketcap", "double"),
    ("weight", "double"),
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt:
        return fmt.lower() == "csv"
    return path.lower().rstrip("/").endswith(".csv")


def _read_any(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    if _is_csv(path, fmt):
        # Every field as text; the casts below bind by name.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt or "parquet").load(path)


def _normalise(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum() or ch == "_").replace("_", "")


def _find(df: DataFrame, wanted: dict[str, str]) -> dict[str, str]:
    """Map of our column name -> the input's column name, matched by header."""
    by_key = {_normalise(k): v for k, v in wanted.items()}
    found: dict[str, str] = {}
    for c in df.columns:
        ours = by_key.get(_normalise(c))
        if ours and ours not in found:
            found[ours] = c
    return found


def _as_double(c) -> F.Column:
    return finite(F.col(c).try_cast("double") if isinstance(c, str) else c.try_cast("double"))


def read_bars(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Typed bars straight from a file: NaN and infinity become NULL, nothing
    else is dropped or changed."""
    raw = _read_any(spark, path, fmt)
    found = _find(raw, BAR_HEADER_NAMES)
    missing = [c for c in ["date", "symbol", *VALUE_COLUMNS] if c not in found]
    if missing:
        raise ValueError(f"bar file {path} lacks columns {missing}")
    date_src = F.col(f"`{found['date']}`")
    date = date_src if dict(raw.dtypes)[found["date"]] == "date" else F.to_date(date_src.cast("string"))
    return raw.select(
        date.alias("date"),
        F.col(f"`{found['symbol']}`").cast("string").alias("symbol"),
        *[_as_double(F.col(f"`{found[c]}`")).alias(c) for c in VALUE_COLUMNS],
    )


def bar_summary(bars: DataFrame, name: str = "bars") -> tuple[DataFrame, Observation]:
    """Attach an observation that records rows, tickers and date range of the
    bars as a side effect of whatever action runs first (no extra scan)."""
    obs = Observation(name)
    observed = bars.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol").alias("tickers"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    return observed, obs


def log_observation(obs: Observation, what: str = "bars") -> dict:
    """Log an observation's metrics once its action has run."""
    metrics = obs.get
    log.info("%s: %s", what, metrics)
    return metrics


def log_bar_summary(bars: DataFrame, what: str = "bars") -> dict:
    """Log rows, distinct tickers and date range of loaded bars. The query
    reads only the symbol and date columns and is combined map-side."""
    row = bars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("tickers"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ).first()
    summary = row.asDict() if row else {}
    log.info("%s: %s", what, summary)
    return summary


def load_bars(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    sort: bool = True,
    observe: bool = False,
    log_summary: bool = False,
):
    """Read a bar file (Parquet, or CSV with a header), drop bars whose six
    values are all missing, and return them in (symbol, date) order.

    With ``observe=True`` also returns an ``Observation`` that holds rows,
    tickers and date range after the first action on the result; with
    ``log_summary=True`` those figures are computed and logged right away.
    """
    bars = drop_empty_bars(read_bars(spark, path, fmt))
    if log_summary:
        log_bar_summary(bars, f"loaded bars from {path}")
    obs = None
    if observe:
        bars, obs = bar_summary(bars)
    if sort:
        bars = sort_bars(bars)
    return (bars, obs) if observe else bars


def load_index(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Benchmark index levels in date order, the level column named ``sp500``
    (a CSV header spells it ``S&P500``). Nothing is dropped."""
    raw = _read_any(spark, path, fmt)
    names = {_normalise(c): c for c in raw.columns}
    date_col = names.get("date")
    level_col = names.get("sp500") or next(
        (c for c in raw.columns if c != date_col), None
    )
    if date_col is None or level_col is None:
        raise ValueError(f"index file {path} needs a date and a level column")
    date_src = F.col(f"`{date_col}`")
    date = date_src if dict(raw.dtypes)[date_col] == "date" else F.to_date(date_src.cast("string"))
    return raw.select(
        date.alias("date"), F.col(f"`{level_col}`").try_cast("double").alias("sp500")
    ).orderBy(F.col("date").asc_nulls_last())


def load_companies(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Company metadata reduced to symbol, short name, sector, industry,
    current price, market value and index weight, whichever the file has, in
    that order. Text is kept byte for byte; repeated rows stay."""
    raw = _read_any(spark, path, fmt)
    names = {_normalise(c): c for c in raw.columns}
    cols = []
    for ours, typ in COMPANY_COLUMNS:
        src = names.get(_normalise(ours))
        if src is not None:
            c = F.col(f"`{src}`")
            cols.append((c.cast("string") if typ == "string" else c.try_cast(typ)).alias(ours))
    return raw.select(*cols)
