"""Row-level cleaning of bars and feature tables: empty-bar drop, ticker
filter, output sort and the incomplete-row drop."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from signalframe.functions.columns import finite
from signalframe.schema import VALUE_COLUMNS


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars whose six price and volume values are all missing (NULL or
    NaN); NaN and infinity are returned as NULL, everything else unchanged."""
    cleaned = bars.select(
        *[finite(c).alias(c) if c in VALUE_COLUMNS else F.col(c) for c in bars.columns]
    )
    return cleaned.dropna(how="all", subset=VALUE_COLUMNS)


def filter_symbols(bars: DataFrame, tickers: Iterable[str] | None) -> DataFrame:
    """Keep bars whose symbol equals one of ``tickers`` byte for byte.

    ``None`` keeps every bar; an empty list keeps none; a NULL symbol never
    matches. The predicate is pushed into the scan.
    """
    if tickers is None:
        return bars
    tickers = list(tickers)
    if not tickers:
        return bars.where(F.lit(False))
    return bars.where(F.col("symbol").isin(tickers))


def sort_bars(bars: DataFrame) -> DataFrame:
    """Bars in ascending (symbol, date) order, NULL keys last. Only for output:
    window operators sort their own partitions."""
    return bars.orderBy(F.col("symbol").asc_nulls_last(), F.col("date").asc_nulls_last())


def drop_incomplete(table: DataFrame, counts: dict | None = None) -> DataFrame:
    """Keep only rows with a value in every column (NaN and infinity count as
    missing). When ``counts`` is a dict, observations named ``before`` and
    ``after`` are put in it; they hold the row counts once an action has run,
    without an extra pass over the data."""
    numeric = {n for n, t in table.dtypes if t in ("double", "float")}
    checks = [
        f"(`{c}` IS NOT NULL AND NOT isnan(`{c}`) AND abs(`{c}`) != double('inf'))"
        if c in numeric
        else f"`{c}` IS NOT NULL"
        for c in table.columns
    ]
    cond = F.expr(" AND ".join(checks))
    if counts is not None:
        before, after = Observation("rows_before"), Observation("rows_after")
        table = table.observe(before, F.count(F.lit(1)).alias("rows"))
        kept = table.where(cond).observe(after, F.count(F.lit(1)).alias("rows"))
        counts["before"], counts["after"] = before, after
        return kept
    return table.where(cond)
