"""Chronological train / validation / test split across all symbols.

The feature table is cut by row count in one global order (date, symbol, then
the series tie order), so a cut may fall inside a date. Positions come from
row numbers inside ranges of that order and the sizes of the ranges before,
never from one window over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.prefix import ordered_running
from signalframe.schema import TIE_BREAK_COLUMNS

SPLITS = ("train", "val", "test")


def _global_order():
    return [F.col("date").asc(), F.col("symbol").asc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS]


def time_split(features: DataFrame, test_size: float = 0.2, val_size: float = 0.1) -> DataFrame:
    """Every input column plus ``row_index`` (1-based global position) and
    ``split``. The train fraction is 1 - test - val evaluated in double
    arithmetic (0.7000000000000001 with the defaults), and cuts are
    floor(n x fraction)."""
    train_fraction = 1 - test_size - val_size
    val_fraction = 1 - test_size
    indexed = ordered_running(
        features,
        order=_global_order(),
        index_col="row_index",
        total_col="_rows",
    )
    n = F.col("_rows").cast("double")
    train_end = F.floor(n * F.lit(train_fraction))
    val_end = F.floor(n * F.lit(val_fraction))
    split = (
        F.when(F.col("row_index") <= train_end, F.lit("train"))
        .when(F.col("row_index") <= val_end, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return indexed.withColumn("split", split).drop("_rows")


def split_view(split_table: DataFrame) -> DataFrame:
    return split_table.select("symbol", "date", "adj_close", "volume", "row_index", "split")


def split_sizes(split_table: DataFrame) -> DataFrame:
    """Rows, distinct symbols and date range of each split present."""
    return split_table.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("symbol").cast("bigint").alias("n_symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def label_distribution(features: DataFrame) -> DataFrame:
    """Count and share of each label value; the share divides by all rows."""
    counts = features.groupBy("signal").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("signal", "n_rows", (F.col("n_rows") / total).alias("share"))


def label_distribution_by_split(split_table: DataFrame) -> DataFrame:
    """Count and share of each label inside each split."""
    counts = split_table.groupBy("split", "signal").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.select("split", "signal", "n_rows", (F.col("n_rows") / total).alias("share"))


# --- reference SQL (DuckDB); builds on the labelled feature table CTE ---


def _split_sql(labelled_sql: str) -> str:
    return labelled_sql + """
, ordered AS (
  SELECT *, row_number() OVER (ORDER BY date, symbol, adj_close NULLS FIRST, volume NULLS FIRST,
           close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST) AS row_index,
         count(*) OVER () AS n
  FROM labelled
), split_rows AS (
  SELECT *, CASE WHEN row_index <= floor(n * 0.7000000000000001) THEN 'train'
                 WHEN row_index <= floor(n * 0.8) THEN 'val' ELSE 'test' END AS split
  FROM ordered
)
"""


def _labelled_sql() -> str:
    from signalframe.operators.features import LABELLED_FEATURES_SQL

    return LABELLED_FEATURES_SQL


# Global positions and split tags over the labelled feature table.
SPLIT_ROWS_SQL = _split_sql(_labelled_sql())

TIME_SPLIT_SQL = SPLIT_ROWS_SQL + """
SELECT symbol, date, adj_close, volume, row_index, split FROM split_rows
"""

SPLIT_SIZES_SQL = SPLIT_ROWS_SQL + """
SELECT split, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       min(date) AS first_date, max(date) AS last_date
FROM split_rows GROUP BY split
"""

LABEL_DISTRIBUTION_SQL = _labelled_sql() + """
SELECT signal, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY signal
"""

LABEL_DISTRIBUTION_BY_SPLIT_SQL = SPLIT_ROWS_SQL + """
SELECT split, signal, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM split_rows GROUP BY split, signal
"""
