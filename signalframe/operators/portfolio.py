"""A daily portfolio that follows the logged signals, against all stocks and an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.features import SERIES_BARS_SQL, SERIES_WINDOW_SQL, forward_label


def benchmark_backtest(log: DataFrame, bars: DataFrame, index: DataFrame) -> DataFrame:
    """What following the signals would have earned, one row per day with signals.

    A signal earns its symbol's return from that bar to the next one, so nothing known
    later enters a day. strategy_return is the mean return of the day's buy signals (0
    without any), universe_return that of all its signals. The values start at 1 and
    grow by the returns of earlier days. benchmark_value is the index level against
    that of the first day; a day without a level has the latest one before it.
    """
    returns = forward_label(bars, horizon=1).where("forward_return IS NOT NULL").select("symbol", "date", "forward_return")
    buys = F.col("prediction") == 1
    pairs = log.select("symbol", "date", "prediction").join(returns, ["symbol", "date"])
    days = pairs.groupBy("date").agg(
        F.count("*").alias("n_signals"),
        F.count_if(buys).alias("n_buy"),
        F.coalesce(F.avg(F.when(buys, F.col("forward_return"))), F.lit(0.0)).alias("strategy_return"),
        F.avg("forward_return").alias("universe_return"),
    )
    levels = index.where("sp500 > 0 AND sp500 < double('infinity')").groupBy("date").agg(F.max("sp500").alias("level"))

    # From here on there is a row per day, so one window over all of them stays small.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(levels, "date", "full").withColumn("level", F.last("level", ignorenulls=True).over(so_far)).where("n_signals IS NOT NULL")
    grown = [F.coalesce(F.product(1 + F.col(f"{name}_return")).over(before), F.lit(1.0)).alias(f"{name}_value") for name in ("strategy", "universe")]
    return known.select(*days.columns, *grown, (F.col("level") / F.first("level").over(so_far)).alias("benchmark_value"))


# --- reference SQL (DuckDB) over ``bars``, ``prediction_log`` and ``index_levels`` ---

BENCHMARK_BACKTEST_SQL = SERIES_BARS_SQL + """
, next AS (
  SELECT symbol, date, lead(adj_close) OVER w / NULLIF(adj_close, 0) - 1 AS r FROM s
""" + SERIES_WINDOW_SQL + """
), days AS (
  SELECT l.date, count(*) AS n_signals, count(*) FILTER (l.prediction = 1) AS n_buy,
    coalesce(avg(r) FILTER (l.prediction = 1), 0) AS strategy_return, avg(r) AS universe_return
  FROM prediction_log l JOIN next n ON l.symbol = n.symbol AND l.date = n.date
  WHERE r IS NOT NULL GROUP BY l.date
), levels AS (
  SELECT d.date, (SELECT max_by(i.sp500, i.date) FROM index_levels i
                  WHERE i.date <= d.date AND i.sp500 > 0 AND isfinite(i.sp500)) AS level
  FROM days d
)
SELECT date, n_signals, n_buy, strategy_return, universe_return,
  coalesce(product(1 + strategy_return) OVER before, 1) AS strategy_value,
  coalesce(product(1 + universe_return) OVER before, 1) AS universe_value,
  level / first_value(level) OVER (ORDER BY date) AS benchmark_value
FROM days JOIN levels USING (date)
WINDOW before AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
