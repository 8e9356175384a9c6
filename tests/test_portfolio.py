import datetime as dt

import pytest
from helpers import bars_from_prices

from signalframe.operators.portfolio import benchmark_backtest

DAY = dt.date(2020, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def backtest(spark, signals, levels):
    bars = bars_from_prices(spark, [100.0, 110.0, 99.0, 99.0], "A").union(bars_from_prices(spark, [50.0, 50.0, 60.0, 30.0], "B"))
    log = spark.createDataFrame([(s, day(n), p) for s, n, p in signals], "symbol string, date date, prediction int")
    index = spark.createDataFrame([(day(n), v) for n, v in levels], "date date, sp500 double")
    return benchmark_backtest(log, bars, index).orderBy("date").collect()


def test_signals_earn_the_next_return_only(spark):
    rows = backtest(spark, [("A", 0, 1), ("B", 0, 0), ("A", 1, 0), ("B", 1, 1), ("B", 1, 1), ("B", 2, 0), ("A", 3, 1), ("C", 0, 1)], [(0, 10.0)])
    assert [(r.n_signals, r.n_buy) for r in rows] == [(2, 1), (3, 2), (1, 0)]
    assert [r.strategy_return for r in rows] == pytest.approx([0.1, 0.2, 0.0])
    assert [r.universe_return for r in rows] == pytest.approx([0.05, (0.2 + 0.2 - 0.1) / 3, -0.5])
    assert [r.strategy_value for r in rows] == pytest.approx([1, 1.1, 1.32])
    assert [r.universe_value for r in rows] == pytest.approx([1, 1.05, 1.155])


def test_gaps_in_the_index_take_the_level_before(spark):
    signals = [("A", n, 1) for n in range(3)]
    nan = float("nan")
    assert [r.benchmark_value for r in backtest(spark, signals, [(-9, 10.0), (1, nan), (2, 15.0), (3, 99.0)])] == [1, 1, 1.5]
    assert [r.benchmark_value for r in backtest(spark, signals, [(0, None), (1, 10.0), (2, -1.0)])] == [None] * 3
    assert backtest(spark, [], [(0, 10.0)]) == []
