import datetime as dt

import pytest
from helpers import approx

from signalframe.operators import evaluation, split
from signalframe.schema import BAR_SCHEMA


def test_split_of_ninety_rows(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i // 3), f"S{i % 3}", 1.0, 1.0, 1.0, 1.0, float(i), 1.0)
            for i in range(90)]
    table = split.time_split(spark.createDataFrame(rows, BAR_SCHEMA))
    sizes = {r.split: r.n_rows for r in split.split_sizes(table).collect()}
    assert sizes == {"train": 63, "val": 9, "test": 18}
    idx = sorted(r.row_index for r in table.collect())
    assert idx == list(range(1, 91))
    ordered = table.orderBy("row_index").collect()
    assert [(r.date, r.symbol) for r in ordered] == sorted((r.date, r.symbol) for r in ordered)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "actual_signal INT, prediction INT, score DOUBLE")


def test_classification_metrics_example(spark):
    rows = [(1, 1, .9), (0, 0, .1), (1, 0, .4), (1, 1, .8), (0, 0, .2), (0, 1, .6), (1, 1, .7), (0, 0, .3)]
    m = evaluation.classification_metrics(_scored(spark, rows)).first()
    approx([m.accuracy, m.precision, m.recall, m.f1], [0.75] * 4)
    assert evaluation.roc_auc(_scored(spark, rows)).first().roc_auc == pytest.approx(0.9375)


def test_metrics_without_positive_predictions(spark):
    m = evaluation.classification_metrics(_scored(spark, [(1, 0, .1), (0, 0, .2)])).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    empty = evaluation.classification_metrics(_scored(spark, [])).first()
    assert empty.n == 0 and empty.accuracy is None


def test_roc_auc_ties_and_one_class(spark):
    rows = [(1, 0, .5), (0, 0, .5), (1, 0, .9), (0, 0, .1)]
    assert evaluation.roc_auc(_scored(spark, rows)).first().roc_auc == pytest.approx(0.875)
    assert evaluation.roc_auc(_scored(spark, [(1, 0, .5), (1, 0, .7)])).first().roc_auc == 0.0
    assert evaluation.approx_roc_auc(_scored(spark, rows)).first().roc_auc == pytest.approx(0.875)


def test_roc_auc_matches_pair_count(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), 0, round(rnd.random(), 2)) for _ in range(300)]
    pos = [s for a, _, s in rows if a == 1]
    neg = [s for a, _, s in rows if a == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(_scored(spark, rows)).first().roc_auc == pytest.approx(brute)
    assert evaluation.approx_roc_auc(_scored(spark, rows)).first().roc_auc == pytest.approx(brute, rel=0.01)


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "ts TIMESTAMP, symbol STRING, date DATE, prediction INT, confidence DOUBLE, daily_return DOUBLE"
    )


def test_backtest_example(spark):
    t = dt.datetime(2024, 1, 2, 20)
    rows = [(t, "A", dt.date(2024, 1, 2), 1, 0.7, 0.1), (t, "A", dt.date(2024, 1, 3), 0, 0.6, -0.1)]
    b = evaluation.backtest_metrics(evaluation.strategy_rows(_log(spark, rows))).first()
    approx([b.strategy_total_return, b.buyhold_total_return, b.excess_return, b.sharpe_ratio],
           [0.1, -0.01, 0.11, 11.225])


def test_equity_curve_matches_sequential_product(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(200):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i % 9)
        ts = dt.datetime(2024, 1, 1, 20) + dt.timedelta(days=i % 9, minutes=rnd.randint(0, 500))
        rows.append((ts, rnd.choice(["A", "B", "C"]), d, rnd.randint(0, 1), 0.6, round(rnd.gauss(0, 0.02), 5)))
    rows.append((rows[0][0], rows[0][1], None, 1, 0.6, 0.01))
    curve = evaluation.equity_curve(_log(spark, rows)).orderBy("row_index").collect()
    kept = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[1], r[0], r[3], r[5]))
    strat = hold = 1.0
    assert len(curve) == len(kept)
    for got, want in zip(curve, kept):
        strat *= 1 + want[3] * want[5]
        hold *= 1 + want[5]
        assert got.cumulative_strategy == pytest.approx(strat) and got.cumulative_buyhold == pytest.approx(hold)
    by_symbol = evaluation.equity_curve_by_symbol(_log(spark, rows)).collect()
    assert sorted(r.position for r in by_symbol if r.symbol == "A") == list(
        range(1, sum(1 for r in kept if r[1] == "A") + 1)
    )


def test_performance_alert_and_zero_return(spark):
    rows = [(1, 1, 0.0), (0, 0, 0.0), (1, 1, 0.0), (0, 1, 0.0), (1, 0, 0.0)]
    df = spark.createDataFrame(rows, "prediction INT, actual_signal INT, daily_return DOUBLE")
    p = evaluation.signal_performance(df).first()
    assert p.accuracy == 0.6 and p.accuracy_alert is False and p.strategy_return == 0.0
