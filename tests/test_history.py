import datetime as dt
import math
import os
import random
import tempfile

import pytest

from signalframe.operators import evaluation, history

DAY = dt.datetime(2024, 5, 1, 20)


def test_runs_history(spark):
    rng = random.Random(3)
    # Runs are made up for the test: trainings overlap in time and runs fail.
    rows = [
        (i, rng.randrange(12), rng.choice("ab"), rng.choice("xy"), rng.randrange(1, 4), DAY + dt.timedelta(hours=rng.randrange(30)), rng.choice([None, math.nan, 0.5, 0.6, rng.random()]))
        for i in range(80)
    ]
    runs = spark.createDataFrame(rows + rows[:9], "run_id long, training_id long, experiment string, model string, position int, started_at timestamp, val_f1 double")
    got = {r.run_id: r for r in history.runs_history(runs).collect()}
    assert len(got) == 80

    def value(row):
        return None if row[6] is None or math.isnan(row[6]) else row[6]

    for row in rows:
        rivals = [r for r in rows if r[1] == row[1] and value(r) is not None]
        best = min(rivals, key=lambda r: (-value(r), r[4], r[0]), default=None)
        earlier = [r for r in rows if r[2:4] == row[2:4] and r[1] != row[1] and value(r) is not None and (r[5], r[0]) < (row[5], row[0])]
        previous = value(max(earlier, key=lambda r: (r[5], r[0]))) if earlier else None
        found = got[row[0]]
        assert found.is_best == (best == row)
        assert found.previous_val_f1 == previous
        assert found.val_f1_change == (None if previous is None or value(row) is None else value(row) - previous)


def test_scoring_latency(spark):
    requests = [(i, DAY, "{}") for i in range(1, 22)] + [(1, DAY, "{}"), (50, DAY + dt.timedelta(days=1), "")]
    # Replies are made up for the test: request i waits i seconds, one clock is behind.
    replies = [(i, DAY + dt.timedelta(seconds=i)) for i in range(1, 21)] + [(2, DAY + dt.timedelta(hours=1)), (99, DAY), (1, DAY - dt.timedelta(seconds=0.5))]
    got = history.scoring_latency(
        spark.createDataFrame(requests, "request_id long, received_at timestamp, payload string"),
        spark.createDataFrame(replies, "request_id long, scored_at timestamp"),
    )
    first, second = sorted(got.collect())
    assert tuple(first) == (DAY.date(), 21, 20, pytest.approx((209 - 0.5) / 20), 10.0, 19.0, 20.0)
    assert tuple(second)[1:] == (1, 0, None, None, None, None)


def test_confidence_bands(spark):
    rows = [(1, 0.5499, 1), (1, 0.55, 0), (1, 0.55, 1), (0, 1.0, 0), (0, 0.95, 1), (1, math.nan, 1)]
    got = evaluation.confidence_calibration(spark.createDataFrame(rows, "prediction int, confidence double, actual_signal int")).collect()
    assert sorted((r.prediction, r.band, r.n, r.hit_rate) for r in got) == [(0, 95, 2, 0.5), (1, 50, 1, 1.0), (1, 55, 2, 0.5)]


def test_crowded_hour_and_crowded_scores(spark):
    rng = random.Random(5)
    # A made-up log in which one symbol has all its rows within one hour.
    rows = [(DAY + dt.timedelta(seconds=i), "HOT", DAY.date(), i % 2, rng.gauss(0, 0.01)) for i in range(600)]
    log = spark.createDataFrame(rows, "ts timestamp, symbol string, date date, prediction int, daily_return double").repartition(5)
    value = 1.0
    for row, found in zip(rows, evaluation.equity_curve(log).orderBy("row_index").collect(), strict=True):
        value *= 1 + row[4]
        assert found.ts == row[0] and found.cumulative_buyhold == pytest.approx(value)

    scores = [(0.5 + rng.randrange(300) * 1e-9, rng.randrange(2)) for _ in range(600)]
    high, low = ([s for s, label in scores if label == kind] for kind in (1, 0))
    expected = sum((h > x) + (h == x) / 2 for h in high for x in low) / len(high) / len(low)
    assert evaluation.roc_auc(spark.createDataFrame(scores, "score double, actual_signal int")).first().roc_auc == pytest.approx(expected)
