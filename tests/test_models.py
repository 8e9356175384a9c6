import datetime as dt
import os
import random
import tempfile

import pytest


def _planted(spark, n=400, seed=11):
    """Rows whose label is a fixed rule of feature_1 (made-up data)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        f1, f2, f3 = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)
        split = "train" if i < 0.7 * n else ("val" if i < 0.8 * n else "test")
        rows.append((i + 1, "S", dt.date(2020, 1, 1) + dt.timedelta(days=i), split, f1, f2, f3, int(f1 > 0), 0.01))
    return spark.createDataFrame(
        rows,
        "row_index BIGINT, symbol STRING, date DATE, split STRING, feature_1 DOUBLE, feature_2 DOUBLE, "
        "feature_3 DOUBLE, signal INT, daily_return DOUBLE",
    )


FEATS = ["feature_1", "feature_2", "feature_3"]


def test_scoring_without_saved_model_fails(spark):
    from signalframe.plans import jobs

    with pytest.raises(FileNotFoundError):
        jobs.require_model(spark, os.path.join(tempfile.mkdtemp(prefix="signalframe-model-"), "missing"))
