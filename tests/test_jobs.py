import datetime as dt
import os
import random
import tempfile

import pytest
from signalframe.plans import jobs


def _requests(spark):
    ts = dt.datetime(2024, 6, 3, 20, 10)
    # Request bodies are made up for the test; id 3 is retried, id 4 is broken.
    good = '{{"symbol": "S{n}", "date": "2024-06-03", "open": 1, "high": 2, "low": 0.5, "close": 1.5, ' \
           '"adj_close": 1.5, "volume": 100, "daily_return": {r}, "rsi_14": null}}'
    rows = [(i, ts, good.format(n=i, r=0.5 * (i - 2))) for i in (1, 2, 3)] + [(3, ts, good.format(n=3, r=0.5))]
    rows.append((4, ts, "<html>bad gateway</html>"))
    return spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP, payload STRING")


def test_batch_scoring_without_model_writes_nothing(spark):
    out = tempfile.mkdtemp(prefix="signalframe-jobs-")
    with pytest.raises(FileNotFoundError):
        jobs.batch_scoring_job(spark, _requests(spark), os.path.join(out, "none"), out, os.path.join(out, "log"))
    assert os.listdir(out) == []
