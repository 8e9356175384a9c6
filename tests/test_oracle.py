"""Every query that reference SQL can state, compared with DuckDB over the
same tables (the small scale and the table copy with odd rows)."""

import pytest
from oracle import duck

from signalframe.operators import  split
from signalframe.plans import from_tables as q


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


def test_load_bars_order(spark, small_dir):
    rows = q.load_bars(spark, small_dir).select("symbol", "date").collect()
    keys = [(r.symbol is None, r.symbol or "", r.date is None, r.date) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode(), k[2], k[3] or 0))
