import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from signalframe.llm.topk_search import search

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score long"
LONGEST = 2**63 - 1


def brute_force(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        result |= {(q, rank): (i, -s if abs(s) <= LONGEST else None) for rank, (s, i) in enumerate(scores[:k], 1)}
    return result


def check(spark, rows, k):
    df = spark.createDataFrame([(i, v, 0, 1, 2) for i, v in rows], SCHEMA)
    found = search(df, F.col("vec_id") % 20 == 0, k).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == brute_force(rows, k)
    assert len(found) == len({(r.query_id, r.rank) for r in found})


@pytest.mark.parametrize("low", [-8, 0, -16])
def test_equals_brute_force_with_ties(spark, low):
    rng = random.Random(low)
    # eighths are exact in a float, and give many equal scores
    check(spark, [(i, [rng.randint(low, 8 + low // 2) / 8 for _ in range(7)]) for i in range(300)], 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (20, [1.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, []), (40, []), (6, [-3.5, 0.1]), (None, [1.0, 1.0])]
    check(spark, rows, 20)


def test_no_rows(spark):
    check(spark, [], 3)
    check(spark, [(20, [1.0])], 3)


@pytest.mark.parametrize("size", [1e6, 3e7, 1e9, 1e12])
def test_large_components_stay_exact(spark, size):
    rng = random.Random(9)
    values = [[float(rng.randint(-3, 3)) * size + rng.randint(0, 3) for _ in range(4)] for _ in range(90)]
    check(spark, [(i, [struct.unpack("f", struct.pack("f", x))[0] for x in v]) for i, v in enumerate(values)], 8)


def test_one_large_vector_among_small_ones(spark):
    check(spark, [(0, [1.0, 0.0]), (1, [1e6, 0.0]), (2, [2e6, 0.0]), (20, [2.0**40, 1.0]), (3, [0.5, 0.5])], 3)


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [2.0]), (1, [3.0]), (1, [3.0]), (2, [2.0])]
    df = spark.createDataFrame([(i, v, 0, 1, 2) for i, v in rows], SCHEMA)
    found = search(df, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 64 * 192), (0, 2, 2, 64 * 128)]
