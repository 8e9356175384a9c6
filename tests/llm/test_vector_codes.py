import math

import numpy as np
import pytest

from signalframe.llm.vector_codes import compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<double>, label int, vector string"


def brute_force(rows, parts, entries, rounds, scale):
    """Compare every part with every entry, in whole numbers of any size."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in sorted(rows, key=lambda r: r[0])]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in own[:entries]] for own in cut]

    def assigned():
        return [[min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)) for x in own] for own, book in zip(cut, books)]

    for _ in range(rounds):
        for own, book, found in zip(cut, books, assigned()):
            for k in range(len(book)):
                members = [x for x, (_, at) in zip(own, found) if at == k]
                if members:
                    book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = assigned()
    codes = {i: ([own[n][1] for own in found], sum(own[n][0] for own in found)) for n, (i, _) in enumerate(kept)}
    return codes, books


def check(spark, rows, parts=4, entries=16, rounds=4, scale=1024):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)
    coded, books = compress_vectors(table, parts=parts, entries=entries, rounds=rounds, scale=scale)
    codes, expected = brute_force(rows, parts, entries, rounds, scale)
    assert books.tolist() == expected
    found = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert found == {i: (c, e if e < 2**63 else None) for i, (c, e) in codes.items()}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (9, 12))
    rows = [(int(i) * 3 - 100, (centres[rng.integers(9)] + rng.normal(0, 0.2, 12)).tolist()) for i in rng.permutation(400)]
    check(spark, rows)


@pytest.mark.parametrize("size", [1e6, 1e12])
def test_large_components_and_ties(spark, size):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-2, 3, 8) * size).tolist()) for i in range(120)]
    check(spark, rows, entries=10)


def test_fewer_vectors_than_entries(spark):
    check(spark, [(1, [0.5, -0.5, 0.1, 0.2]), (2, [0.5, -0.5, 0.1, 0.2])])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    left_out = [(None, [1.0] * 4), (3, None), (4, [1.0, None, 1.0, 1.0]), (5, [nan] * 4), (6, [inf, 0.0, 0.0, 0.0]), (7, [1e300] * 4)]
    kept = [(8, [1.0]), (8, [1.0]), (9, []), (10, [0.0, 2.0, 0.0, 0.0, 1.0])]
    coded, books = compress_vectors(spark.createDataFrame([(i, v, None, "x") for i, v in left_out + kept], SCHEMA))
    assert sorted(r.vec_id for r in coded.collect()) == [8, 8, 9, 10]
    assert books.shape == (4, 4, 2)
    coded, _ = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0


def test_balls_give_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(5)
    x, entries = rng.integers(-50, 50, (2000, 6)), rng.integers(-50, 50, (64, 6))
    entries[7] = entries[3]
    own, least = nearest(x, entries)
    for start in (own, rng.integers(0, 64, 2000), np.zeros(2000, np.int64)):
        found, distance = nearest(x, entries, start)
        assert (found == own).all() and (distance == least).all()
