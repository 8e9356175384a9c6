"""Small builders shared by the tests."""

import datetime as dt

from signalframe.schema import BAR_SCHEMA


def bars_from_prices(spark, prices, symbol="TEST", start=dt.date(2020, 1, 1), volumes=None, **extra):
    """One series of daily bars with the given adjusted closes (open = high =
    low = close = the price unless given)."""
    rows = []
    for i, p in enumerate(prices):
        v = volumes[i] if volumes is not None else 1000.0
        rows.append((start + dt.timedelta(days=i), symbol, p, p, p, p, p, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def col_values(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected), (values, expected)
    for a, b in zip(values, expected):
        if b is None:
            assert a is None, (values, expected)
        else:
            assert a is not None and abs(a - b) <= tol, (values, expected)
