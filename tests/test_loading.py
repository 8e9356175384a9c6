import datetime as dt
import os
import tempfile

from signalframe.operators import cleaning
from signalframe.schema import BAR_SCHEMA
from signalframe.sources import files


def _write(text):
    folder = tempfile.mkdtemp(prefix="signalframe-test-")
    path = os.path.join(folder, "input.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_columns_bound_by_header_name(spark):
    path = _write(
        "Date,Symbol,Adj Close,Close,High,Low,Open,Volume\n"
        "2020-01-02,AAPL,1.5,2.0,3.0,0.5,1.0,100.0\n"
        "2020-01-03,AAPL,,,,,,\n"
    )
    rows = files.load_bars(spark, path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.open, r.high, r.low, r.close, r.adj_close, r.volume) == (1.0, 3.0, 0.5, 2.0, 1.5, 100.0)
    assert r.date == dt.date(2020, 1, 2)


def test_drop_empty_keeps_partial_bars_and_cleans_nan(spark):
    rows = [
        (dt.date(2020, 1, 1), "A", None, None, None, None, None, None),
        (dt.date(2020, 1, 2), "A", 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (dt.date(2020, 1, 3), "A", float("nan"), None, None, None, None, None),
        (dt.date(2020, 1, 4), "A", float("inf"), 2.0, 2.0, 2.0, 2.0, 5.0),
    ]
    out = cleaning.drop_empty_bars(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("date").collect()
    assert [r.date.day for r in out] == [2, 4]
    assert out[1].open is None


def test_filter_symbols_none_empty_and_exact(spark):
    rows = [(dt.date(2020, 1, 1), s, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for s in ["ABC", "abc", " ABC ", None]]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    assert cleaning.filter_symbols(bars, None).count() == 4
    assert cleaning.filter_symbols(bars, []).count() == 0
    assert [r.symbol for r in cleaning.filter_symbols(bars, ["ABC"]).collect()] == ["ABC"]


def test_sort_puts_null_keys_last(spark):
    rows = [
        (None, "B", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (dt.date(2020, 1, 2), None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (dt.date(2020, 1, 2), "B", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (dt.date(2020, 1, 1), "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    out = cleaning.sort_bars(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    assert [(r.symbol, r.date) for r in out] == [
        ("A", dt.date(2020, 1, 1)), ("B", dt.date(2020, 1, 2)), ("B", None), (None, dt.date(2020, 1, 2)),
    ]


def test_index_and_company_loaders(spark):
    idx = _write("Date,S&P500\n2020-01-03,3300.5\n2020-01-02,\n")
    out = files.load_index(spark, idx).collect()
    assert [r.date.day for r in out] == [2, 3] and out[0].sp500 is None and out[1].sp500 == 3300.5
    # company rows are made up for the test
    comp = _write("Exchange,Symbol,Shortname,Sector,Weight,City\nNMS,ABC,Café Corp,Tech,0.1,X\n")
    c = files.load_companies(spark, comp)
    assert c.columns == ["symbol", "shortname", "sector", "weight"]
    assert c.first().shortname == "Café Corp"
