import datetime as dt
import random

from helpers import approx, bars_from_prices, col_values

from signalframe.operators import features
from signalframe.schema import BAR_SCHEMA, FEATURE_TABLE_COLUMNS, FeatureSettings


def test_returns_and_volatility_small_window(spark):
    bars = bars_from_prices(spark, [100.0, 110.0, 99.0])
    r = features.returns(bars)
    approx(col_values(r, "daily_return"), [None, 0.1, -0.1])
    v = features.volatility(bars, windows=(2,))
    approx(col_values(v, "volatility_2d"), [None, None, 0.141421])


def test_moving_average_needs_full_window(spark):
    bars = bars_from_prices(spark, [1.0, 2.0, None, 4.0, 5.0])
    m = features.moving_averages(bars, windows=(2,))
    approx(col_values(m, "sma_2d"), [None, 1.5, None, None, 4.5])


def test_rsi_simple_means(spark):
    bars = bars_from_prices(spark, [10.0, 9.0, 11.0, 12.0])
    approx(col_values(features.rsi(bars, n=2), "rsi_2"), [None, 0.0, 66.666667, None])


def test_volume_change_after_zero_volume(spark):
    bars = bars_from_prices(spark, [1.0, 1.0, 1.0], volumes=[5.0, 0.0, 5.0])
    approx(col_values(features.volume_features(bars), "volume_change"), [None, -1.0, None])


def test_forward_label(spark):
    bars = bars_from_prices(spark, [10.0, 10.0, 11.0])
    out = features.forward_label(bars, horizon=1)
    approx(col_values(out, "forward_return"), [0.0, 0.1, None])
    assert col_values(out, "signal") == [0, 1, 0]


def test_candle_ratios(spark):
    row = [(dt.date(2020, 1, 1), "X", 10.0, 14.0, 8.0, 12.0, 12.0, 1.0)]
    out = features.candle_features(spark.createDataFrame(row, BAR_SCHEMA)).first()
    approx(
        [out.high_low_range, out.close_open_range, out.upper_shadow, out.lower_shadow],
        [0.5, 0.2, 1 / 6, 1 / 6],
    )


def _walk(n, seed, start=100.0):
    rnd = random.Random(seed)
    p, out = start, []
    for _ in range(n):
        p = max(1.0, p + rnd.gauss(0, 0.5))
        out.append(round(p, 2))
    return out


def test_short_series_gives_no_rows(spark):
    bars = bars_from_prices(spark, _walk(54, 1), volumes=[1000.0 + i for i in range(54)])
    assert features.build_features(bars).count() == 0


def test_full_table_columns_and_no_nulls(spark):
    bars = bars_from_prices(spark, _walk(120, 2), volumes=[1000.0 + 7 * i for i in range(120)])
    table = features.build_features(bars)
    assert table.columns == FEATURE_TABLE_COLUMNS
    rows = table.collect()
    assert 0 < len(rows) <= 120 - 54
    assert all(v is not None for r in rows for v in r)
    assert all(0 <= r.rsi_14 <= 100 for r in rows)
    assert all(r.volatility_10d >= 0 for r in rows)


def test_symbols_do_not_affect_each_other(spark):
    a = bars_from_prices(spark, _walk(80, 3), symbol="AAA", volumes=[10.0 + i for i in range(80)])
    b = bars_from_prices(spark, _walk(80, 4), symbol="BBB", volumes=[20.0 + i for i in range(80)])
    alone = features.build_features(a).orderBy("date").collect()
    together = features.build_features(a.unionByName(b)).where("symbol = 'AAA'").orderBy("date").collect()
    assert alone == together


def test_future_bar_changes_no_earlier_feature(spark):
    prices = _walk(90, 5)
    vols = [100.0 + i for i in range(90)]
    base = features.indicator_table(bars_from_prices(spark, prices, volumes=vols), label=False)
    changed = prices[:-1] + [prices[-1] * 3]
    other = features.indicator_table(bars_from_prices(spark, changed, volumes=vols), label=False)
    assert base.orderBy("date").collect()[:-1] == other.orderBy("date").collect()[:-1]


def test_repartitioning_changes_nothing(spark):
    bars = bars_from_prices(spark, _walk(100, 6), volumes=[50.0 + i for i in range(100)])
    a = sorted(features.build_features(bars).collect())
    b = sorted(features.build_features(bars.repartition(7)).collect())
    assert a == b


def test_repeated_keys_follow_value_order(spark):
    prices = _walk(70, 7)
    bars = bars_from_prices(spark, prices, volumes=[10.0 + i for i in range(70)])
    restated = bars.where("date = date'2020-01-20'").withColumn("adj_close", bars.adj_close + 1000)
    out = features.returns(bars.unionByName(restated)).where("date = date'2020-01-20'").orderBy("adj_close").collect()
    assert len(out) == 2
    assert out[1].daily_return > 10  # the restated copy follows the original in series order


def test_unlabelled_keeps_newest_bars_and_latest_picks_them(spark):
    bars = bars_from_prices(spark, _walk(100, 8), volumes=[10.0 + i for i in range(100)])
    labelled = features.build_features(bars).count()
    unlabelled = features.features_unlabelled(bars)
    assert unlabelled.count() == labelled + 5
    latest = features.latest_features(bars).collect()
    assert len(latest) == 1 and latest[0].date == dt.date(2020, 1, 1) + dt.timedelta(days=99)


def test_custom_windows_name_columns(spark):
    settings = FeatureSettings(momentum_windows=(5, 10), volatility_windows=(10,), ma_windows=(5, 10))
    bars = bars_from_prices(spark, _walk(100, 9), volumes=[10.0 + i for i in range(100)])
    names = features.model_feature_names(features.build_features(bars, settings))
    assert len(names) == 17


def test_assembled_matrix_keeps_feature_order(spark):
    bars = bars_from_prices(spark, _walk(80, 10), volumes=[10.0 + i for i in range(80)])
    matrix = features.assemble_features(features.build_features(bars))
    assert matrix.columns == ["symbol", "date", "features", "signal"]
    names = matrix.schema["features"].metadata["feature_names"]
    assert names[0] == "daily_return" and names[-1] == "lower_shadow" and len(names) == 23


def test_momentum_over_one_row_equals_the_daily_return(spark):
    bars = bars_from_prices(spark, [10.0, 11.0, 12.1, 13.31])
    found = features.momentum(bars, windows=(1, 2))
    approx(col_values(found, "momentum_1d"), [None, 0.1, 0.1, 0.1])
    approx(col_values(found, "momentum_2d"), [None, None, 0.21, 0.21])
