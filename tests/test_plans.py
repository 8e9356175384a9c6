"""Plan shape: built-in expressions only, one shuffle for the feature build,
filters and column pruning reaching the scan."""

from signalframe.operators.features import build_features
from signalframe.plans import from_tables as q
from signalframe.sources.files import load_bars, table_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_has_one_shuffle_and_no_python(spark, small_dir):
    bars = load_bars(spark, table_path(small_dir, "bars"), sort=False)
    plan = _plan(build_features(bars))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "isnotnull(symbol" in plan and "isnotnull(date" in plan


def test_projection_prunes_scan_columns(spark, small_dir):
    plan = _plan(q.prediction_distribution(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<prediction:int>" in scan


def test_filter_pushed_to_scan(spark, small_dir):
    plan = _plan(q.filter_symbols(spark, small_dir, ["AAA", "BBB"]))
    assert "PushedFilters: [In(symbol" in plan or "PushedFilters: [IsNotNull(symbol), In(symbol" in plan
