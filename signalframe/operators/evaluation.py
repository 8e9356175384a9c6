"""Evaluating logged predictions: realised outcomes, classification metrics,
ROC AUC, equity curves, backtests and the signal performance report.

All metrics are aggregates with optional ``by`` keys, so one job evaluates the
whole log, every symbol or every day at once; partial aggregation combines
rows map-side, so a symbol that takes a large share of the log does not
overload one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.columns import half_even
from signalframe.operators.features import forward_label
from signalframe.operators.prefix import ordered_running

PERIODS_PER_YEAR = 252
ACCURACY_THRESHOLD = 0.60


# --- outcomes ---


def realised_labels(bars: DataFrame, horizon: int = 5, threshold: float = 0.0) -> DataFrame:
    """(symbol, date, signal, forward_return) for every bar whose forward
    return is known."""
    return (
        forward_label(bars, horizon, threshold)
        .where(F.col("forward_return").isNotNull())
        .select("symbol", "date", "signal", "forward_return")
    )


def prediction_outcomes(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the realised label to each logged prediction by exact (symbol,
    date). ``score`` is the logged probability of class 1."""
    preds = log.where(F.col("date").isNotNull())
    joined = preds.join(labels.withColumnRenamed("signal", "actual_signal"), on=["symbol", "date"])
    score = F.when(F.col("prediction") == 1, F.col("confidence")).otherwise(F.lit(1.0) - F.col("confidence"))
    return joined.select(
        "ts",
        "symbol",
        "date",
        "prediction",
        "confidence",
        half_even(score, 4).alias("score"),
        "daily_return",
        "actual_signal",
        "forward_return",
    )


def prediction_distribution(log: DataFrame) -> DataFrame:
    counts = log.groupBy("prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.select(
        "prediction", "n_rows", (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share")
    )


def prediction_distribution_daily(log: DataFrame) -> DataFrame:
    counts = (
        log.where(F.col("date").isNotNull())
        .groupBy("date", "prediction")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("confidence").alias("mean_confidence"))
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("date"))
    return counts.select("date", "prediction", "n_rows", share.alias("share"), "mean_confidence")


# --- classification metrics ---


def _zero_if_undefined(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _confusion_aggs(pred: str, actual: str) -> list[Column]:
    p, a = F.col(pred), F.col(actual)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(p == a).alias("_correct"),
        F.count_if((p == 1) & (a == 1)).alias("_tp"),
        F.count_if((p == 1) & (a != 1)).alias("_fp"),
        F.count_if((p != 1) & (a == 1)).alias("_fn"),
    ]


def _metric_columns() -> dict[str, Column]:
    n, tp, fp, fn = F.col("_n"), F.col("_tp"), F.col("_fp"), F.col("_fn")
    precision = _zero_if_undefined(tp, tp + fp)
    recall = _zero_if_undefined(tp, tp + fn)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * precision * recall / (precision + recall)
    )
    some = n > 0
    return {
        "accuracy": F.when(some, F.col("_correct").cast("double") / n),
        "precision": F.when(some, precision),
        "recall": F.when(some, recall),
        "f1": F.when(some, f1),
    }


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), prediction: str = "prediction", label: str = "actual_signal"
) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 (a zero
    denominator gives 0; no rows gives NULL metrics)."""
    agg = scored.groupBy(*by).agg(*_confusion_aggs(prediction, label))
    m = _metric_columns()
    return agg.select(*by, F.col("_n").cast("bigint").alias("n"), *[c.alias(k) for k, c in m.items()])


def confidence_calibration(outcomes: DataFrame) -> DataFrame:
    """How often predictions of each confidence came true. Bands are five
    percentage points wide and named by their lower end; 100 % is in the last."""
    known = outcomes.where(F.abs("confidence") < float("inf"))
    band = F.least(F.floor(F.round(F.col("confidence") * 10_000) / 500) * 5, F.lit(95)).cast("int")
    return known.groupBy("prediction", band.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("actual_signal") == F.col("prediction")).cast("int")).alias("hit_rate"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "actual_signal", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs where the
    positive scores higher, ties counting one half; 0.0 when a class is absent.

    Rows are first counted per distinct score (combined map-side); the running
    count of negatives below each score comes from a running total over ranges
    of scores, so no task orders all of them.
    """
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    run = ordered_running(per_score, order=[score], partition_by=by, sums={"cum_neg": F.col("neg").cast("double")})
    contrib = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.lit(0.5) * F.col("neg"))
    agg = run.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(contrib).alias("_area"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).otherwise(F.lit(0.0))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "actual_signal", bins: int = 10000) -> DataFrame:
    """ROC AUC from a fixed-size histogram of scores in [0, 1]: one pass over
    the rows with memory bounded by ``bins``; pairs that share a bin count one
    half. Class counts are exact."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    hist = scored.groupBy(b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    curve = hist.select("pos", "neg", (F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("_area"))
    agg = curve.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum("_area").alias("_area"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).otherwise(F.lit(0.0))
    return agg.select("n_pos", "n_neg", auc.alias("roc_auc"))


# --- backtests of logged signals ---


def strategy_rows(log: DataFrame) -> DataFrame:
    """Log rows that can be backtested, with the strategy's same-row return.

    This follows the signal's own-row daily return (look-ahead) and compounds
    across symbols as given; it is a diagnostic, not a tradable return.
    """
    rows = log.where(F.col("date").isNotNull() & F.col("daily_return").isNotNull())
    return rows.withColumn("strategy_return", F.col("prediction").cast("double") * F.col("daily_return"))


def equity_curve(log: DataFrame) -> DataFrame:
    """Running value of one dollar following the signals and of buying every
    row, over all rows as one series ordered by date, symbol, ts, prediction,
    daily_return."""
    run = ordered_running(
        strategy_rows(log),
        order=["date", "symbol", "ts", "prediction", "daily_return"],
        products={
            "cumulative_strategy": F.lit(1.0) + F.col("strategy_return"),
            "cumulative_buyhold": F.lit(1.0) + F.col("daily_return"),
        },
        index_col="row_index",
    )
    return run.select(
        "row_index", "ts", "symbol", "date", "prediction", "daily_return", "strategy_return",
        "cumulative_strategy", "cumulative_buyhold",
    )


def equity_curve_by_symbol(log: DataFrame) -> DataFrame:
    """Running strategy and buy-and-hold value per symbol."""
    run = ordered_running(
        strategy_rows(log),
        partition_by=["symbol"],
        order=["date", "ts", "prediction", "daily_return"],
        products={
            "cumulative_strategy": F.lit(1.0) + F.col("strategy_return"),
            "cumulative_buyhold": F.lit(1.0) + F.col("daily_return"),
        },
        index_col="position",
    )
    return run.select(
        "symbol", "position", "ts", "date", "prediction", "daily_return", "strategy_return",
        "cumulative_strategy", "cumulative_buyhold",
    )


def backtest_metrics(
    rows: DataFrame,
    by: Sequence[str] = (),
    strategy: str = "strategy_return",
    market: str = "daily_return",
    with_count: bool = False,
) -> DataFrame:
    """Total strategy and buy-and-hold returns, their difference and the
    annualised Sharpe ratio of the strategy return (0 unless its sample
    deviation is positive); all rounded half-even to 4 places. Order-free, so
    a plain aggregate."""
    s, m = F.col(strategy), F.col(market)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.product(F.lit(1.0) + s) - 1).alias("_st"),
        (F.product(F.lit(1.0) + m) - 1).alias("_bh"),
        F.avg(s).alias("_mean"),
        F.stddev_samp(s).alias("_std"),
    )
    sharpe = F.when(F.col("_std") > 0, F.col("_mean") / F.col("_std") * F.lit(math.sqrt(PERIODS_PER_YEAR))).otherwise(F.lit(0.0))
    out = [
        *by,
        *(["n_rows"] if with_count else []),
        half_even("_st", 4).alias("strategy_total_return"),
        half_even("_bh", 4).alias("buyhold_total_return"),
        half_even(F.col("_st") - F.col("_bh"), 4).alias("excess_return"),
        half_even(sharpe, 4).alias("sharpe_ratio"),
    ]
    return agg.select(*out)


# --- signal performance ---


def performance_sums(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The counts and sums that :func:`performance_metrics` needs, per group.
    Those of several parts of a log add up to those of the whole."""
    pred = F.col("prediction")
    return outcomes.groupBy(*by).agg(
        *_confusion_aggs("prediction", "actual_signal"),
        F.sum(pred.cast("double") * F.col("daily_return")).alias("_strategy"),
        F.sum("daily_return").alias("_buyhold"),
        F.count_if(pred == 1).cast("bigint").alias("n_buy"),
        F.count_if(pred == 0).cast("bigint").alias("n_hold"),
    )


def performance_metrics(
    sums: DataFrame, by: Sequence[str] = (), accuracy_threshold: float = ACCURACY_THRESHOLD, with_time: bool = False
) -> DataFrame:
    """Accuracy and F1 of class 1 (4 places), an alert when accuracy is below
    the threshold, summed strategy and buy-and-hold returns (plain sums, not
    compounded), and class counts; one row per row of sums."""
    m = _metric_columns()
    out = [
        *by,
        half_even(m["accuracy"], 4).alias("accuracy"),
        half_even(m["f1"], 4).alias("f1"),
        (m["accuracy"] < F.lit(accuracy_threshold)).alias("accuracy_alert"),
        half_even("_strategy", 4).alias("strategy_return"),
        half_even("_buyhold", 4).alias("buyhold_return"),
        F.col("_n").cast("bigint").alias("n_predictions"),
        F.coalesce(F.col("n_buy"), F.lit(0)).cast("bigint").alias("n_buy"),
        F.coalesce(F.col("n_hold"), F.lit(0)).cast("bigint").alias("n_hold"),
    ]
    if with_time:
        out.append(F.current_timestamp().alias("report_time"))
    return sums.select(*out)


def signal_performance(
    outcomes: DataFrame, by: Sequence[str] = (), accuracy_threshold: float = ACCURACY_THRESHOLD, with_time: bool = False
) -> DataFrame:
    """The performance report of each ``by`` group of predictions."""
    return performance_metrics(performance_sums(outcomes, by), by, accuracy_threshold, with_time)


# --- reference SQL (DuckDB) over ``bars`` and ``prediction_log`` ---


def _series_sql() -> str:
    from signalframe.operators.features import SERIES_BARS_SQL, SERIES_WINDOW_SQL

    return SERIES_BARS_SQL + """
, fwd AS (
  SELECT symbol, date, lead(adj_close, 5) OVER w / NULLIF(adj_close, 0) - 1 AS forward_return FROM s
""" + SERIES_WINDOW_SQL + """
), labels AS (
  SELECT symbol, date, forward_return,
         CAST(CASE WHEN forward_return > 0.0 THEN 1 ELSE 0 END AS INTEGER) AS signal
  FROM fwd WHERE forward_return IS NOT NULL
), outcomes AS (
  SELECT l.ts, l.symbol, l.date, l.prediction, l.confidence,
    round_even(CASE WHEN l.prediction = 1 THEN l.confidence ELSE 1 - l.confidence END, 4) AS score,
    l.daily_return, b.signal AS actual_signal, b.forward_return
  FROM prediction_log l JOIN labels b ON l.symbol = b.symbol AND l.date = b.date
)
"""


OUTCOMES_SQL = _series_sql()

PREDICTION_OUTCOMES_SQL = OUTCOMES_SQL + "SELECT * FROM outcomes"

PREDICTION_DISTRIBUTION_SQL = """
SELECT prediction, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM prediction_log GROUP BY prediction
"""

PREDICTION_DISTRIBUTION_DAILY_SQL = """
SELECT date, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share,
       avg(confidence) AS mean_confidence
FROM prediction_log WHERE date IS NOT NULL GROUP BY date, prediction
"""

_METRICS_SQL = """
  count(*) AS n,
  CASE WHEN count(*) > 0 THEN count_if(prediction = actual_signal) / count(*) END AS accuracy,
  CASE WHEN count(*) > 0 THEN coalesce(count_if(prediction = 1 AND actual_signal = 1)
       / NULLIF(count_if(prediction = 1), 0), 0) END AS precision,
  CASE WHEN count(*) > 0 THEN coalesce(count_if(prediction = 1 AND actual_signal = 1)
       / NULLIF(count_if(actual_signal = 1), 0), 0) END AS recall,
  CASE WHEN count(*) > 0 THEN coalesce(2.0 * count_if(prediction = 1 AND actual_signal = 1)
       / NULLIF(count_if(prediction = 1) + count_if(actual_signal = 1), 0), 0) END AS f1
"""

CLASSIFICATION_METRICS_SQL = OUTCOMES_SQL + f"SELECT {_METRICS_SQL} FROM outcomes"

CLASSIFICATION_METRICS_BY_SYMBOL_SQL = OUTCOMES_SQL + f"SELECT symbol, {_METRICS_SQL} FROM outcomes GROUP BY symbol"

ROC_AUC_SQL = OUTCOMES_SQL + """
, per_score AS (
  SELECT score, count_if(actual_signal = 1) AS pos, count_if(actual_signal <> 1) AS neg
  FROM outcomes GROUP BY score
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) ELSE 0.0 END AS roc_auc
FROM cum
"""

STRATEGY_ROWS_SQL = """
WITH r AS (
  SELECT *, prediction * daily_return AS strategy_return
  FROM prediction_log WHERE date IS NOT NULL AND daily_return IS NOT NULL
)
"""

EQUITY_CURVE_SQL = STRATEGY_ROWS_SQL + """
SELECT row_number() OVER o AS row_index, ts, symbol, date, prediction, daily_return, strategy_return,
  product(1 + strategy_return) OVER (o ROWS UNBOUNDED PRECEDING) AS cumulative_strategy,
  product(1 + daily_return) OVER (o ROWS UNBOUNDED PRECEDING) AS cumulative_buyhold
FROM r
WINDOW o AS (ORDER BY date, symbol, ts, prediction, daily_return)
"""

EQUITY_CURVE_BY_SYMBOL_SQL = STRATEGY_ROWS_SQL + """
SELECT symbol, row_number() OVER o AS position, ts, date, prediction, daily_return, strategy_return,
  product(1 + strategy_return) OVER (o ROWS UNBOUNDED PRECEDING) AS cumulative_strategy,
  product(1 + daily_return) OVER (o ROWS UNBOUNDED PRECEDING) AS cumulative_buyhold
FROM r
WINDOW o AS (PARTITION BY symbol ORDER BY date, ts, prediction, daily_return)
"""

_BACKTEST_SQL = """
  round_even(product(1 + strategy_return) - 1, 4) AS strategy_total_return,
  round_even(product(1 + daily_return) - 1, 4) AS buyhold_total_return,
  round_even((product(1 + strategy_return) - 1) - (product(1 + daily_return) - 1), 4) AS excess_return,
  round_even(CASE WHEN stddev_samp(strategy_return) > 0
             THEN avg(strategy_return) / stddev_samp(strategy_return) * sqrt(252) ELSE 0.0 END, 4) AS sharpe_ratio
"""

BACKTEST_METRICS_SQL = STRATEGY_ROWS_SQL + f"SELECT {_BACKTEST_SQL} FROM r"

BACKTEST_BY_SYMBOL_SQL = STRATEGY_ROWS_SQL + f"SELECT symbol, count(*) AS n_rows, {_BACKTEST_SQL} FROM r GROUP BY symbol"

_PERFORMANCE_SQL = """
  round_even(count_if(prediction = actual_signal) / count(*), 4) AS accuracy,
  round_even(coalesce(2.0 * count_if(prediction = 1 AND actual_signal = 1)
       / NULLIF(count_if(prediction = 1) + count_if(actual_signal = 1), 0), 0), 4) AS f1,
  count_if(prediction = actual_signal) / count(*) < 0.60 AS accuracy_alert,
  round_even(sum(prediction * daily_return), 4) AS strategy_return,
  round_even(sum(daily_return), 4) AS buyhold_return,
  count(*) AS n_predictions, count_if(prediction = 1) AS n_buy, count_if(prediction = 0) AS n_hold
"""

SIGNAL_PERFORMANCE_SQL = OUTCOMES_SQL + f"SELECT {_PERFORMANCE_SQL}, now() AS report_time FROM outcomes"

SIGNAL_PERFORMANCE_DAILY_SQL = OUTCOMES_SQL + f"SELECT date, {_PERFORMANCE_SQL} FROM outcomes GROUP BY date"

SIGNAL_PERFORMANCE_BY_SYMBOL_SQL = OUTCOMES_SQL + f"SELECT symbol, {_PERFORMANCE_SQL} FROM outcomes GROUP BY symbol"
