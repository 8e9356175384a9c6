"""Every query as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``:
``bars``, ``index_levels``, ``companies``, ``requests`` and ``prediction_log``.
Each function reads what it needs, applies the library's operators with their
default settings and returns the result as a lazy DataFrame. Jobs that must
write (feature table, models, logs, stream sinks) write under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import cleaning, drift, evaluation, features, history, portfolio, quality, scoring, split
from signalframe.operators import models
from signalframe.operators import requests as requests_ops
from signalframe.plans import jobs
from signalframe.sources import sinks, winners
from signalframe.streaming import jobs as streams
from signalframe.schema import FEATURE_COLUMNS
from signalframe.sources.files import load_bars as _load_bars
from signalframe.sources.files import load_companies as _load_companies
from signalframe.sources.files import load_index as _load_index
from signalframe.sources.files import read_bars, read_table, table_path
from signalframe.session import data_key, fresh_path, work_path, written
from signalframe.sources.tables import stage_key, stage_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars as the loader returns them, without the output sort (windows and
    aggregates do not need it)."""
    return _load_bars(spark, table_path(data_dir, "bars"), sort=False)


# --- loading and cleaning ---


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_bars(spark, table_path(data_dir, "bars"), log_summary=True)


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_index(spark, table_path(data_dir, "index_levels"))


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_companies(spark, table_path(data_dir, "companies"))


def drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_empty_bars(read_bars(spark, table_path(data_dir, "bars")))


def filter_symbols(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    return cleaning.filter_symbols(_bars(spark, data_dir), tickers)


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sort_bars(_bars(spark, data_dir))


# --- quality ---


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.logged_quality(_bars(spark, data_dir))


def quality_report_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report_by_symbol(_bars(spark, data_dir))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_bar_keys(_bars(spark, data_dir))


# --- indicators ---


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.candle_features(_bars(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.returns(_bars(spark, data_dir))


def returns_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.returns_filled(_bars(spark, data_dir))


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.momentum(_bars(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.volatility(_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.moving_averages(_bars(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rsi(_bars(spark, data_dir))


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.volume_features(_bars(spark, data_dir))


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forward_label(_bars(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows of the indicator table; the row counts before and after are logged."""
    counts: dict = {}
    kept = written(cleaning.drop_incomplete(features.indicator_table(_bars(spark, data_dir)), counts), "complete_rows")
    jobs.log_counts(counts, "incomplete-row drop")
    return kept


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def features_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_unlabelled(_bars(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_features(_bars(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assemble_features(features.build_features(_bars(spark, data_dir)))


# --- split ---


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, written once per input and read back. Writing it logs
    the row counts before and after the incomplete-row drop."""
    counts: dict = {}
    table = stage_table(
        spark, "features", data_dir, [table_path(data_dir, "bars")],
        lambda: features.build_features(_bars(spark, data_dir), counts=counts),
    )
    jobs.log_counts(counts, "feature table")
    return table


def _split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with split tags, written once per input and read back."""
    return stage_table(
        spark, "split", data_dir, [table_path(data_dir, "bars")],
        lambda: split.time_split(_features(spark, data_dir)),
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_view(_split_table(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_sizes(_split_table(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.label_distribution(_features(spark, data_dir))


def label_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.label_distribution_by_split(_split_table(spark, data_dir))


# --- logged predictions ---


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_outcomes(_log(spark, data_dir), evaluation.realised_labels(_bars(spark, data_dir)))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_distribution(_log(spark, data_dir))


def prediction_distribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_distribution_daily(_log(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_outcomes(spark, data_dir))


def classification_metrics_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_outcomes(spark, data_dir), by=["symbol"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_outcomes(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confidence_calibration(_outcomes(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(_outcomes(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.equity_curve(_log(spark, data_dir))


def equity_curve_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.equity_curve_by_symbol(_log(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.backtest_metrics(evaluation.strategy_rows(_log(spark, data_dir)))


def backtest_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.backtest_metrics(evaluation.strategy_rows(_log(spark, data_dir)), by=["symbol"], with_count=True)


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.signal_performance(_outcomes(spark, data_dir), with_time=True)


def signal_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.signal_performance(_outcomes(spark, data_dir), by=["date"])


def signal_performance_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.signal_performance(_outcomes(spark, data_dir), by=["symbol"])


def benchmark_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of following the logged signals, against all stocks and the index."""
    return portfolio.benchmark_backtest(_log(spark, data_dir), _bars(spark, data_dir), load_index(spark, data_dir))


# --- drift ---


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_table(spark, data_dir).where("split = 'train'")


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.psi(_train_features(spark, data_dir), _log(spark, data_dir), FEATURE_COLUMNS)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_report(_train_features(spark, data_dir), _log(spark, data_dir), FEATURE_COLUMNS)


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_by_month(_train_features(spark, data_dir), _log(spark, data_dir), FEATURE_COLUMNS)


def feature_drift_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_by_symbol(_train_features(spark, data_dir), _log(spark, data_dir), FEATURE_COLUMNS)


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.split_drift(_split_table(spark, data_dir), FEATURE_COLUMNS)


def monitoring_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = drift.drift_by_month(
        _train_features(spark, data_dir), _log(spark, data_dir), FEATURE_COLUMNS, with_position=True
    )
    outcomes = _outcomes(spark, data_dir).withColumn("month", F.trunc("date", "month"))
    perf = evaluation.signal_performance(outcomes, by=["month"])
    return drift.monitoring_report_by_month(monthly, perf)


# --- requests ---


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_ops.validate_requests(read_table(spark, data_dir, "requests"))


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_ops.request_error_counts(validate_requests(spark, data_dir))


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.scoring_latency(read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "responses"))


def fill_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests, with missing indicators filled from their symbol's own bars."""
    return scoring.fill_request_features(validate_requests(spark, data_dir), _bars(spark, data_dir))


# --- models, scoring and whole jobs ---


def runs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.runs_history(read_table(spark, data_dir, "training_runs"))


def _input_key(spark: SparkSession, data_dir: str) -> str:
    return stage_key(spark, data_dir, [table_path(data_dir, "bars")])


def _training_dir(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "training", _input_key(spark, data_dir))


def _fit_and_predict(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    """Fit one model family on the training rows, save it, reload it and
    predict validation and test rows with the reloaded model."""
    table = _split_table(spark, data_dir)
    train = table.where("split = 'train'")
    model = jobs.fit_model(train, spec, train.count())
    path = models.save(model, fresh_path(spark, "models", _input_key(spark, data_dir), spec.name))
    return models.holdout_predictions(models.load(path), table)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, models.LOGISTIC)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, models.FOREST)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, models.BOOSTED)


def train_stochastic_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, models.STOCHASTIC_BOOSTED)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = jobs.training_job(
        spark,
        table_path(data_dir, "bars"),
        table_path(data_dir, "index_levels"),
        table_path(data_dir, "companies"),
        _training_dir(spark, data_dir),
    )
    return result.runs


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model family does on five later periods, fitted anew before each."""
    return jobs.walk_forward_validation(spark, _split_table(spark, data_dir), _training_dir(spark, data_dir))


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the logged predictions and train anew if they call for it."""
    bars = table_path(data_dir, "bars")
    return jobs.retraining_job(spark, bars, _log(spark, data_dir), work_path(spark, "retraining", _input_key(spark, data_dir)))


def _winner_path(spark: SparkSession, data_dir: str) -> str:
    """The winning model of the training job over these bars, training first
    when none has been saved yet."""
    folder = f"{_training_dir(spark, data_dir)}/winners"
    if not winners.current(spark, folder):
        training_job(spark, data_dir)
    return winners.current(spark, folder)


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model_path = _winner_path(spark, data_dir)
    out = fresh_path(spark, "scoring", data_key(data_dir))
    requests_df = read_table(spark, data_dir, "requests")
    return jobs.batch_scoring_job(spark, requests_df, model_path, out, f"{out}/prediction_log")


def score_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.score_latest_bars(spark, _bars(spark, data_dir), _winner_path(spark, data_dir))


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feature_job(
        spark,
        table_path(data_dir, "bars"),
        table_path(data_dir, "index_levels"),
        table_path(data_dir, "companies"),
        work_path(spark, "feature_job", data_key(data_dir)),
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_job(spark, table_path(data_dir, "bars"))


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = evaluation.realised_labels(_bars(spark, data_dir))
    return jobs.monitoring_job(
        spark, _train_features(spark, data_dir), _log(spark, data_dir), labels,
        fresh_path(spark, "monitoring", data_key(data_dir)),
    )


def save_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV with a header into a new folder (twice,
    to show the overwrite) and read it back with its schema."""
    path = fresh_path(spark, "saved_features", data_key(data_dir))
    table = _features(spark, data_dir)
    sinks.save_features(table, path)
    sinks.save_features(table, path)
    return sinks.read_features(spark, path)


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged predictions to a new JSON-lines log folder and read
    the folder back."""
    path = fresh_path(spark, "prediction_log", data_key(data_dir))
    sinks.log_predictions(_log(spark, data_dir), path, FEATURE_COLUMNS)
    return sinks.read_prediction_log(spark, path)


# --- streams ---


def validate_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation stream over the request table until it has been
    consumed, run it again from its checkpoint (which must add nothing), and
    return both sinks together."""
    base = fresh_path(spark, "request_stream", data_key(data_dir))
    for _ in range(2):
        query = streams.validate_requests_stream(
            spark, table_path(data_dir, "requests"), f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint"
        )
        query.awaitTermination()
    return streams.read_validated(spark, f"{base}/valid", f"{base}/quarantine")


def streaming_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = jobs.require_model(spark, _winner_path(spark, data_dir))
    base = fresh_path(spark, "scoring_stream", data_key(data_dir))
    for _ in range(2):
        query = streams.streaming_scoring_job(
            spark, table_path(data_dir, "requests"), model, base, f"{base}/prediction_log", f"{base}/checkpoint"
        )
        query.awaitTermination()
    return streams.read_predictions(spark, base)


def signal_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = stage_table(
        spark, "labels", data_dir, [table_path(data_dir, "bars")],
        lambda: evaluation.realised_labels(_bars(spark, data_dir)),
    )
    base = fresh_path(spark, "performance_stream", data_key(data_dir))
    query = streams.signal_performance_stream(
        spark, table_path(data_dir, "prediction_log"), labels, f"{base}/daily", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_daily_performance(spark, f"{base}/daily")
