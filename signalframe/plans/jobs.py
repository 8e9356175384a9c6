"""Whole jobs: ingest, feature build, training, batch scoring, monitoring.

Each job reads its inputs, runs the operators and writes its outputs, then
returns what it wrote, read back, so the returned rows are exactly the stored
ones. Intermediate tables that several steps use are written once (cutting
lineage) instead of being recomputed.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.operators import cleaning, drift, evaluation, features, models, quality, split
from signalframe.operators.requests import validate_requests
from signalframe.operators.scoring import log_records, score
from signalframe.schema import DEFAULT_SETTINGS, FeatureSettings
from signalframe.session import path_exists, written
from signalframe.sources import winners
from signalframe.sources.files import load_bars, load_companies, load_index
from signalframe.sources.sinks import log_predictions

log = logging.getLogger(__name__)


def log_counts(counts: dict, what: str) -> None:
    """Report how many rows the drop of incomplete rows met and kept, once it has run."""
    if counts:
        log.info("%s: rows before %s, after %s", what, counts["before"].get, counts["after"].get)


def ingest_job(spark: SparkSession, bars_path: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Load bars, keep the chosen tickers and return (and log) the quality
    report of the kept bars. Nothing is written; no bar is rejected beyond the
    all-empty ones the loader drops."""
    bars = cleaning.filter_symbols(load_bars(spark, bars_path, sort=False), tickers)
    return logged_quality(bars)


def logged_quality(bars: DataFrame) -> DataFrame:
    """The quality report of bars, computed once, logged and returned."""
    report = quality.quality_report(bars)
    row = report.first()
    log.info("bar quality: %s", row.asDict())
    return bars.sparkSession.createDataFrame([row], report.schema)


def feature_job(
    spark: SparkSession,
    bars_path: str,
    index_path: str | None,
    companies_path: str | None,
    output_path: str,
    tickers: Iterable[str] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
) -> DataFrame:
    """Load bars, index and companies, keep the chosen tickers, log the bar
    quality report, build the labelled feature table and write it to
    ``output_path`` (replacing any earlier copy). Returns the written table. Index and
    companies change no row and may be left out."""
    bars = cleaning.filter_symbols(load_bars(spark, bars_path, sort=False), tickers)
    if index_path:
        log.info("loaded index: %d levels", load_index(spark, index_path).count())
    if companies_path:
        log.info("loaded companies: %d rows", load_companies(spark, companies_path).count())
    row = quality.quality_report(bars).first()
    log.info("bar quality: %s", row.asDict() if row else None)
    counts: dict = {}
    table = features.build_features(bars, settings, counts=counts)
    table.write.mode("overwrite").format(fmt).save(output_path)
    log_counts(counts, "feature table")
    return spark.read.format(fmt).load(output_path)


@dataclass
class TrainingResult:
    runs: DataFrame
    best_path: str
    model_paths: dict = field(default_factory=dict)


RUN_COLUMNS = [
    "model", "position", "n_features", "train_size", "val_size", "test_size",
    "val_accuracy", "val_precision", "val_recall", "val_f1", "val_roc_auc",
    "test_accuracy", "test_precision", "test_recall", "test_f1", "test_roc_auc",
    "strategy_total_return", "buyhold_total_return", "excess_return", "sharpe_ratio", "is_best",
]


def fit_model(train: DataFrame, spec: models.ModelSpec, n_train: int, sizes: models.ModelSizes = models.ModelSizes()):
    """Fit a model family on training rows, which have a ``row_index``."""
    rows = models.in_fixed_layout(train, n_train)
    return models.fit(rows, features.model_feature_names(train), models.estimator_for(spec, n_train, sizes))


def fit_all(fits: Sequence[tuple], sizes: models.ModelSizes, parallelism: int) -> None:
    """Fit and save models, each given as (training rows, their count, family, path).
    Fits from parallel driver threads keep the executors busy while one of them waits
    on its many small jobs."""

    def fit_and_save(fit: tuple) -> None:
        train, n_train, spec, path = fit
        models.save(fit_model(train, spec, n_train, sizes), path)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(fit_and_save, fits))


def predictions_of(path: str, rows: DataFrame, **tags: object) -> DataFrame:
    """Predictions of a saved model with what their evaluation needs. The model is read
    back, as scoring does; a freshly fitted one can't be sent to tasks."""
    scored = models.class_one_probability(models.load(path), rows)
    return scored.select(*(F.lit(v).alias(k) for k, v in tags.items()), *(c for c in ("split", "date") if c in rows.columns), "signal", "daily_return", "probability", "prediction")


METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def quality_of(predictions: DataFrame, by: list[str]) -> DataFrame:
    """The classification metrics and the area under the ROC curve of each group."""
    auc = evaluation.roc_auc(predictions, score="probability", label="signal", by=by)
    return evaluation.classification_metrics(predictions, by=by, label="signal").join(auc, on=by).select(*by, *METRICS)


def returns_of(predictions: DataFrame, by: list[str]) -> DataFrame:
    """The backtest metrics of each group."""
    strategy = F.col("prediction").cast("double") * F.col("daily_return")
    return evaluation.backtest_metrics(predictions.withColumn("strategy_return", strategy), by=by)


def compare_models(
    spark: SparkSession,
    split_table: DataFrame,
    work_dir: str,
    specs: Sequence[models.ModelSpec] = models.MODEL_SPECS,
    parallelism: int = 4,
    sizes: models.ModelSizes = models.ModelSizes(),
) -> TrainingResult:
    """Fit every model on the training rows only, evaluate each on validation
    and test, backtest it on test, record one run row per model, save every
    model and the winner (highest validation F1, ties to the lower position)."""
    run_id = uuid.uuid4().hex
    counts = {r["split"]: r["n_rows"] for r in split.split_sizes(split_table).collect()}
    n_features = len(features.model_feature_names(split_table))
    train = split_table.where("split = 'train'")
    paths = {spec.name: f"{work_dir}/models/{run_id}/{spec.name}" for spec in specs}
    fit_all([(train, counts.get("train", 0), spec, paths[spec.name]) for spec in specs], sizes, parallelism)

    holdout = split_table.where("split IN ('val', 'test')")
    predicted = reduce(DataFrame.union, [predictions_of(paths[s.name], holdout, model=s.name, position=s.position) for s in specs])
    preds = written(predicted, "holdout_predictions")
    wide = quality_of(preds, ["model", "split"]).groupBy("model").agg(
        *[F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}") for s in ("val", "test") for m in METRICS]
    )
    returns = returns_of(preds.where("split = 'test'"), ["model"])
    positions = spark.createDataFrame([(s.name, s.position) for s in specs], "model string, position int")
    best = F.row_number().over(Window.orderBy(F.col("val_f1").desc_nulls_last(), F.col("position")))
    runs = positions.join(wide, "model", "left").join(returns, "model", "left").withColumns({
        "n_features": F.lit(n_features),
        **{f"{s}_size": F.lit(counts.get(s, 0)).cast("bigint") for s in ("train", "val", "test")},
        "is_best": best == 1,
    })
    runs.select(*RUN_COLUMNS, F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_time")).write.mode("append").parquet(f"{work_dir}/runs")
    recorded = spark.read.parquet(f"{work_dir}/runs").where(F.col("run_id") == run_id).select(*RUN_COLUMNS)
    winner = recorded.where("is_best").select("model").first()["model"]
    best_path = winners.publish(spark, models.load(paths[winner]), f"{work_dir}/winners")
    log.info("best model %s saved at %s", winner, best_path)
    return TrainingResult(runs=recorded, best_path=best_path, model_paths=paths)


def training_job(
    spark: SparkSession,
    bars_path: str,
    index_path: str | None,
    companies_path: str | None,
    work_dir: str,
    test_size: float = 0.2,
    val_size: float = 0.1,
    tickers: Iterable[str] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    sizes: models.ModelSizes = models.ModelSizes(),
) -> TrainingResult:
    """The feature job over the chosen symbols (all by default), a chronological split,
    and the comparison of the four model families. The split table is written once
    and read back, so the four fits and their evaluation share it."""
    table = feature_job(spark, bars_path, index_path, companies_path, f"{work_dir}/features", tickers, settings)
    parts = written(split.time_split(table, test_size, val_size), "training_split")
    return compare_models(spark, parts, work_dir, sizes=sizes)


def walk_forward_validation(
    spark: SparkSession,
    split_table: DataFrame,
    work_dir: str,
    folds: int = 5,
    sizes: models.ModelSizes = models.ModelSizes(),
    parallelism: int = 8,
) -> DataFrame:
    """Test every model family on ``folds`` periods in a row, each time fitted anew on all
    rows before the period. Periods have equal numbers of rows and end with the last row.
    Returns a row of metrics for each fold and model; none if there are too few rows."""
    n_rows = split_table.count()
    size = n_rows // (folds + 1)
    metrics = [*METRICS, "strategy_total_return", "buyhold_total_return", "excess_return", "sharpe_ratio"]
    if not size:
        doubles = ", ".join(f"{m} double" for m in metrics)
        return spark.createDataFrame([], f"fold int, model string, train_size long, test_size long, test_start date, test_end date, {doubles}")
    run = f"{work_dir}/walk_forward/{uuid.uuid4().hex}"
    rows = split_table.drop("split")
    starts = {fold: n_rows - (folds - fold + 1) * size for fold in range(1, folds + 1)}
    fits = [(rows.where(F.col("row_index") <= start), start, spec, f"{run}/{fold}/{spec.name}") for fold, start in starts.items() for spec in models.MODEL_SPECS]
    fit_all(fits, sizes, parallelism)

    tested = []
    for fold, start in starts.items():
        period = rows.where(F.col("row_index").between(start + 1, start + size))
        tested += [predictions_of(f"{run}/{fold}/{spec.name}", period, fold=fold, model=spec.name) for spec in models.MODEL_SPECS]
    preds = written(reduce(DataFrame.union, tested), "walk_forward_predictions")
    by = ["fold", "model"]
    periods = preds.groupBy(by).agg(F.count("*").alias("test_size"), F.min("date").alias("test_start"), F.max("date").alias("test_end"))
    train_size = F.lit(n_rows - (folds + 1) * size) + F.col("fold") * size
    every = periods.join(quality_of(preds, by), by).join(returns_of(preds, by), by)
    return every.select(*by, train_size.cast("long").alias("train_size"), "test_size", "test_start", "test_end", *metrics)


def require_model(spark: SparkSession, model_path: str):
    if not path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved model at {model_path}")
    return models.load(model_path)


def batch_scoring_job(spark: SparkSession, requests: DataFrame, model_path: str, output_dir: str,
                      log_dir: str, run: str | None = None) -> DataFrame:
    """Validate every request (one row per request_id), quarantine the
    rejected ones with their errors, score the valid ones with the saved
    model, append them to the prediction log and return the predictions.
    Fails before writing anything when no saved model exists.

    ``run`` names the batch, such as its day. Everything that a run writes has its own
    folder, so running a failed or finished batch again under its name replaces its
    output. Without a name, each call is a new run."""
    model = require_model(spark, model_path)
    own = f"run={run or uuid.uuid4().hex}"
    checked = written(validate_requests(requests), "validated_requests")
    checked.where("NOT valid").write.mode("overwrite").parquet(f"{output_dir}/quarantine/{own}")
    scored = score(checked.where("valid"), model, keep=("request_id", "symbol", "date"), keep_received=True)
    preds_path = f"{output_dir}/predictions/{own}"
    scored.write.mode("overwrite").parquet(preds_path)
    predictions = spark.read.parquet(preds_path)
    log_predictions(log_records(predictions, models.feature_names(model)), f"{log_dir}/{own}", mode="overwrite")
    return predictions.select("request_id", "symbol", "date", "signal", "confidence", "n_missing", "scored_at")


def score_latest_bars(spark: SparkSession, bars: DataFrame, model_path: str) -> DataFrame:
    """Today's signal for every symbol from its newest complete feature row."""
    model = require_model(spark, model_path)
    latest = features.latest_features(bars)
    return score(latest, model, keep=("symbol", "date"))


def monitoring_job(spark: SparkSession, reference: DataFrame, prediction_log: DataFrame, labels: DataFrame,
                   output_dir: str, drift_threshold: float = drift.DRIFT_THRESHOLD,
                   accuracy_threshold: float = evaluation.ACCURACY_THRESHOLD) -> DataFrame:
    """Drift of logged indicators against the training features, performance
    of logged predictions against realised labels and the retraining decision.
    Only features on both sides are checked. Writes the three reports and returns the
    combined one."""
    run = uuid.uuid4().hex
    drift_path, perf_path, report_path = (f"{output_dir}/{n}/{run}" for n in ("drift", "performance", "report"))
    names = [c for c in features.model_feature_names(reference) if c in prediction_log.columns]
    drift.drift_report(reference, prediction_log, names, drift_threshold).write.mode("overwrite").parquet(drift_path)
    outcomes = evaluation.prediction_outcomes(prediction_log, labels)
    evaluation.signal_performance(outcomes, accuracy_threshold=accuracy_threshold, with_time=True).write.mode("overwrite").parquet(perf_path)
    combined = drift.monitoring_report(spark.read.parquet(drift_path), spark.read.parquet(perf_path))
    combined.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def retraining_job(
    spark: SparkSession,
    bars_path: str,
    prediction_log: DataFrame,
    work_dir: str,
    tickers: Iterable[str] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    sizes: models.ModelSizes = models.ModelSizes(),
    drift_threshold: float = drift.DRIFT_THRESHOLD,
    accuracy_threshold: float = evaluation.ACCURACY_THRESHOLD,
) -> DataFrame:
    """Check the deployed model and, if monitoring calls for it, train anew.

    The new winner replaces the old one in ``work_dir``, even if it scores lower;
    without retraining, nothing saved or recorded there changes. Returns one row: what
    monitoring found, and the new winner with its scores, null without one."""
    tickers = None if tickers is None else list(tickers)
    bars = cleaning.filter_symbols(load_bars(spark, bars_path, sort=False), tickers)
    reference = written(split.time_split(features.build_features(bars, settings)), "monitored_split").where("split = 'train'")
    labels = evaluation.realised_labels(bars, settings.forward_days, settings.signal_threshold)
    report = monitoring_job(spark, reference, cleaning.filter_symbols(prediction_log, tickers), labels,
                            f"{work_dir}/monitoring", drift_threshold, accuracy_threshold)
    found = report.select("features_checked", "features_drifted", "accuracy", "accuracy_alert", "needs_retraining", F.col("needs_retraining").alias("retrained"))
    if not found.first()["retrained"]:
        return found.withColumns({"model": F.lit(None).cast("string"), "val_f1": F.lit(None).cast("double"), "test_f1": F.lit(None).cast("double")})
    result = training_job(spark, bars_path, None, None, work_dir, tickers=tickers, settings=settings, sizes=sizes)
    return found.join(result.runs.where("is_best").select("model", "val_f1", "test_f1"))
