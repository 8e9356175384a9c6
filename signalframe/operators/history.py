"""Looking back: how models changed between retrainings, and how long requests
waited for their score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.prefix import ordered_running


def runs_history(runs: DataFrame) -> DataFrame:
    """Every training run once, with its training's winner and the change of
    validation F1 since the previous retraining of the same model.

    The winner has the highest F1, ties going to the lower position, then to the
    lower run. The previous value is that of the latest earlier run of another
    training that has one. A NaN counts as missing. Windows hold the runs of one
    training, or of one model of one experiment.
    """
    once = runs.dropDuplicates(["run_id"]).withColumn("_f1", F.when(~F.isnan("val_f1"), F.col("val_f1")))
    rank = F.row_number().over(Window.partitionBy("training_id").orderBy(F.desc_nulls_last("_f1"), "position", "run_id"))

    in_time = Window.partitionBy("experiment", "model").orderBy("started_at", "run_id")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    # The last run with a value may belong to the same training. Then the value
    # counts that came before the first of that training's runs.
    last = once.withColumn("_last", F.last(F.when(F.col("_f1").isNotNull(), F.struct("training_id", "_f1")), ignorenulls=True).over(before))
    other = ~F.col("_last.training_id").eqNullSafe(F.col("training_id"))
    first_of_training = F.when(F.col("_f1").isNotNull() & other, F.struct(F.col("_last._f1").alias("f1")))
    previous = F.when(other, F.col("_last._f1")).otherwise(F.last(first_of_training, ignorenulls=True).over(so_far)["f1"])
    return last.select(
        *runs.columns,
        ((rank == 1) & F.col("_f1").isNotNull()).alias("is_best"),
        previous.alias("previous_val_f1"),
        (F.col("_f1") - previous).alias("val_f1_change"),
    )


def scoring_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Seconds from receipt to the first reply, per UTC day of receipt.

    Retried requests and repeated replies count once. Median and 95th percentile
    are exact: the smallest delay that so many of the day's delays don't exceed.
    They come from positions in a global order, so a busy day is no single task.
    """
    received = requests.select("request_id", "received_at").dropDuplicates(["request_id"])
    replied = responses.groupBy("request_id").agg(F.min("scored_at").alias("scored_at"))
    micros = F.unix_micros("received_at")
    delays = received.join(replied, "request_id", "left").select(
        F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("day"),
        F.col("scored_at").isNotNull().alias("scored"),
        ((F.unix_micros("scored_at") - micros) / 1_000_000).alias("delay"),
    )
    placed = ordered_running(delays, order=["delay"], partition_by=["day", "scored"], index_col="place", total_col="total")

    def percentile(percent: int):
        return F.min(F.when(F.col("scored") & (F.col("place") * 100 >= F.col("total") * percent), F.col("delay")))

    return placed.groupBy("day").agg(
        F.count("*").alias("n_requests"),
        F.count("delay").alias("n_scored"),
        F.avg("delay").alias("mean_delay"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )
