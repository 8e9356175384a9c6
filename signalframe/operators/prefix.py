"""Running totals over a total order, without one task seeing all rows.

A window with no PARTITION BY runs in a single task. Instead, rows are dealt to
partitions by ranges of the whole order and written with their partition's
number. Totals per partition make a small table, whose running totals are added
to those inside each partition. The ranges follow the data, so a day, an hour or
a score that holds most of the rows is spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.session import written


def ordered_running(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
    products: dict[str, Column] | None = None,
    index_col: str | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add inclusive running sums, running products and a 1-based position.

    Rows are ordered by ``order``; with ``partition_by`` the running values start
    anew in each group, whose keys must be non-NULL. ``total_col`` receives the
    row count of the whole group.
    """
    sums, products = sums or {}, products or {}
    groups = list(partition_by)
    values = [c.alias(f"_v_{n}") for n, c in {**sums, **products}.items()]
    dealt = df.select("*", *values).repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id())
    rows = written(dealt, "ordered_rows")

    totals = rows.groupBy(*groups, "_part").agg(
        F.count("*").alias("_n"),
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.product(f"_v_{n}").alias(f"_t_{n}") for n in products],
    )
    group = Window.partitionBy(*groups)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(group).alias("_total"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0.0)).alias(f"_b_{n}") for n in sums],
        *[F.coalesce(F.product(f"_t_{n}").over(before), F.lit(1.0)).alias(f"_b_{n}") for n in products],
    )

    inside = Window.partitionBy(*groups, "_part").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    added = [(F.col(f"_b_{n}") + F.sum(f"_v_{n}").over(running)).alias(n) for n in sums]
    added += [(F.col(f"_b_{n}") * F.product(f"_v_{n}").over(running)).alias(n) for n in products]
    if index_col:
        added.append((F.col("_before") + F.row_number().over(inside)).cast("bigint").alias(index_col))
    if total_col:
        added.append(F.col("_total").cast("bigint").alias(total_col))
    return rows.join(offsets, [*groups, "_part"]).select(*df.columns, *added)
