"""How text filters overlap, and what each removes in every order.

Each document is judged once. The ids that fail a filter become sorted lists, cut
into ranges of ids within each part of the corpus. Looking the ids of one list up
in the others gives the union of any filters and what one more adds to it. These
sizes are added up over the ranges and answer for every order of the filters,
without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table

#: The filter that fails copies. It needs the other documents, so no expression states it.
COPY = "E"

_ADDED = pa.schema([("part", pa.string()), ("own", pa.int32()), ("before", pa.int32()), ("removed", pa.int64()), ("good_lost", pa.int64()), ("toxic_lost", pa.int64())])


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions: too short, repetitive, many capitals, odd symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def judged(documents: DataFrame, filters: Mapping[str, Column], part: Column, text: Column) -> DataFrame:
    """A row (part, doc_id, fails) for each document, with a flag for each filter and
    one more for texts that a smaller id also has."""
    fails = F.array(*(F.coalesce(c, F.lit(False)) for c in filters.values()))
    rows = stored(documents.where("doc_id IS NOT NULL").select("doc_id", part.alias("part"), fails.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")), "judged_documents")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = rows.join(first, ["doc_id", "digest"], "left").select("part", "doc_id", F.concat("fails", F.array(F.col("first").isNull())).alias("fails"))
    any_row = F.array(*(F.max(F.col("fails")[i]) for i in range(len(filters) + 1)))
    return copied.groupBy("part", "doc_id").agg(any_row.alias("fails"))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted lists of the ids with each flag, for the rows of one part in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("doc_id").to_numpy()
        flags = batch.column("flags").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        part = batch.column("part").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(ids)]
        rows = [(part[a], b - a, [ids[a:b][own] for own in flags[a:b].T]) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.list_(pa.list_(pa.int64())))], ["part", "n_docs", "lists"])


def id_lists(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Lists of failing ids per part and range of ids: one for each filter, then the
    documents that ``labels`` calls good, then the toxic ones."""
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")))
    flags = F.concat("fails", F.array(*(F.coalesce(c, F.lit(False)) for c in ("quality", "toxic"))))
    rows = documents.join(known, "doc_id", "left").select("part", "doc_id", flags.alias("flags"))
    ranges = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return stored(ranges.mapInArrow(_lists, "part string, n_docs long, lists array<array<long>>"), "failing_ids")


def _found(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in ``others``. The shorter list is looked up in the longer."""
    if not len(ids) or not len(others):
        return np.zeros(len(ids), bool)
    if len(ids) <= len(others):
        return others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] == ids
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    held = np.zeros(len(ids), bool)
    held[at[ids[at] == others]] = True
    return held


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every filter after any set of others (a bit mask): how many ids it adds to
    their union, and how many of these are good and toxic."""
    for batch in batches:
        rows = []
        for part, row in zip(batch.column("part").to_pylist(), batch.column("lists")):
            *failing, good, toxic = (row.values[i].values.to_numpy() for i in range(len(row.values)))
            for own, ids in enumerate(failing):
                known = [_found(ids, good), _found(ids, toxic)]
                new = {0: np.ones(len(ids), bool)}
                for i, other in enumerate(failing):
                    if i != own:
                        apart = ~_found(ids, other)
                        new |= {before | 1 << i: left & apart for before, left in new.items()}
                rows += [(part, own, before, int(left.sum()), *(int((left & k).sum()) for k in known)) for before, left in new.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_ADDED.names, r)) for r in rows], schema=_ADDED)


def orders_of(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Every order of the filters, a row for each step. ``before`` masks the earlier ones."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, own in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, own, before))
            before |= 1 << own
    return spark.createDataFrame(rows, "filter_order string, step int, own int, before int")


def filter_interactions(lists: DataFrame, names: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order, per part, from :func:`id_lists`.

    kept and removed count documents after and in the step. redundant ones fail the
    filter but were removed earlier, unique_fails fail no other filter. good_lost and
    toxic_lost are labelled documents removed in the step. shapley adds up what the
    filter removes in all orders.
    """
    sizes = lists.mapInArrow(_added, "part string, own int, before int, removed long, good_lost long, toxic_lost long")
    sums = stored(sizes.groupBy("part", "own", "before").agg(*(F.sum(c).alias(c) for c in ("removed", "good_lost", "toxic_lost"))), "filter_sums")
    every = (1 << len(names)) - 1
    alone = F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails")
    last = F.sum(F.when(F.expr(f"before = {every} - shiftleft(1, own)"), F.col("removed"))).alias("unique_fails")
    own = sums.groupBy("part", "own").agg(alone, last)
    totals = lists.groupBy("part").agg(F.sum("n_docs").alias("n_docs"))

    steps = sums.join(F.broadcast(orders_of(lists.sparkSession, names)), ["own", "before"]).join(own, ["part", "own"]).join(totals, "part")
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    all_orders = F.sum("removed").over(Window.partitionBy("part", "own"))
    return steps.select("part", "filter_order", "step", (F.col("n_docs") - so_far).alias("kept"), "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", all_orders.alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of :func:`text_filters` and the removal of copies on whole texts.

    ``documents`` has doc_id, text and lang, which names the part; ``labels`` has
    doc_id, quality and toxic. A null text or lang is empty. Rows without an id are
    left out. Rows that share an id and a part are one document, which fails what
    any of them fails. Repeated labels count if any of them does. Without documents
    there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    rows = judged(documents, filters, F.coalesce("lang", F.lit("")), text)
    return filter_interactions(id_lists(rows, labels), [*filters, COPY])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on ``documents``, by language."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
