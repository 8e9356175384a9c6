"""Compressing vectors to codes: each part of a vector becomes the number of the
nearest entry of that part's codebook.

The codebooks are fitted by ball k-means, which gives exactly what comparing every
part with every entry would give. The parts of an entry form a ball around it. An
entry more than twice as far from the ball's own one as a part lies can't be nearer
to that part. So parts in the core of a ball keep their entry without any
comparison, and the others, in rings around the core, are compared with the
neighbours that reach their ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors with a scaled component of this size or more are left out: their sums could overflow.
LARGEST = 2.0**62


class Codes(NamedTuple):
    """``vectors`` has the rows that were coded, with the columns codes and error added.
    ``codebooks`` holds the components by part, entry and position, as whole numbers."""

    vectors: DataFrame
    codebooks: np.ndarray


def _exact(*values: np.ndarray) -> list[np.ndarray]:
    """The same whole numbers in the fastest type that holds all squared distances exactly."""
    most = max(max(int(v.max(initial=0)), -int(v.min(initial=0))) for v in values)
    bound = values[0].shape[-1] * (2 * most) ** 2
    return [v.astype(np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object) for v in values]


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each entry."""
    return (x * x).sum(axis=1)[:, None] + (entries * entries).sum(axis=1) - 2 * (x @ entries.T)


def nearest(x: np.ndarray, entries: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equally near ones, and its squared
    distance. ``own`` names an entry near each row, which saves most comparisons."""
    x, entries = _exact(x, entries)
    if own is None:
        every = _distances(x, entries)
        own = every.argmin(axis=1)
        return own, every[np.arange(len(x)), own]
    own = own.copy()
    least = ((x - entries[own]) ** 2).sum(axis=1)
    between = _distances(entries, entries)
    neighbours = np.argsort(between, axis=1, kind="stable")
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(len(entries) + 1))
    for entry in np.flatnonzero(np.diff(cuts)):
        ball = order[cuts[entry] : cuts[entry + 1]]
        reach = np.searchsorted(between[entry][neighbours[entry]], 4 * least[ball], side="right")
        ring = np.ceil(np.log2(reach)).astype(int)  # each ring has twice the neighbours of the one within
        for size in np.unique(ring[ring > 0]):
            rows = ball[ring == size]
            near = np.sort(neighbours[entry][: 1 << size])
            every = _distances(x[rows], entries[near])
            best = every.argmin(axis=1)
            own[rows], least[rows] = near[best], every[np.arange(len(rows)), best]
    return own, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(codebooks: np.ndarray):
    """Give each part the number of its nearest entry, starting from the last codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(_matrix(batch.column("vector")), len(codebooks), axis=1)
            known = batch.column("codes")
            before = [None] * len(parts) if known.null_count else _matrix(known).T
            found = [nearest(x, entries, own) for x, entries, own in zip(parts, codebooks, before)]
            codes = np.stack([own for own, _ in found], axis=1)
            error = [e if e < 2**63 else None for e in (int(sum(row)) for row in zip(*(map(int, least) for _, least in found)))]
            sizes = pa.array(np.arange(0, codes.size + 1, len(parts)), pa.int32())
            new = {"codes": pa.ListArray.from_arrays(sizes, pa.array(codes.ravel(), pa.int32())), "error": pa.array(error, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return run


def _means(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of its parts, rounded down. At most a row for
    each component of the codebooks comes back. Sums are taken in two halves, which
    can't overflow."""
    n_parts, _, width = codebooks.shape
    numbers = coded.select("codes", F.posexplode("vector").alias("at", "x"))
    entry = F.expr(f"codes[at div {width}]").alias("entry")
    sums = numbers.groupBy("at", entry).agg(F.sum(F.shiftright("x", 32)), F.sum(F.col("x").bitwiseAND(0xFFFFFFFF)), F.count("*"))
    new = codebooks.copy()
    for at, own, high, low, count in sums.collect():
        new[at // width, own, at % width] = ((high << 32) + low) // count
    return new


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """Fit codebooks on all vectors and code each by them.

    Components become floor(scale * x). Each codebook starts as the vectors with the
    smallest ids, and is fitted in ``rounds`` rounds; an entry without parts stays.
    codes has one entry number for each part, error the sum of squared distances
    (null if it doesn't fit into 64 bits). Left out are rows without an id, and
    vectors that are null or hold a null, NaN, infinite or huge component. Shorter
    vectors are filled up with zeros, as are all if the parts wouldn't be equal.
    Repeated rows count each time.
    """
    fits = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(fits, F.lit(False))).withColumn(vector_col, whole)
    longest = usable.agg(F.coalesce(F.max(F.size(vector_col)), F.lit(1))).first()[0]
    length = max(1, -(-longest // parts)) * parts
    full = F.concat(vector_col, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(vector_col)))
    rest = [F.col(c) for c in vectors.columns if c not in (vector_col, "vector", "codes", "error")]
    coded = stored(usable.select(*rest, full.alias("vector"), F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), "whole_vectors")

    first = np.array([r.vector for r in coded.orderBy(id_col, "vector").select("vector").limit(entries).collect()], np.int64).reshape(-1, length)
    codebooks = np.stack(np.split(first, parts, axis=1))
    for step in range(rounds + 1):
        coded = stored(coded.mapInArrow(_assign(codebooks), coded.schema), "coded_vectors")
        if step < rounds:
            codebooks = _means(coded, codebooks)
    return Codes(coded, codebooks)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of ``embeddings``, with the error of each vector and of its label."""
    coded, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
