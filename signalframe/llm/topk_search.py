"""Exact search for the vectors with the largest inner products.

A score is the sum of partial scores over lists of components. Three phases use
a uniform threshold: the best local partial scores, completed, give each query
a cutoff that its result can't fall below; whatever reaches the cutoff in total
has its share of it in one list at least, so these entries suffice; only their
scores are resolved. Queries meet all rows block by block, and each pair of
blocks is a group of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table

SCALE = 64
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
LISTS = 2
#: Vectors with a scaled component of this size or more are left out: scores must fit into 38 digits.
LARGEST = 2.0**52

_SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.decimal128(38))])
_SCORE_ROWS = "query_id long, vec_id long, score decimal(38,0)"


def _matrix(vectors: pa.Table, scale: int, width: int) -> np.ndarray:
    column = vectors.column("vector").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _partials(queries: pa.Table, rows: pa.Table, scale: int, lists: int):
    """Ids, whole matrices, and the columns of each list. The matrices have the fastest
    type in which all scores are exact; the last one is that of whole numbers of any size."""
    width = _width(queries, rows)
    q, r = _matrix(queries, scale, width), _matrix(rows, scale, width)
    most = lists * width * int(np.abs(q).max(initial=0)) * int(np.abs(r).max(initial=0))
    if most >= 2**53:
        q, r = (x.astype(np.int64).astype(np.int64 if most < 2**63 else object) for x in (q, r))
    cuts = np.linspace(0, width, lists + 1).astype(int)
    return queries.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy(), q, r, [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _scores(q_ids: np.ndarray, r_ids: np.ndarray, score: np.ndarray) -> pa.Table:
    whole = pa.array(score.tolist(), pa.decimal128(38)) if score.dtype == object else pa.array(score.astype(np.int64)).cast(pa.decimal128(38))
    return pa.table([q_ids, r_ids, whole], schema=_SCORES)


def _exact(q: np.ndarray, r: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Scores of the pairs (at[i], to[i]), some at a time."""
    step = 1 << 16
    parts = [(q[at[k : k + step]] * r[to[k : k + step]]).sum(axis=1) for k in range(0, len(at), step)]
    return np.concatenate([np.zeros(0, q.dtype), *parts])


def _local_best(k: int, scale: int, lists: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return _SCORES.empty_table()
        q_ids, r_ids, q, r, own = _partials(queries, rows, scale, lists)
        partial = (q[:, own[0]] @ r[:, own[0]].T).astype(np.float64)
        partial[q_ids[:, None] == r_ids] = -np.inf
        most = min(k, len(r_ids))
        to = np.argpartition(-partial, most - 1, axis=1)[:, :most].ravel()
        at = np.repeat(np.arange(len(q_ids)), most)
        real = np.isfinite(partial[at, to])
        at, to = at[real], to[real]
        return _scores(q_ids[at], r_ids[to], _exact(q, r, at, to))

    return run


def _cutoffs(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The queries' cutoffs in the scores' type; a score reaches any that is missing.
    One beyond the type's range is held at its end, which no score reaches."""
    values = [-(10**38) if c is None else int(c) for c in column.to_pylist()]
    if dtype == np.int64:
        values = [min(max(c, -(2**63)), 2**63 - 1) for c in values]
    return np.array(values, dtype)


def _sufficient(scale: int, lists: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return _SCORES.empty_table()
        q_ids, r_ids, q, r, own = _partials(queries, rows, scale, lists)
        cutoff = _cutoffs(queries.column("cutoff"), q.dtype)
        enough = np.zeros((len(q_ids), len(r_ids)), bool)
        for part in own:
            enough |= ((q[:, part] @ r[:, part].T) * lists >= cutoff[:, None]).astype(bool)
        enough &= q_ids[:, None] != r_ids
        at, to = np.nonzero(enough)
        score = _exact(q, r, at, to)
        best = (score >= cutoff[at]).astype(bool)
        return _scores(q_ids[at[best]], r_ids[to[best]], score[best])

    return run


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query, k: int = 20, scale: int = SCALE, lists: int = LISTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each row where ``is_query`` holds.

    Components become floor(scale * x); the score is their inner product. Every
    row but those with the query's own id is a candidate; fewer than ``k`` give a
    shorter list, and the smaller id wins a tie. Rows without an id, and vectors
    that are null or hold a null, NaN, infinite or huge component, take no part. Of
    rows that share an id, the one with the smallest vector counts. A
    shorter vector is filled up with zeros. Returns query_id, rank, vec_id and score,
    which is null if it doesn't fit into 64 bits; its rank is right all the same.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    queries = rows.where("asks").drop("asks")
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = (max(1, -(-n // most)) for n, most in ((n_rows, BLOCK_ROWS), (n_queries, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        return df.withColumns({own: block, other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))})

    candidates = dealt(rows.drop("asks"), "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")

    def compare(asking: DataFrame, function) -> DataFrame:
        own = asking.select([F.col(c).alias(c) for c in asking.columns])  # columns apart from those of the candidates
        asking = dealt(own, "query_block", query_blocks, "row_block", row_blocks)
        return asking.groupBy("query_block", "row_block").cogroup(candidates).applyInArrow(function, _SCORE_ROWS)

    cutoffs = _ranked(compare(queries, _local_best(k, scale, lists)), k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asking = queries.join(cutoffs, "vec_id", "left")
    return _ranked(compare(asking, _sufficient(scale, lists)), k).select("query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every vector whose id is divisible by 20."""
    return search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
