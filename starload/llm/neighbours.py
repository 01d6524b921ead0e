"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are dealt into groups, and every pair of groups is one
piece of work. There, vectors are first rounded to 8 bits. The products of the
rounded vectors, with a bound of what rounding can have changed, rule out most
candidates; only the others are multiplied as they are. Nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import stored

QUERY_GROUP = 1024
CANDIDATE_GROUP = 8192
#: Products of so many 8-bit numbers add up exactly in single precision.
EXACT = 1024


def usable(vector: str) -> Column:
    """Whether a vector has numbers only, all finite and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, the norms of the scaled vectors and those of what rounding took off."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    again = whole * scale[:, None]
    return whole, scale, np.linalg.norm(again, axis=1), np.linalg.norm(vectors - again, axis=1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every query: query ids, candidate ids, products. Equal ids are no neighbours."""
    a, scale_a, norm_a, off_a = _rounded(queries)
    b, scale_b, norm_b, off_b = _rounded(candidates)
    products = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT):
        products += a[:, at : at + EXACT].astype(np.float32) @ b[:, at : at + EXACT].astype(np.float32).T
    products *= scale_a[:, None] * scale_b
    error = (norm_a[:, None] * off_b + off_a[:, None] * (norm_b + off_b)) * (1 + 1e-9) + 1e-12 * norm_a[:, None] * norm_b
    sure = np.where(query_ids[:, None] == ids, -np.inf, products - error)
    least = np.partition(sure, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(a), -np.inf)
    row, column = np.nonzero((products + error >= least[:, None]) & (query_ids[:, None] != ids))
    score = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        some = slice(at, at + (1 << 16))
        score[some] = (queries[row[some]] * candidates[column[some]]).sum(axis=1)
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    starts = np.searchsorted(row, np.arange(len(a)))
    best = np.arange(len(row)) - starts[row] < k
    return query_ids[row[best]], ids[column[best]], score[best]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have columns ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    ``vec_id``. A row is no neighbour of its own id. Vectors are compared with
    those of equal length; vectors that are null, zero or hold null or
    non-finite numbers take no part. A query id asks once, with the least of its
    vectors if there are several; a candidate row that is repeated counts as often.
    """
    sides = []
    for side in (queries, candidates):
        vectors = side.where(usable("embedding") & F.col("vec_id").isNotNull())
        sides.append(stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("length"))))
    asked, offered = sides
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))
    rows, columns = 1 + asked.count() // QUERY_GROUP, 1 + offered.count() // CANDIDATE_GROUP
    group = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("row", group(rows, 1)).withColumn("column", every(columns))
    right = offered.withColumn("column", group(columns, 2)).withColumn("row", every(rows))
    cell = ["length", "row", "column"]

    def multiply(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if a.num_rows and b.num_rows:
            matrices = [t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (a, b)]
            found = best_in_block(a.column("vec_id").to_numpy(), matrices[0], b.column("vec_id").to_numpy(), matrices[1], k)
        return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(multiply, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
