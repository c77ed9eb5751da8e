"""Approximate nearest neighbours by largest inner product, with collision-counting hashing.

Every vector is projected on single directions, and each direction keeps its values sorted.
A query opens a window around its own value in each of these arrays and counts in how many
windows a vector lies.  Windows widen step by step (virtual rehashing) until enough vectors
pass the collision threshold.  These are verified with their exact inner products.

Vectors are first made equally long by one more coordinate, so that the largest inner product
is the smallest distance.  This coordinate would hide the others of vectors much shorter than
the longest, so only vectors of similar length share an index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Half of a window's width at first, for vectors of length 1, and its growth with each step.
FIRST_REACH, GROWTH = 1.25, 1.1
#: Vectors with one index differ in length by this factor at most.
BAND = 1.25
#: Shorter vectors count as this long, as squares of smaller numbers vanish.
SHORTEST = 1e-150


class CollisionIndex:
    """Sorted projections of vectors on orthogonal directions."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors, size = vectors, vectors.shape[1] + 1
        self.directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0] * np.sqrt(size)
        longest = max(np.linalg.norm(vectors, axis=1).max(), SHORTEST)
        rest = np.sqrt(np.maximum(0, 1 - (vectors / longest) ** 2 @ np.ones(size - 1)))
        values = np.column_stack([vectors / longest, rest]) @ self.directions
        self.order = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)

    def candidates(self, query: np.ndarray, threshold: float, enough: int) -> np.ndarray:
        """Vectors that lie in a ``threshold`` share of the query's windows, once ``enough`` do."""
        n, least = len(self.vectors), int(np.ceil(threshold * len(self.order)))
        at = np.append(query / np.linalg.norm(query), 0) @ self.directions
        reach, hits, begin, end = FIRST_REACH, np.zeros(n, np.int64), None, None
        while True:
            low = np.array([np.searchsorted(s, x - reach) for s, x in zip(self.sorted, at)])
            high = np.array([np.searchsorted(s, x + reach, "right") for s, x in zip(self.sorted, at)])
            if begin is None:
                new = [o[a:b] for o, a, b in zip(self.order, low, high)]
            else:
                new = [o[a:b] for o, a, b in zip(self.order, low, begin)] + [o[a:b] for o, a, b in zip(self.order, end, high)]
            hits += np.bincount(np.concatenate(new), minlength=n)
            found = np.flatnonzero(hits >= least)
            if len(found) >= min(enough, n):
                return found
            reach, begin, end = reach * GROWTH, low, high


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, threshold: float = 0.8, verified_share: float = 0.15,
            verified_least: int = 1000, rows_per_block: int = 32_768, queries_per_block: int = 2_048) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` found vectors with the largest inner product, for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is no candidate.
    Scores are exact; equal ones go by ``vec_id``.  Vectors of similar length are dealt to blocks.
    Every block of queries meets every block of vectors, and in each at least ``verified_share`` of the vectors, ``verified_least`` or all are
    verified.  More of either finds more true neighbours.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    rows without ``vec_id``.  Only vectors with equally many components are compared.  Queries that repeat
    entirely count once.  Either table may be empty.  Other columns don't take part.
    """
    def valid(rows: DataFrame) -> DataFrame:
        parts = F.col("embedding").cast("array<double>")
        return rows.where("vec_id IS NOT NULL").select("vec_id", parts.alias("v")).where(
            F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v"))

    rows, asked = valid(vectors), valid(queries).distinct()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("band", F.round(F.log(F.greatest(norm, F.lit(SHORTEST))) / float(np.log(BAND))).cast("int"))
    bands = F.broadcast(rows.groupBy("size", "band").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks")))
    query_blocks = F.lit(max(1, -(-asked.count() // queries_per_block)))
    other = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    pairs = rows.join(bands, ["size", "band"]).withColumn("p", block(F.col("blocks"))).withColumn("q", other(query_blocks)).withColumn(
        "asks", F.lit(False)).unionByName(asked.join(bands, "size").withColumn("q", block(query_blocks)).withColumn(
            "p", other(F.col("blocks"))).withColumn("asks", F.lit(True)))

    def search(page: pa.Table) -> pa.Table:
        asks, ids = page.column("asks").to_numpy(), page.column("vec_id").to_numpy()
        values = page.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        held, out = np.flatnonzero(~asks), []
        if len(held) and asks.any():
            own, index = ids[held], CollisionIndex(values[held])
            enough = max(int(verified_share * len(held)), verified_least) + k
            for at in np.flatnonzero(asks):
                near = index.candidates(values[at], threshold, enough)
                near = near[own[near] != ids[at]]
                scores = (index.vectors[near] * values[at]).sum(1)
                best = np.lexsort((own[near], -scores))[:k]
                out.append((np.full(len(best), ids[at]), own[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = pairs.groupBy("p", "q", "size", "band").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
