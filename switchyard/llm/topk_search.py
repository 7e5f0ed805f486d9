"""Exact top-k inner-product search with an impact-ordered index per shard of vectors.

Components are integers.  A shard keeps, per dimension, posting segments: the
vectors whose component lies in one band of values.  For a query each segment
has an impact, the most that its dimension can add to a score there or take
from it.  Segments are processed by descending impact, so a dimension in which
a vector was not met yet adds at most the impact of the next segment, which
bounds every score.  Vectors whose bound reaches the k-th best exact score so
far are possible members.  Once few are left they are rescored exactly: a
search stops early but never misses a result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 32
# Shares of the postings after which a search looks whether few possible members are left.
STOPS = (0.4, 0.5, 0.6, 0.8, 1.0)


class ImpactIndex:
    """Posting segments of an integer matrix: ``ids[starts[s]:starts[s + 1]]`` for segment ``s``."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rows, self.dims = vectors.shape
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.maximum(1, -(-(high - low + 1) // BANDS))
        band = (vectors - low) // width
        segment = (band + np.arange(self.dims) * BANDS).ravel(order="F")
        order = np.argsort(segment, kind="stable")
        self.ids = (order % rows).astype(np.int32)
        self.sizes = np.bincount(segment, minlength=self.dims * BANDS)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        edges = low[:, None] + width[:, None] * np.arange(BANDS)
        self.low, self.high = edges, np.minimum(edges + width[:, None] - 1, high[:, None])

    def search(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray, float]:
        """Rows and exact scores of all possible members of the ``k`` best, without row ``skip``,
        and the share of the postings it took to find them."""
        rows = len(self.vectors)
        ends = query[:, None] * self.low, query[:, None] * self.high
        most = np.maximum(*ends)
        impact = np.where(self.sizes.reshape(most.shape) > 0, np.maximum(most, -np.minimum(*ends)), -1)
        top, most, impact = impact.max(axis=1), most.ravel().astype(float), impact.ravel()
        order = np.argsort(-impact, kind="stable")[:np.count_nonzero(self.sizes)]
        postings = np.cumsum(self.sizes[order])
        # Sums of large components are rounded.
        slack = 4 * self.dims * np.finfo(float).eps * float(top.sum())
        gained, met, begin = np.zeros(rows), np.zeros(rows), 0
        for share in STOPS:
            end = int(np.searchsorted(postings, share * postings[-1])) + 1
            chosen = order[begin:end]
            if len(chosen):
                ids = np.concatenate([self.ids[self.starts[s]:self.starts[s + 1]] for s in chosen])
                gained += np.bincount(ids, np.repeat(most[chosen], self.sizes[chosen]), rows)
                met += np.bincount(ids, minlength=rows)
            begin = end
            rest = float(impact[order[end]]) if end < len(order) else 0.0
            bound = gained - rest * met + float(np.minimum(top, rest).sum()) + slack
            if skip >= 0:
                bound[skip] = -np.inf
            best = np.argpartition(-bound, min(4 * k, rows - 1))[:4 * k]
            exact = np.sort(self.vectors[best[best != skip]] @ query)[::-1]
            possible = np.flatnonzero(bound >= exact[k - 1] if len(exact) >= k else bound > -np.inf)
            if len(possible) <= max(16 * k, rows // 8):
                break
        return possible, self.vectors[possible] @ query, postings[min(end, len(order)) - 1] / postings[-1]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "vector",
          shard_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the largest inner product per query.

    ``vectors`` and ``queries`` hold ``(id long, vector array<long>)``; a query
    never finds its own id.  Ties go to the smaller id; with fewer vectors than
    ``k`` all are returned.  Shorter vectors count as padded with zeros.
    Scores must fit 64 bits.  Every block of queries meets every shard once,
    and each pair sends on at most ``k`` rows per query.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    part = lambda n: F.pmod(F.xxhash64(id), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = vectors.select(part(shards).alias("shard"), each(blocks).alias("block"), F.col(id).alias("id"),
                          F.col(vector).alias("x"), F.lit(False).alias("query"))
    asked = queries.select(each(shards).alias("shard"), part(blocks).alias("block"), F.col(id).alias("id"),
                           F.col(vector).alias("x"), F.lit(True).alias("query"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["query", "id"])
        dims = rows["x"].map(len).max()
        matrix = np.array([np.pad(x, (0, dims - len(x))) for x in rows["x"]], np.int64)
        ids, n = rows["id"].to_numpy(), int((~rows["query"]).sum())
        found = []
        if n and dims:
            index = ImpactIndex(matrix[:n])
            for query_id, query in zip(ids[n:], matrix[n:]):
                own = int(np.searchsorted(ids[:n], query_id))
                own = own if own < n and ids[own] == query_id else -1
                at, scores, _ = index.search(query, k, own)
                top = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[at[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    near = (base.unionByName(asked).groupBy("shard", "block")
            .applyInPandas(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))


def quantised(table: DataFrame, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(id, vector)``: each component x as floor(256 x); vectors that are null or hold a null,
    NaN or infinite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.filter(F.col(embedding).isNotNull() & F.forall(embedding, lambda x: F.coalesce(finite(x), F.lit(False))))
            .select(id, F.transform(embedding, lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
