"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. Near vectors see the
pivots in a similar order, so candidates can be ranked by the footrule distance
between two orders: the sum of the differences in rank over all pivots. Each
block of the index keeps one inverted file per pivot, with the vectors that
have it among their nearest and its rank there; a query walks the files of its
own pivots only. The best candidates are then ranked by their true distance.

All vectors are indexed and all blocks are searched. Only the pivots come from
a sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

PIVOTS = 512
RANKS = 64
#: Vectors per block, and queries that visit a block together.
BLOCK = 16384
QUERIES = 4096
#: Share of a block that is ranked by true distance, and the least number.
RERANKED = 0.15
LEAST_RERANKED = 500
RESULT = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and vector of rows with finite, non-zero vectors of the most common length."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(vec_id).isNotNull() & finite & F.exists(embedding, lambda x: x != 0))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, ranks: int) -> np.ndarray:
    """The nearest pivots of every vector, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    if ranks < len(pivots):
        near = np.argpartition(distance, ranks - 1, axis=1)[:, :ranks]
    else:
        near = np.broadcast_to(np.arange(len(pivots)), distance.shape)
    order = np.take_along_axis(distance, near, axis=1).argsort(axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1)


class InvertedFiles:
    """For each pivot the vectors that rank it, and the rank."""

    def __init__(self, orders: np.ndarray, pivots: int):
        flat = orders.ravel()
        by_pivot = flat.argsort(kind="stable")
        self.starts = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
        self.rows = by_pivot // orders.shape[1]
        self.ranks = (by_pivot % orders.shape[1]).astype(np.int32)
        self.count, self.length = orders.shape

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector to a query's order; unranked pivots count as just past the last."""
        length = self.length
        # As if nothing were shared; each shared pivot then corrects the sum.
        distance = np.full(self.count, length * (length + 1), np.int32)
        for rank, pivot in enumerate(order):
            part = slice(self.starts[pivot], self.starts[pivot + 1])
            ranks = self.ranks[part]
            distance[self.rows[part]] += np.abs(ranks - rank) - (length - ranks) - (length - rank)
        return distance


def _first_copies(vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows that are among the first ``copies`` of equal vectors; later ones can't be among the results."""
    keys = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, same = np.unique(keys, return_inverse=True)
    order = same.argsort(kind="stable")
    first = np.r_[True, np.diff(same[order]) > 0]
    number = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return np.sort(order[number < copies])


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, neighbours: int
) -> pd.DataFrame:
    """The nearest vectors of one block for each query, as far as the index finds them."""
    order = ids.argsort(kind="stable")
    ids, vectors = ids[order], vectors[order]
    kept = _first_copies(vectors, neighbours + 1)
    ids, vectors = ids[kept], vectors[kept]
    ranks = min(RANKS, len(pivots))
    files = InvertedFiles(pivot_ranks(vectors, pivots, ranks), len(pivots))
    wanted = min(len(ids), max(LEAST_RERANKED, int(RERANKED * len(ids))))
    found = []
    for query_id, query, query_order in zip(query_ids, queries, pivot_ranks(queries, pivots, ranks)):
        distance = files.footrule(query_order).astype(np.int64) * len(ids) + np.arange(len(ids))
        near = np.argpartition(distance, wanted - 1)[:wanted]
        near = near[ids[near] != query_id]
        true = np.sqrt(((vectors[near].astype(np.float64) - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], true))[:neighbours]
        found.append((np.full(len(best), query_id), ids[near][best], true[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, query_every: int = 100, neighbours: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the Euclidean distance in double precision.

    ``vectors`` has vec_id and embedding; ids divisible by ``query_every`` are
    the queries. Null, zero, non-finite and odd-length
    vectors take no part. A query never finds its own id; equal distances go to
    the smaller id. With few vectors each query gets all others. Rows repeated
    in full count once. An empty table gives an empty result.
    """
    rows = stored(usable(vectors).distinct(), "vectors")
    total = rows.count()
    asked = rows.filter(F.col("vec_id") % query_every == 0)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = np.array(sample["vector"].tolist(), np.float64)
    blocks, rounds = -(-total // BLOCK) or 1, -(-asked.count() // QUERIES) or 1

    def place(among: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(among)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    stored_rows = rows.withColumn("block", place(blocks, 1)).withColumn("round", every(rounds)).withColumn("query", F.lit(False))
    queries = asked.withColumn("round", place(rounds, 2)).withColumn("block", every(blocks)).withColumn("query", F.lit(True))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        mask = group["query"].to_numpy()
        ids, data = group["vec_id"].to_numpy(), np.array(group["vector"].tolist(), np.float64)
        if mask.all() or not mask.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(ids[~mask], data[~mask], ids[mask], data[mask], pivots, neighbours)

    found = stored_rows.unionByName(queries).groupBy("block", "round").applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
