"""Nearest neighbours by inner product, with a vantage-point tree in every shard.

Trees need distances. With one more component that brings every indexed vector to the same
length, and zero there for queries, the largest inner product is the smallest distance. A node of
the tree parts its vectors by their distance to a vantage point; the triangle inequality bounds
how near a query can come to the other side. A branch is left out if that bound, times a factor,
is above the query's worst neighbour so far: factor one searches exactly, larger factors search less.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per tree, queries that meet it at once, and vectors per leaf.
SHARD_VECTORS, BLOCK_QUERIES, LEAF = 25_000, 10_000, 500


class VantageTree:
    """A tree over the distinct rows of ``vectors``; every row keeps its smallest ``copies`` ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T))
        vectors, ids = vectors[order], ids[order]
        repeated = np.concatenate([[False], (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1)])
        vectors, ids = vectors[~repeated], ids[~repeated]
        new = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
        self.vectors, counts = vectors[new], np.diff([*new, len(ids)])
        self.first, self.counts, self.ids = new, np.minimum(counts, copies), ids
        lengths = (self.vectors**2).sum(axis=1)
        self.longest = lengths.max()
        self.lift = np.sqrt(np.maximum(0, self.longest - lengths))
        self.root = self._grow(np.arange(len(new)))

    def _grow(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        vantage = members[len(members) // 2]
        inner = self.vectors[members] @ self.vectors[vantage] + self.lift[members] * self.lift[vantage]
        away = np.sqrt(np.maximum(0, 2 * (self.longest - inner)))
        middle = np.median(away)
        near = away <= middle
        if near.all():
            return members
        return vantage, away[near].max(), away[~near].min(), self._grow(members[near]), self._grow(members[~near])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows of the ``k`` best distinct vectors per query; missing ones score -inf."""
        self.q, self.k, self.factor = queries, k, factor
        self.own = (queries**2).sum(axis=1)
        self.scores, self.rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.rows

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            scores = np.concatenate([self.scores[who], self.q[who] @ self.vectors[node].T], axis=1)
            rows = np.concatenate([self.rows[who], np.broadcast_to(node, (len(who), len(node)))], axis=1)
            best = np.argpartition(-scores, self.k - 1, axis=1)[:, : self.k]
            worst = np.take_along_axis(scores, best, 1).min(axis=1, keepdims=True)
            for i in np.flatnonzero((scores >= worst).sum(axis=1) > self.k):
                # Equal scores at the edge: the smaller ids stay.
                best[i] = np.lexsort((self.ids[self.first[rows[i]]], -scores[i]))[: self.k]
            self.scores[who], self.rows[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(rows, best, 1)
            return
        vantage, inside, outside, near, far = node
        away = np.sqrt(np.maximum(0, self.own[who] + self.longest - 2 * (self.q[who] @ self.vectors[vantage])))
        starts_near = away <= (inside + outside) / 2
        for first, then, chosen, bound in ((near, far, starts_near, outside - away), (far, near, ~starts_near, away - inside)):
            self._visit(first, who[chosen])
            reach = np.sqrt(np.maximum(0, self.own[who] + self.longest - 2 * self.scores[who].min(axis=1)))
            self._visit(then, who[chosen & (bound * self.factor <= reach)])


def _search(index: pa.Table, queries: pa.Table, k: int, factor: float) -> pa.Table:
    """The ``k`` best rows of one shard for one block of queries, each query's own id left out."""
    matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
    names = ["query_id", "vec_id", "score"]
    if not index.num_rows or not queries.num_rows:
        return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), pa.float64()))})
    tree, q = VantageTree(matrix(index), index.column("id").to_numpy(), k + 1), matrix(queries)
    found, rows = tree.search(q, k + 1, factor)
    query, place = np.nonzero(np.isfinite(found))
    row = rows[query, place]
    score = (q[query] * tree.vectors[row]).sum(axis=1)
    copies = tree.counts[row]
    each = np.repeat(np.arange(len(row)), copies)
    ids = tree.ids[tree.first[row][each] + np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)]
    query, score, own = query[each], score[each], queries.column("id").to_numpy()
    other = own[query] != ids
    query, score, ids = query[other], score[other], ids[other]
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    kept = rank < k
    return pa.table([own[query[kept]], ids[kept], score[kept]], names)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, factor: float = 1.0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` vectors of largest inner product.

    Both tables have an id and a vector. Ties go to the smaller id, ranks start at 1, and rows
    with the query's own id are no candidates. Rows without an id, and vectors that are null,
    empty, zero or hold a null or non-finite component, take no part; vectors of different
    length never meet. Every usable vector is indexed: vectors are dealt over trees of bounded
    size, queries over blocks of bounded size, and each block visits each tree. Repeated rows
    count once; other rows are expected to have ids of their own.
    """

    def usable(rows: DataFrame) -> DataFrame:
        v = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null and size(vector) > 0")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
        return v.where(fine).withColumn("n", F.size("vector"))

    index, asked = usable(vectors), usable(queries)
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    key = ["n", "shard", "block"]
    found = index.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(lambda a, b: _search(a, b, k, factor), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
