"""Exact top-k inner-product search with the threshold algorithm.

The vectors are dealt to blocks of bounded size, and so are the queries. Each task searches one block of vectors
for one block of queries, so tasks stay alike however large the tables grow. A block keeps one list per dimension, sorted
by value. A query reads all lists from the end that suits the sign of its own component,
scores each vector when it first turns up, and stops once its k-th best score exceeds the
bound: the score that a vector not seen yet could reach with the values read last. The best
of all blocks together are the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.tables import saved

# Numbers that a block of vectors holds: 16,384 vectors of 64 dimensions.
BLOCK_NUMBERS = 1 << 20
FIRST_DEPTH = 64
SCALE = 64


class SortedLists:
    """One block of vectors with a sorted list of each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Ids ascend, so that among equal scores the first position is the smallest id.
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32, order="C")
        self.values = np.take_along_axis(self.vectors, self.order.T, axis=0).T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, best first."""
        n = len(self.ids)
        unseen = self.ids != query_id
        used = np.flatnonzero(query)
        falling = query[used] > 0
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=query.dtype)
        depth, done = FIRST_DEPTH, 0
        all_scores = None
        while True:
            depth = n if not len(used) else min(depth, n)
            turned_up = np.zeros(n, dtype=bool)
            turned_up[self.order[used[falling], n - depth:n - done]] = True
            turned_up[self.order[used[~falling], done:depth]] = True
            new = np.flatnonzero((turned_up | (depth == n)) & unseen)
            unseen[new] = False
            if all_scores is None and 8 * len(new) > n:
                # Gathering many rows takes longer than the product of all of them.
                all_scores = self.vectors @ query
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ query if all_scores is None else all_scores[new]])
            if len(scores) > k:
                # Ties at the k-th score stay until the end, where the smaller ids win.
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                places, scores = places[scores >= kth], scores[scores >= kth]
            if depth == n or not unseen.any():
                break
            last = np.where(falling, self.values[used, n - depth], self.values[used, depth - 1])
            if len(scores) >= k and scores.min() > last @ query[used]:
                break
            done, depth = depth, 4 * depth
        best = np.lexsort((places, -scores))[:k]
        return self.ids[places[best]], scores[best]


def exact_number_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which the inner products of whole numbers are exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, vector): the vectors that can be compared, as whole numbers floor(64 * x).

    Vectors that are null or hold null or non-finite components are left out, as are rows
    without an id. An id that repeats counts once, with its smallest vector.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(column, lambda x: F.floor(SCALE * x.cast("double")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors; equal scores by smaller id.

    Both tables have vec_id and vector (whole numbers). Vectors of another length than the
    query's are not compared with it, and a query doesn't find its own id. A block has ``block_rows``
    vectors or queries, by default as many as make up ``BLOCK_NUMBERS``.
    """
    size = F.size("vector").alias("size")
    n, longest = vectors.agg(F.count("vec_id"), F.max(size)).first()
    block_rows = block_rows or max(1, BLOCK_NUMBERS // max(1, longest or 1))
    blocks, parts = (max(1, -(-rows // block_rows)) for rows in (n, queries.count()))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    # Every block of vectors meets every part of the queries once.
    held = vectors.select(size, dealt(blocks).alias("block"), each(parts).alias("part"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.select(size, each(blocks).alias("block"), dealt(parts).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector")
    pairs = held.unionByName(asked).withColumn("block", F.col("block").cast("long") * parts + F.col("part")).drop("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, lists = None, [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in ("size", "block")] +
                            [np.asarray(batch["asks"].cast(pa.int8()))], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                dims, number, asks = keys[a].tolist()
                ids = np.asarray(batch["vec_id"][a:b])
                rows = np.asarray(batch["vector"][a:b].flatten()).reshape(b - a, dims)
                if (dims, number) != block:
                    block, parts, lists = (dims, number), [], None
                if not asks:
                    parts.append((ids, rows))
                    continue
                if not parts:
                    continue
                if lists is None:
                    lists = SortedLists(*map(np.concatenate, zip(*parts)))
                kind = exact_number_type(lists.vectors, rows)
                if lists.vectors.dtype != kind:
                    lists.vectors, lists.values = lists.vectors.astype(kind), lists.values.astype(kind)
                found = [(q, *lists.search(q, row, k)) for q, row in zip(ids.tolist(), rows.astype(kind))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(x[1]) for x in found])),
                     pa.array(np.concatenate([x[1] for x in found])),
                     pa.array(np.concatenate([x[2] for x in found]).astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    found = (pairs.repartition(blocks * parts, "size", "block")
             .sortWithinPartitions("size", "block", "asks")
             .mapInArrow(run, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_to_sampled(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest neighbours of every row whose vec_id is divisible by ``every``."""
    usable = saved(usable_vectors(vectors), "usable-vectors")
    return top_k(usable, usable.where(F.col("vec_id") % every == 0), k)
