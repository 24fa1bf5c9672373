"""Exact top-k search by inner product with a vector-approximation file.

Vectors are kept in blocks. For every block, each dimension is cut into a few
cells, so a vector is a short row of cell numbers. From the cells alone follows
the largest score that a vector can reach with a query. The search computes these
bounds for all vectors of a block, then reads exact vectors from the highest
bound down, until the next bound is below the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells that each dimension is cut into.
CELLS = 16

#: Vectors of one block, at most.
BLOCK_VECTORS = 4096

#: Exact vectors read at a time.
STEP = 64


def _exact(limit: float, size: int) -> type:
    """Floats while every sum of products is exact in them, else integers."""
    return np.float64 if limit * limit * size < 2**53 else np.int64


class ApproximationBlock:
    """Vectors of equal length with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0).astype(np.float64)
        self.width = np.maximum((vectors.max(axis=0) - self.low + 1) / CELLS, 1e-9)
        self.cells = np.minimum((vectors - self.low) / self.width, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest score of each query (row) with any vector in the cells of each vector (column)."""
        positive = np.maximum(queries, 0).astype(np.float64)
        corner = self.low + self.cells * self.width
        reach = queries.astype(np.float64) @ corner.T + (positive @ self.width)[:, None]
        return reach + 1e-9 * np.abs(reach) + 1

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Ids and scores of each query's `k` best vectors but itself, ties to smaller ids, and how many vectors were read."""
        limit = max(1.0, float(np.abs(self.vectors).max()), float(np.abs(queries).max()))
        kind = _exact(limit, self.vectors.shape[1])
        vectors = self.vectors.astype(kind)
        for query_id, query, bounds in zip(query_ids, queries.astype(kind), self.bounds(queries), strict=True):
            order = np.argsort(-bounds, kind="stable")
            ids, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
            while at < len(order) and (len(ids) < k or bounds[order[at]] >= scores[-1]):
                read = order[at : at + STEP]
                at += len(read)
                read = read[self.ids[read] != query_id]
                ids = np.append(ids, self.ids[read])
                scores = np.append(scores, (vectors[read] @ query).astype(np.int64))
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            yield ids, scores, at


def quantised(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `vector`, each component x as floor(`scale` * x); without null and without non-finite vectors."""
    vector = vectors[vector_col].cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(vectors[id_col].isNotNull() & usable).select(
        vectors[id_col].cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def nearest_by_inner_product(candidates: DataFrame, queries: DataFrame, k: int = 10, queries_per_pass: int = 4096) -> DataFrame:
    """The `k` highest inner products of each query with the candidates: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `id` and `vector`, an array of whole numbers. A query is no
    candidate of its own; ties go to the smaller id; a query with fewer
    candidates gets them all, and only vectors of its length are candidates. An id
    asks once: of its rows, the smallest vector counts.
    Queries go to the executors in passes of about `queries_per_pass`, so what a
    task holds doesn't grow with their number; each task returns `k` rows a query.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    passes = max(1, -(-queries.count() // queries_per_pass))
    found = None
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().sort_by("id")
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for id_, vector in zip(rows.column("id").to_pylist(), rows.column("vector").to_pylist(), strict=True):
            by_length.setdefault(len(vector), []).append((id_, vector))
        asked = {
            length: (np.array([x[0] for x in part], np.int64), np.array([x[1] for x in part], np.int64).reshape(len(part), length))
            for length, part in by_length.items()
        }
        part = candidates.select("id", "vector").mapInArrow(_searcher(asked, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(asked: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """A task that searches its candidates block by block and keeps the best of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                ids, column = part.column(0).to_numpy(zero_copy_only=False), part.column(1)
                lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
                owner = np.repeat(lengths, lengths)
                for length in np.unique(lengths):
                    if length not in asked:
                        continue
                    query_ids, queries = asked[length]
                    if not length:
                        vectors, queries = np.zeros((int((lengths == 0).sum()), 1), np.int64), np.zeros((len(queries), 1), np.int64)
                    else:
                        vectors = values[owner == length].reshape(-1, length)
                    block = ApproximationBlock(ids[lengths == length], vectors)
                    for query, (near, scores, _) in zip(query_ids.tolist(), block.search(query_ids, queries, k), strict=True):
                        if query in best:
                            near, scores = np.append(best[query][0], near), np.append(best[query][1], scores)
                            kept = np.lexsort((near, -scores))[:k]
                            near, scores = near[kept], scores[kept]
                        best[query] = near, scores
        for query, (near, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(near), query, np.int64)), pa.array(near), pa.array(scores)], ["query_id", "vec_id", "score"]
            )

    return run


def nearest_embeddings(spark, tables: str) -> DataFrame:
    """The ten embeddings closest to every hundredth one, by inner product of their components in 1024ths."""
    vectors = quantised(spark.read.parquet(f"{tables}/embeddings.parquet"), 1024, "vec_id", "embedding")
    return nearest_by_inner_product(vectors, vectors.where("id % 100 = 0"))
