"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every unit vector is rotated at random and kept as one bit per dimension, with a
scalar that corrects the estimated inner products. The estimate's error bound picks
the pairs that can still reach a query's best ones; only those are measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import materialize

#: Standard deviations that the estimates may be off; misses grow rare beyond 3.
CONFIDENCE = 3.5
#: Queries sent to the tasks at a time; more take more passes over the codes.
QUERIES_PER_PASS = 4096
ROWS_AT_A_TIME = 2048


def usable(vector: Column) -> Column:
    """Vectors that have a direction: without nulls or non-finite values, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and their inner product with these codes."""
    rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / np.sqrt(vectors.shape[1])


def one_bit_codes(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id, embedding, code, correction`` for every usable vector of ``dims`` values."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                codes, corrections = encode(_matrix(batch.column(1), dims))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.list_(pa.float64())),
                                                  pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  pa.array(corrections)], names=["vec_id", "embedding", "code", "correction"])

    return (vectors.where(usable(F.col("embedding")) & (F.size("embedding") == dims)).select("vec_id", "embedding")
            .mapInArrow(run, "vec_id long, embedding array<double>, code binary, correction double"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


class Best:
    """The ``k`` nearest rows seen so far for each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        dims = queries.shape[1]
        self.rotated = (queries / self.norms[:, None] @ rotation(dims)).T / np.sqrt(dims)
        self.found = np.zeros(0, [("query", np.int64), ("score", np.float64), ("id", np.int64)])
        self.bar = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, corrections: np.ndarray) -> None:
        dims = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dims) * 2.0 - 1
        estimates = signs @ self.rotated / corrections[:, None]
        slack = CONFIDENCE * np.sqrt(np.maximum(1 - corrections**2, 0) / max(dims - 1, 1)) / corrections
        # The exact scores of the rows that look best set the bar that the others' bounds must reach.
        first = np.argpartition(-estimates, min(self.k, len(ids) - 1), axis=0)[:self.k + 1]
        self._measure(first.ravel(), np.tile(np.arange(len(self.ids)), len(first)), ids, vectors)
        rest = estimates + slack[:, None] >= self.bar
        np.put_along_axis(rest, first, False, 0)
        rows, queries = np.nonzero(rest)
        for at in range(0, len(rows), 200_000):
            self._measure(rows[at:at + 200_000], queries[at:at + 200_000], ids, vectors)

    def _measure(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        keep = ids[rows] != self.ids[queries]
        rows, queries = rows[keep], queries[keep]
        new = np.zeros(len(rows), self.found.dtype)
        new["query"], new["id"] = queries, ids[rows]
        new["score"] = (vectors[rows] * self.queries[queries]).sum(1) / (np.linalg.norm(vectors, axis=1)[rows] * self.norms[queries])
        both = np.concatenate([self.found, new])
        both = both[np.lexsort((both["id"], -both["score"], both["query"]))]
        starts = np.searchsorted(both["query"], np.arange(len(self.ids)))
        self.found = both[np.arange(len(both)) - starts[both["query"]] < self.k]
        ends = np.searchsorted(self.found["query"], np.arange(len(self.ids)), "right")
        full = ends - np.searchsorted(self.found["query"], np.arange(len(self.ids))) == self.k
        self.bar[full] = self.found["score"][ends[full] - 1]


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` other vectors of largest cosine for each row of ``vec_id, embedding`` that ``is_query`` selects.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller ``vec_id``.
    Scores are exact cosines in double precision. Null and zero vectors and vectors with
    null or non-finite values take no part, nor do those of another length than the
    most frequent one. Rows with the id of a query are not its neighbours. Every code is compared with every query, in blocks of queries.
    """
    spark = vectors.sparkSession
    sizes = (vectors.where(usable(F.col("embedding"))).groupBy(F.size("embedding").alias("dims")).count()
             .orderBy(F.desc("count"), "dims").first())
    dims = sizes.dims if sizes else 1
    index = materialize(one_bit_codes(vectors, dims), "one-bit-codes")
    queries = index.where(is_query)
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))

    def search(ids, matrix):
        def run(batches):
            best = Best(ids, matrix, k)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                    part = batch.slice(at, ROWS_AT_A_TIME)
                    codes = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(part.num_rows, -1)
                    best.add(part.column(0).to_numpy(), _matrix(part.column(1), dims), codes, part.column(3).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids[best.found["query"]]), pa.array(best.found["id"]),
                                              pa.array(best.found["score"])], names=["query_id", "vec_id", "score"])
        return run

    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for part in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).select("vec_id", "embedding").toArrow()
        if block.num_rows:
            matrix = _matrix(block.column(1).combine_chunks(), dims)
            # Stored, so that the next pass finds the driver's memory free.
            found = found.unionByName(materialize(index.mapInArrow(search(block.column(0).to_numpy(), matrix), found.schema), "nearest-vectors"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
