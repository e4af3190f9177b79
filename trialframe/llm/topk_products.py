"""Exact top-k search by inner product with norm-sorted pruning.

Candidates are range-sorted by length, longest first, and turned into the axes of
a singular value decomposition, so that the first coordinates carry most of each
product.  A task walks down its candidates in blocks.  By the Cauchy-Schwarz
inequality a product is at most the partial sum over the first coordinates plus
the product of the remaining lengths; pairs whose bound lies under the query's
k-th best score so far are dropped, and blocks whose greatest length alone rules
out every query are skipped.  What remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.tables import read_table, stored

BLOCK = 4096
EXACT = 2.0**53  # whole numbers up to here are exact in floating point


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; floating-point units do it where they are exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all candidates, from their summed Gram matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("vector"), width).astype(np.float64)
            gram += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width)), pa.array(gram.ravel())], names=["at", "value"]
        )

    sums = vectors.select("vector").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    gram = np.zeros(width * width)
    gram[found["at"].to_numpy()] = found["value"].to_numpy()
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


class _Search:
    """The best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.head = max(1, queries.shape[1] // 2)
        self.axes = axes
        self.turned = queries @ axes
        self.length = np.linalg.norm(self.turned, axis=1)
        self.rest = np.linalg.norm(self.turned[:, self.head :], axis=1)
        self.scores = np.full((len(ids), 0), 0, np.int64)
        self.found = np.full((len(ids), 0), 0, np.int64)
        self.least = np.full(len(ids), -np.inf)  # k-th best score

    def hopeless(self, length: float) -> bool:
        """Whether no vector up to this length can enter any list."""
        return bool(np.all(self.length * length * (1 + 1e-9) + 1e-6 < self.least))

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        turned = rows @ self.axes
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        bound = self.turned[:, : self.head] @ turned[:, : self.head].T + np.outer(self.rest, rest)
        slack = 1e-6 + 1e-9 * np.outer(self.length, np.linalg.norm(turned, axis=1))
        open_ = (bound + slack >= self.least[:, None]) & (self.ids[:, None] != ids[None, :])
        some = np.flatnonzero(open_.any(axis=0))
        if not len(some):
            return
        open_, ids = open_[:, some], ids[some]
        scores = np.where(open_, _products(self.queries, rows[some]), np.iinfo(np.int64).min)
        scores = np.concatenate([self.scores, scores], axis=1)
        found = np.concatenate([self.found, np.broadcast_to(ids, open_.shape)], axis=1)
        # Complement reverses the order of integers without overflow.
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]
        self.scores, self.found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
        if self.scores.shape[1] == self.k:
            worst = self.scores[:, -1]
            self.least = np.where(worst == np.iinfo(np.int64).min, -np.inf, worst.astype(np.float64))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long).  Queries are the
    rows for which ``is_query`` holds; candidates are all rows with another id.
    Ties go to the smaller id.  With fewer candidates than ``k`` all are returned.

    Rows with a null id, a null vector or a null component take no part.  A vector
    shorter than the longest counts as 0 in the missing components.  Of rows that
    repeat an id the smallest vector counts.

    Queries are broadcast in blocks of ``query_block``, and each block is held
    against all candidates, so memory does not depend on the number of queries.
    """
    spark = vectors.sparkSession
    sound = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(sound).groupBy("id").agg(F.min("vector").alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    ordered = stored(
        rows.withColumn("length", F.sqrt(length))
        .repartitionByRange(F.desc("length"), "id")
        .sortWithinPartitions(F.desc("length"), "id"),
        "vectors",
    )
    width = ordered.agg(F.max(F.size("vector"))).first()[0] or 0
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not width:
        return nothing
    axes = _axes(ordered, width)
    queries = ordered.where(is_query).select("id", "vector")
    blocks = max(1, -(-queries.count() // query_block))
    # The longest vectors give every query a first threshold.
    longest = ordered.orderBy(F.desc("length"), "id").limit(BLOCK).select("id", "vector").toArrow().combine_chunks()
    best = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        shared = spark.sparkContext.broadcast((part, longest, axes))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            part, longest, axes = shared.value
            ids, wanted = part["id"].to_numpy(), _matrix(part["vector"].combine_chunks(), width)
            first = _Search(ids, wanted, axes, k)
            first.add(longest["id"].to_numpy(), _matrix(longest["vector"].combine_chunks(), width))
            search = _Search(ids, wanted, axes, k)
            search.least = first.least
            for batch in batches:
                for a in range(0, batch.num_rows, BLOCK):
                    piece = batch.slice(a, BLOCK)
                    # A task may read several files, so lengths can rise again further on.
                    if search.hopeless(pc.max(piece.column("length")).as_py()):
                        continue
                    search.add(piece.column("id").to_numpy(), _matrix(piece.column("vector"), width))
                    search.least = np.maximum(search.least, first.least)
            row, column = np.nonzero(search.scores != np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(search.found[row, column]), pa.array(search.scores[row, column])],
                names=["query_id", "vec_id", "score"],
            )

        found = stored(ordered.select("id", "vector", "length").mapInArrow(run, "query_id long, vec_id long, score long"), "products")
        best = found if best is None else best.unionByName(found)
    if best is None:
        return nothing
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding, on components in units of 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.when(finite, whole).alias("vector"))
    return top_products(vectors, F.pmod("id", F.lit(100)) == 0)
