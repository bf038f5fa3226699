"""Exact search for the largest inner products.

Every task walks its vectors from the longest to the shortest. Queries and
vectors are rotated so that most of a product comes from the first few
coordinates; for the rest, the product of the two remaining lengths is an upper
bound (Cauchy-Schwarz). A pair is worked out in full only while that bound can
still reach the query's best scores so far, so nothing that belongs in the
result is passed over. Queries are handled in blocks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.vector_tiles import NOTHING, exact_products
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

SCALE = 256
QUERY_BLOCK = 4096
VECTOR_BLOCK = 512
# The longest vectors of the table give every query its first lower bound.
SEED_VECTORS = 256
# From this length on, a vector's product with itself may not fit a long.
LONG_VECTOR = 2.0**31

VECTORS = "vec_id long, length double, whole binary"


def _to_whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values
            if values is None or values.null_count:
                continue
            whole = np.floor(SCALE * values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isinf(whole).any() and np.isfinite(values.to_numpy(zero_copy_only=False)).all():
                raise OverflowError(f"the scaled vector {vec_id} exceeds the range of a double")
            if np.isfinite(whole).all():
                rows.append((vec_id, float(np.linalg.norm(whole)), whole.astype("<f8").tobytes()))
        ids, lengths, data = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lengths, pa.float64()), pa.array(data, pa.binary())],
            ["vec_id", "length", "whole"],
        )


def to_matrix(rows: list[bytes], width: int) -> np.ndarray:
    """One row per vector; missing trailing components are zero."""
    if all(len(row) == 8 * width for row in rows):
        return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), width)
    matrix = np.zeros((len(rows), width))
    for place, row in enumerate(rows):
        values = np.frombuffer(row, "<f8")[:width]
        matrix[place, : len(values)] = values
    return matrix


class BlockSearch:
    """Best scores of one block of queries over vectors seen so far."""

    def __init__(self, query_ids: np.ndarray, queries: list[bytes], keep: int):
        self.query_ids = query_ids
        self.width = max(1, *(len(query) // 8 for query in queries))
        self.queries = to_matrix(queries, self.width)
        self.keep = keep
        _, _, self.rotation = np.linalg.svd(self.queries[: 4 * self.width + 1], full_matrices=True)
        self.head = max(1, self.width // 4)
        self.rotated = self.queries @ self.rotation.T
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head :], axis=1)
        self.floor = np.full(len(queries), NOTHING)
        # Of long queries, the own row is left out before it is worked out.
        self.is_long = self.lengths >= LONG_VECTOR
        self.clear()

    def clear(self) -> None:
        self.scores = np.full((self.keep, len(self.queries)), NOTHING)
        self.ids = np.full((self.keep, len(self.queries)), np.iinfo(np.int64).max)

    def raise_floor(self) -> None:
        """Take the worst kept score as a lower bound and forget the vectors."""
        self.floor = self.scores[-1].copy()
        self.clear()

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Take in vectors, given in order of their ids."""
        needed = np.maximum(self.floor, self.scores[-1]).astype(np.float64)
        # Rounding in the bounds is far below this share of the lengths.
        slack = 1e-9 * lengths.max(initial=0) * self.lengths + 1e-6
        # Bounds too large for a double rule nothing out.
        queries = np.flatnonzero(~(lengths.max(initial=0) * self.lengths + slack < needed))
        if not len(queries) or not len(vectors):
            return
        rotated = vectors @ self.rotation[: self.head].T
        rest = np.sqrt(np.maximum(lengths**2 - (rotated**2).sum(axis=1), 0) + 1e-9 * lengths**2)
        bound = rotated @ self.rotated[queries, : self.head].T
        bound += rest[:, None] * self.rest[queries]
        open_pairs = ~(bound < (needed - slack)[queries])
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if not len(rows):
            return
        queries = queries[columns]
        left, right = vectors[rows], self.queries[queries]
        wanted = ~((vec_ids[rows][:, None] == self.query_ids[queries]) & self.is_long[queries])
        products = np.where(wanted, exact_products(left, right, wanted), NOTHING)
        products[products < self.floor[queries]] = NOTHING
        new_scores, new_ids = [], []
        every = np.arange(len(queries))
        for _ in range(min(self.keep, len(rows))):
            # The first of equal scores has the smallest id.
            best = products.argmax(axis=0)
            new_scores.append(products[best, every])
            new_ids.append(vec_ids[rows][best])
            products[best, every] = NOTHING
        scores = np.concatenate([self.scores[:, queries], new_scores])
        ids = np.concatenate([self.ids[:, queries], new_ids])
        ids[scores == NOTHING] = np.iinfo(np.int64).max
        order = np.lexsort((ids, -1 - scores), axis=0)[: self.keep]
        self.scores[:, queries] = np.take_along_axis(scores, order, axis=0)
        self.ids[:, queries] = np.take_along_axis(ids, order, axis=0)

    def add_rows(self, vec_ids: np.ndarray, lengths: np.ndarray, rows: list[bytes]) -> None:
        """Take in vectors in blocks, longest first."""
        descending = np.argsort(-lengths, kind="stable")
        for start in range(0, len(rows), VECTOR_BLOCK):
            block = descending[start : start + VECTOR_BLOCK]
            block = block[np.argsort(vec_ids[block], kind="stable")]
            vectors = to_matrix([rows[i] for i in block], self.width)
            self.add(vec_ids[block], vectors, np.linalg.norm(vectors, axis=1))


def _search_block(vectors: DataFrame, queries: list, seeds: list, keep: int) -> DataFrame:
    numbers = np.array([query.query_id for query in queries])
    search = BlockSearch(numbers, [query.whole for query in queries], keep)
    own_scores = np.array([NOTHING if long else int(q @ q) for q, long in zip(search.queries.astype(np.int64), search.is_long)])
    copies = np.array([query.copies for query in queries])
    search.add_rows(
        np.array([seed.vec_id for seed in seeds]), np.array([seed.length for seed in seeds]), [s.whole for s in seeds]
    )
    search.raise_floor()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search.clear()
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            search.add_rows(ids, lengths, batch.column(2).to_pylist())
        place, query = np.nonzero(search.scores != NOTHING)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(column)
                for column in (
                    query, numbers[query], copies[query], own_scores[query],
                    search.ids[place, query], search.scores[place, query],
                )
            ],
            ["query", "query_id", "copies", "own_score", "vec_id", "score"],
        )

    found = vectors.mapInArrow(
        scan, "query long, query_id long, copies long, own_score long, vec_id long, score long"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    kept = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return cut_lineage(kept)


def largest_inner_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best rows for
    every row of ``vectors`` (``vec_id``, ``embedding``) that meets ``is_query``.

    Components become ``floor(256 * x)``; the score is their inner product.
    Ties go to the smaller ``vec_id``. A query's own row is no candidate, but
    other rows are, equal ones included; a repeated query row is answered each
    time. Vectors that are null or hold null or non-finite components take no
    part, nor do rows without ``vec_id``. Vectors of different width are compared
    as if padded with zeros. With fewer than ``k`` other rows, all are returned.
    A score that may be among the best but does not fit a long stops the search.
    """
    whole = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).mapInArrow(_to_whole_numbers, VECTORS)
    whole = cut_lineage(whole.sortWithinPartitions(F.desc("length")))
    queries = whole.where(is_query).groupBy(F.col("vec_id").alias("query_id"), "whole").agg(F.count("*").alias("copies"))
    blocks = -(-queries.count() // (QUERY_BLOCK // 2))
    queries = cut_lineage(queries.withColumn("block", F.pmod(F.xxhash64("query_id", "whole"), F.lit(max(blocks, 1)))))
    seeds = whole.orderBy(F.desc("length"), "vec_id").limit(SEED_VECTORS).collect()
    results = []
    for block in range(blocks):
        rows = queries.where(F.col("block") == block).collect()
        # One row more than asked for, since the query's own may be among them.
        if rows:
            results.append(_search_block(whole, rows, seeds, k + 1).withColumn("block", F.lit(block)))
    if not results:
        return whole.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = reduce(DataFrame.unionAll, results)
    # Of the rows that equal the query in id and score, one is the query itself.
    is_own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    own_rank = F.min(F.when(is_own, F.col("rank"))).over(Window.partitionBy("block", "query"))
    return (
        found.withColumn("own_rank", own_rank)
        .where(F.col("own_rank").isNull() | (F.col("rank") != F.col("own_rank")))
        .withColumn("rank", F.when(F.col("rank") > F.col("own_rank"), F.col("rank") - 1).otherwise(F.col("rank")))
        .where(F.col("rank") <= k)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def nearest_vectors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return largest_inner_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
