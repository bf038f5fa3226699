"""Nearest neighbours by cosine, as a join of blocks of vectors.

Vectors of length one are rounded to 8-bit codes. A product of two blocks of
codes gives all their cosines up to a known rounding error, so most pairs can be
ruled out at once. The others are worked out on the original vectors and merged
into one small heap per query. As the error bound is never exceeded, nothing
that belongs in the result is ruled out: recall is 1.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.vector_tiles import BLOCK, is_usable, score_tiles, to_matrix
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

LARGEST_CODE = 127
# More than the rounding of single and double precision adds to a cosine.
SINGLE_SLACK = 2e-6
DOUBLE_SLACK = 1e-12
# Pairs worked out at a time.
EXACT_PAIRS = 65_536

DIGEST = pa.struct([("first", pa.int64()), ("second", pa.int64())])
FOUND = "digest struct<first:long,second:long>, vec_ids array<long>, score double"


class Block:
    """Vectors with their lengths, and their directions as 8-bit codes."""

    def __init__(self, vectors: np.ndarray):
        # A power of two as factor changes no digit but keeps squares in range.
        exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
        self.vectors = np.ldexp(vectors, -exponents[:, None])
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.units = self.vectors / self.lengths[:, None]
        self.scales = np.abs(self.units).max(axis=1) / LARGEST_CODE
        self.codes = np.rint(self.units / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(self.units - self.codes * self.scales[:, None], axis=1)

    def part(self, start: int) -> Block:
        """The block of ``BLOCK`` vectors from ``start`` on."""
        block = object.__new__(Block)
        block.__dict__ = {name: values[start : start + BLOCK] for name, values in self.__dict__.items()}
        return block


def coded_cosines(queries: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of all pairs by their codes, and how far off each may be."""
    # Sums of products of codes are whole numbers, exact in this type.
    exact_type = np.float32 if LARGEST_CODE**2 * queries.codes.shape[1] < 2**24 else np.float64
    products = queries.codes.astype(exact_type) @ rows.codes.astype(exact_type).T
    products *= queries.scales[:, None].astype(exact_type)
    products *= rows.scales.astype(exact_type)
    errors = np.add.outer(queries.errors, rows.errors) + np.multiply.outer(queries.errors, rows.errors)
    return products, (errors + SINGLE_SLACK).astype(exact_type)


def at_least(values: np.ndarray, keep: int) -> np.ndarray:
    """Per row, the ``keep``-th largest value: at least so many reach it."""
    if values.shape[1] < keep:
        return np.full(len(values), -np.inf)
    return np.partition(values, -keep, axis=1)[:, -keep]


def cosines(queries: Block, rows: Block, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of the given pairs, the same for a pair whatever its block."""
    found = [np.empty(0)]
    for start in range(0, len(left), EXACT_PAIRS):
        i, j = left[start : start + EXACT_PAIRS], right[start : start + EXACT_PAIRS]
        found.append((queries.vectors[i] * rows.vectors[j]).sum(axis=1) / (queries.lengths[i] * rows.lengths[j]))
    return np.concatenate(found)


def nearest_in_tile(queries: Block, rows: Block, first_ids: np.ndarray, keep: int) -> list[list[tuple]]:
    """For every query the ``keep`` nearest rows as (cosine, -first id, row)."""
    heaps: list[list[tuple]] = [[] for _ in queries.lengths]
    for first_query in range(0, len(heaps), BLOCK):
        some = queries.part(first_query)
        reached = np.full(len(some.lengths), -np.inf)
        for first_row in range(0, len(rows.lengths), BLOCK):
            others = rows.part(first_row)
            coded, errors = coded_cosines(some, others)
            needed = np.maximum(reached, at_least(coded - errors, keep))
            is_open = coded + errors >= needed[:, None]
            if is_open.sum() > 8 * keep * len(reached):
                # Many vectors as near as each other: narrow down in double precision.
                precise = some.units @ others.units.T
                needed = np.maximum(reached, at_least(precise, keep)) - DOUBLE_SLACK
                is_open &= precise >= needed[:, None]
            left, right = np.nonzero(is_open)
            scores = cosines(some, others, left, right)
            for query, row, score in zip(left.tolist(), (right + first_row).tolist(), scores.tolist()):
                heap, entry = heaps[first_query + query], (score, -int(first_ids[row]), row)
                if len(heap) < keep:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
            reached = np.array([h[0][0] if len(h) == keep else -np.inf for h in heaps[first_query : first_query + BLOCK]])
    return heaps


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows of largest
    cosine for every row of ``vectors`` (``vec_id``, ``embedding``) that meets
    ``is_query``, a condition on ``vec_id``.

    Ties go to the smaller ``vec_id``. A row is no candidate for its own id.
    Rows equal in id and vector count once. Rows without ``vec_id`` and vectors
    that are null, zero, empty or hold null or non-finite components take no
    part. Vectors of different width are compared as if padded with zeros. With
    fewer than ``k`` candidates, all are returned; other columns are ignored.

    Equal vectors are searched for, and found, as one: however many rows share
    a vector, only their ``k + 1`` smallest ids can be in a result.
    """
    keep = k + 1
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    # Two independent 64-bit hashes stand for the vector.
    digest = F.struct(F.xxhash64("vector").alias("first"), F.xxhash64(F.lit(1), "vector").alias("second"))
    rows = cut_lineage(rows.withColumn("digest", digest))
    by_id = Window.partitionBy("digest").orderBy("vec_id")
    distinct = (
        rows.withColumn("place", F.dense_rank().over(by_id))
        .where(F.col("place") <= keep)
        .groupBy("digest")
        .agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("vec_ids"))
    )
    queries = rows.where(is_query).select("vec_id", "digest").distinct()
    query_vectors = rows.where(is_query).groupBy("digest").agg(F.first("vector").alias("vector"))

    def score(some: pa.Table, others: pa.Table) -> pa.Table:
        places, owners, scores = [], [], []
        if some.num_rows and others.num_rows:
            left, right = to_matrix(some["vector"], others["vector"])
            first_ids = np.array([ids[0].as_py() for ids in others["vec_ids"]])
            for owner, heap in enumerate(nearest_in_tile(Block(left), Block(right), first_ids, keep)):
                for value, _, place in heap:
                    owners.append(owner)
                    places.append(place)
                    scores.append(value)
        return pa.table(
            {
                "digest": some["digest"].take(pa.array(owners, pa.int64())).cast(DIGEST),
                "vec_ids": others["vec_ids"].take(pa.array(places, pa.int64())).cast(pa.list_(pa.int64())),
                "score": pa.array(scores, pa.float64()),
            }
        )

    found = score_tiles(cut_lineage(query_vectors), cut_lineage(distinct), score, FOUND)
    nearest = Window.partitionBy("digest").orderBy(F.desc("score"), "vec_id")
    found = (
        found.select("digest", "score", F.explode("vec_ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= keep)
        .groupBy("digest")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    )
    others = F.filter("found", lambda row: row["vec_id"] != F.col("query_id"))
    return (
        queries.withColumnRenamed("vec_id", "query_id")
        .join(found, "digest")
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "row"))
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "row.vec_id", "row.score")
    )


def nearest_neighbours_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
