"""Scoring a set of query vectors against all vectors, one tile at a time.

Queries and rows are dealt into groups of bounded size, and every group of
queries meets every group of rows in a task of its own. No task or driver holds
more than one such tile, whatever the table's size, and hot values spread evenly
because rows are dealt by a hash of their own contents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tile holds about so many queries, and as many rows.
TILE_VECTORS = 32_768
# Rows are spread over more tasks than that asks for, down to tiles of this size.
SMALLEST_TILE = 1024
# Tiles are worked through in blocks that fit the processor's cache.
BLOCK = 1024

NOTHING = np.iinfo(np.int64).min


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def score_tiles(
    queries: DataFrame,
    rows: DataFrame,
    score: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_VECTORS,
) -> DataFrame:
    """The union of ``score(queries, rows)`` over all tiles.

    Both tables are read more than once, so they should be stored ones. A tile
    holds about ``tile_rows`` of ``rows`` at most.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    row_count = rows.count()
    row_groups = max(1, -(-row_count // tile_rows), min(-(-row_count // SMALLEST_TILE), 2 * parallel))
    query_groups = max(1, -(-queries.count() // TILE_VECTORS))

    def dealt(table: DataFrame, own_groups: int, other_groups: int, own_step: int, other_step: int) -> DataFrame:
        own = F.pmod(F.xxhash64(*table.columns), F.lit(own_groups)) * own_step
        others = F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1)))
        # New names keep the two tables apart if one was made from the other.
        columns = [F.col(name).alias(name) for name in table.columns]
        return table.select(*columns, own.alias("own"), others.alias("other")).select(
            *table.columns, (F.col("own") + F.col("other") * other_step).cast("long").alias("tile")
        )

    by_tile = dealt(queries, query_groups, row_groups, row_groups, 1).groupBy("tile")
    return by_tile.cogroup(dealt(rows, row_groups, query_groups, 1, row_groups).groupBy("tile")).applyInArrow(score, schema)


def to_matrix(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Each column of vectors as a matrix. All get the width of the widest
    vector; missing trailing components are zero."""
    vectors = [column.combine_chunks() for column in columns]
    vectors = [part.chunk(0) if isinstance(part, pa.ChunkedArray) else part for part in vectors]
    lengths = [np.asarray(part.value_lengths()) for part in vectors]
    width = max(1, *(int(part.max(initial=0)) for part in lengths))
    matrices = []
    for part, length in zip(vectors, lengths):
        matrix = np.zeros((len(part), width))
        matrix[np.arange(width) < length[:, None]] = np.asarray(part.flatten(), np.float64)
        matrices.append(matrix)
    return matrices


def exact_products(left: np.ndarray, right: np.ndarray, needed: np.ndarray | None = None) -> np.ndarray:
    """Inner products of whole-number vectors as 64-bit integers, one row per
    row of ``left``.

    Pairs that ``needed`` leaves out may get any value. Fails if a needed
    product has more than 64 bits, rather than return a wrong one.
    """
    with np.errstate(over="ignore"):
        # No partial sum of a product exceeds the product of the two lengths.
        longest = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0)
    if longest < 2.0**52:
        return (left @ right.T).astype(np.int64)
    if longest < 2.0**62:
        return left.astype(np.int64) @ right.astype(np.int64).T
    if not (np.isfinite(left).all() and np.isfinite(right).all()):
        raise OverflowError("a scaled vector component exceeds the range of a double")
    whole = np.frompyfunc(int, 1, 1)
    products = whole(left) @ whole(right).T
    if needed is not None:
        products[~needed] = 0
    if products.size and max(abs(products.min()), abs(products.max())) >= 2**63 - 1:
        raise OverflowError("an inner product does not fit a 64-bit integer")
    return products.astype(np.int64)


def best_of(products: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``keep`` largest values of every row, leaving
    out ``NOTHING``; the first of equal values comes first. Overwrites them."""
    every, rows, columns = np.arange(len(products)), [], []
    for _ in range(min(keep, products.shape[1])):
        best = products.argmax(axis=1)
        found = products[every, best] != NOTHING
        if not found.any():
            break
        rows.append(every[found])
        columns.append(best[found])
        products[every, best] = NOTHING
    none = np.empty(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])
