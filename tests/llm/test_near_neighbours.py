"""Nearest neighbours by cosine against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import vector_tiles
from motorlens.llm.near_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, digest string"


def plain_search(rows, k=5):
    width = max((len(vector) for _, vector in rows if vector), default=0)
    usable = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            padded = np.zeros(width)
            padded[: len(vector)] = np.array(vector, np.float32)
            usable[vec_id] = padded
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    found = []
    for query_id in ids[ids % 50 == 0]:
        query = usable[query_id]
        scores = (matrix * query).sum(axis=1) / np.sqrt((matrix**2).sum(axis=1)) / np.sqrt((query**2).sum())
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query_id][:k]
        found += [(int(query_id), rank + 1, int(ids[i]), pytest.approx(scores[i], abs=1e-12)) for rank, i in enumerate(order)]
    return found


def search(spark, rows):
    vectors = spark.createDataFrame([(i, v, "kept") for i, v in rows], SCHEMA).repartition(5)
    return sorted(tuple(row) for row in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect())


def test_equals_plain_search(spark, monkeypatch):
    # Several groups of queries and of rows.
    monkeypatch.setattr(vector_tiles, "TILE_VECTORS", 16)
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=12) * random.choice([1e-3, 1, 1e3])).tolist()) for i in range(900)]
    # One vector shared by a third of the rows, and many that differ from another one by little.
    rows += [(1000 + i, [0.5] * 12) for i in range(450)]
    rows += [(2000 + i, (np.full(12, 0.25) + random.normal(size=12) * 1e-3).tolist()) for i in range(200)]
    assert search(spark, rows + rows[:60]) == plain_search(rows)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0]), (50, None), (100, [float("nan"), 1.0]), (150, [None, 1.0]), (None, [1.0, 1.0]), (250, [0.0, 0.0]),
        (1, [1.0]), (2, [3.0, -1.0, 5.0]), (200, []), (3, [1e30, 1e36]), (300, [1e-30, 0.0]),
    ]
    assert search(spark, rows) == plain_search(rows)
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, []) == []
