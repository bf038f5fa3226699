"""Largest inner products against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows, k=5):
    whole = []
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((vec_id, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for place, (query_id, query) in enumerate(whole):
        if query_id % 50 == 0:
            others = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for other, (vec_id, vector) in enumerate(whole)
                if other != place
            ]
            found += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k])]
    return sorted(found)


def search(spark, rows):
    vectors = spark.createDataFrame([(i, v, "kept") for i, v in rows], SCHEMA).repartition(5)
    result = vector_search.largest_inner_products(vectors, F.col("vec_id") % 50 == 0)
    return sorted(tuple(row) for row in result.collect())


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=12) * random.choice([0.1, 1, 3])).tolist()) for i in range(900)]
    # One vector shared by a third of the rows, ties in score, repeated rows.
    rows += [(1000 + i, [0.5] * 12) for i in range(450)]
    rows += [rows[50], rows[50], (100, [0.25] * 12)]
    assert search(spark, rows) == plain_search(rows)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0]), (50, None), (100, [float("nan"), 1.0]), (150, [None, 1.0]), (None, [1.0, 1.0]),
        (1, [1.0]), (2, [3.0, -1.0, 5.0]), (200, []), (3, [1e4, 1e5]),
    ]
    assert search(spark, rows) == plain_search(rows)
    # Long vectors take part as long as the scores fit.
    long = [(0, [2.0**30, 0.0]), (1, [3.0, 1.0]), (2, [0.0, 2.0**40]), (50, [1.0, 0.5]), (3, [4.0, 2.0**21])]
    assert search(spark, long) == plain_search(long)
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        search(spark, [*long, (4, [2.0**30, 1.0])])
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, []) == []
