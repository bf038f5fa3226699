"""Hard negatives against a plain scan of every anchor's pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import vector_tiles
from motorlens.llm.hard_negatives import mine_hard_negatives
from motorlens.llm.vector_tiles import exact_products

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def plain_mining(rows, positives=5, negatives=5):
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            entry = (label, vector)
            usable[vec_id] = min(usable.get(vec_id, entry), entry)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    mined = []
    for anchor in sorted(i for i in whole if i % 100 == 0):
        own_label, own = whole[anchor]
        others = sorted((-sum(a * b for a, b in zip(own, v)), i, label) for i, (label, v) in whole.items() if i != anchor)
        for falling, positive, _ in [row for row in others if row[2] == own_label][:positives]:
            window = [row for row in others if row[2] != own_label and 80 * -falling <= 100 * -row[0] <= 100 * -falling]
            mined += [(anchor, positive, n + 1, i, -falling, -score) for n, (score, i, _) in enumerate(window[:negatives])]
    return sorted(mined)


def mine(spark, rows):
    vectors = spark.createDataFrame([(*row, "kept") for row in rows], SCHEMA).repartition(5)
    return sorted(tuple(row) for row in mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0).collect())


def test_equals_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "TILE_VECTORS", 8)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] + random.normal(size=10) * 0.8).round(1).tolist(), i * 7 % 5) for i in range(1100)]
    # One vector and label shared by many rows gives long runs of equal scores.
    rows += [(2000 + i, [0.5] * 10, 1 + i % 2) for i in range(400)]
    mined = mine(spark, rows)
    assert mined == plain_mining(rows)
    assert len(mined) > 100


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0], 1), (100, None, 1), (200, [1.0], None), (None, [1.0], 1), (300, [float("inf")], 1),
        (1, [1.0, 1.9, 4.0], 1), (2, [1.0, 1.8], 2), (2, [1.0, 1.8], 2), (3, [None, 1.0], 2), (4, [], 2),
        (400, [-1.0, -2.0], 1), (1, [1.0, 2.0], 3), (5, [0.9, 1.7], 2),
    ]
    assert mine(spark, rows) == plain_mining(rows) != []
    assert mine(spark, rows[:1]) == []
    assert mine(spark, []) == []


def test_products_of_any_size_are_exact_or_fail():
    for size in (2.0**10, 2.0**28, 2.0**31 - 1):
        left, right = np.array([[size, 3.0]]), np.array([[size, -1.0], [1.0, size]])
        expected = [[int(a) * int(c) + int(b) * int(d) for c, d in right] for a, b in left]
        assert exact_products(left, right).tolist() == expected
    with pytest.raises(OverflowError):
        exact_products(np.array([[2.0**40]]), np.array([[2.0**40]]))
    # A long vector does no harm where its products are small or not needed.
    assert exact_products(np.array([[2.0**60, 0.0]]), np.array([[1.0, 2.0**60]])).tolist() == [[2**60]]
    exact_products(np.array([[2.0**40]]), np.array([[2.0**40]]), np.array([[False]]))
