"""Benchmark leaks: exact, reordered and partial passages."""

from __future__ import annotations

import random

import numpy as np

from motorlens.llm import decontamination

random.seed(11)
WORDS = [f"w{i}" for i in range(500)]
ITEMS = [(i, " ".join(random.sample(WORDS, 30))) for i in range(6)]


def filler(seed: int, count: int = 80) -> str:
    return " ".join(f"f{(seed * 7919 + i * 31) % 9973}" for i in range(count))


def test_tiles_take_the_longest_first():
    item = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12])
    text = np.array([6, 7, 8, 9, 10, 11, 12, 0, 1, 2, 3, 4, 5, 6, 0])
    seeds = np.array([(i, j) for i in range(8) for j in range(11) if (item[i : i + 5] == text[j : j + 5]).all()])
    assert decontamination.tile(item, text, seeds) == [7, 5]


def test_leaks_in_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    words = ITEMS[2][1].split()
    reordered = " ".join(words[20:] + words[10:20] + words[:10])
    rows = [
        (1, f"{filler(1)} {ITEMS[0][1].upper()}! {filler(2)}"),
        (2, f"{filler(3)} {reordered} {filler(4)}"),
        (3, f"{filler(5)} {' '.join(words[:9])} {filler(6)}"),
        (4, f"{ITEMS[1][1]} {filler(7)} {ITEMS[3][1]}"),
        (4, f"{ITEMS[1][1]} {filler(7)} {ITEMS[3][1]}"),
        (5, None), (6, ""), (7, filler(8, 60_000)), (None, ITEMS[5][1]),
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS + [(90, None), (91, "too short"), (92, "")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(((r.doc_id or 0), sorted(leak.item_id for leak in r.leaks)) for r in found) == [
        (0, [5]), (1, [0]), (2, [2]), (3, []), (4, [1, 3]), (4, [1, 3]), (5, []), (6, []), (7, []),
    ]
    assert next(r.leaks[0] for r in found if r.doc_id == 2).tiles == 3
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert {len(r.leaks) for r in decontamination.find_leaks(docs, items.limit(0)).collect()} == {0}
