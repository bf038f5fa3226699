"""CSV exports come back unchanged."""

from __future__ import annotations

import random

from motorlens.sources.csv import read_text_csv
from motorlens.sources.sinks import write_csv


def test_any_text_comes_back(spark, tmp_path):
    random.seed(1)
    # Text made up from everything that has a meaning in CSV.
    marks = ['"', '""', "\\", '\\"', ",", "\n", "\r", "\r\n", " ", "\t", "#", "'", "N.A.", "é", "中", "𝄞", " ", "﻿", "a", "0"]
    texts = ["".join(random.choices(marks, k=random.randrange(6))) for _ in range(3000)] + [*marks, "", None]
    rows = [(i, text, random.choice(texts), random.choice(texts)) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, `a.b` string, c string, d string")
    path = str(tmp_path / "export")
    for _ in range(2):  # a second export replaces the first
        write_csv(table, path)
    back = [(int(r[0]), *r[1:]) for r in read_text_csv(spark, path).collect()]
    assert {r[0]: r for r in back} == {r[0]: r for r in rows}
    assert len(back) == len(rows)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(spark.createDataFrame([], "a string, b int"), path)
    back = read_text_csv(spark, path)
    assert back.columns == ["a", "b"] and back.count() == 0
