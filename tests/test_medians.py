"""Medians that fill missing measures, against plain ones."""

from __future__ import annotations

import random
import statistics

from motorlens.operators.enrich import fit_median_imputer


def test_medians_are_exact_and_computed_once(spark, capsys):
    chance = random.Random(7)
    kinds = ["SUV", "Van", "MPV", None]
    rows = [
        (chance.choice(kinds), chance.choice([None, chance.lognormvariate(3, 2)]), float(chance.randint(0, 3)))
        for _ in range(30_000)
    ]
    rows += [("Truck", 5.0, None), ("Truck", 4.0, None)]
    listings = spark.createDataFrame(rows, "type_of_vehicle string, mileage double, power double")
    imputer = fit_median_imputer(listings, ("mileage", "power"))

    def plain(kind=None):
        chosen = [row for row in rows if kind in (None, row[0])]
        columns = [[row[place] for row in chosen if row[place] is not None] for place in (1, 2)]
        return tuple(statistics.median_low(column) if column else None for column in columns)

    assert {row[0]: tuple(row[1:]) for row in imputer.by_type.collect()} == {
        kind: plain(kind) for kind in ("SUV", "Van", "MPV", "Truck")
    }
    assert [tuple(row) for row in imputer.overall.collect()] == [plain()]
    capsys.readouterr()
    imputer.by_type.explain()
    assert "Aggregate" not in capsys.readouterr().out
