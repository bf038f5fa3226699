"""Statistics per set of constraints, against a plain reading of each listing."""

from __future__ import annotations

import random

from motorlens.operators import recommend


def test_stats_equal_a_plain_count(spark, capsys):
    chance = random.Random(3)
    some = lambda low, high: chance.choice([None, chance.uniform(low, high), float(chance.randint(low, high))])
    kinds = ["SUV", "Van", None]
    listings = [
        (str(i), "model", chance.choice(kinds), some(1, 90), some(1, 9), some(-5, 50), *[some(0, 9) for _ in recommend.FEATURES])
        for i in range(300)
    ]
    wanted = [(chance.choice(["suv", "van", "boat", None]), some(1, 50), some(1, 9), some(1, 90)) for _ in range(120)]
    doubles = ", ".join(f"{name} double" for name in recommend.MARKET_COLUMNS[3:])
    market = spark.createDataFrame(listings, f"url string, carmodel string, type_of_vehicle string, {doubles}")
    sets = spark.createDataFrame(wanted, "c_type string, c_min double, c_budget double, c_price double")
    stats = recommend.constraint_set_stats(market, sets)
    found = {tuple(row[name] for name in recommend.CONSTRAINT_COLUMNS): row for row in stats.collect()}
    assert set(found) == set(wanted)
    for (kind, least, budget, ceiling), row in found.items():
        left = [x for x in listings if kind is None or (x[2] or "").lower() == kind]
        left = [x for x in left if least is None or (x[5] is not None and x[5] >= least)]
        assert row.n_after_months == len(left)
        left = [x for x in left if budget is None or (x[4] is not None and x[4] <= budget)]
        assert row.n_after_budget == len(left)
        left = [x for x in left if ceiling is None or (x[3] is not None and x[3] <= ceiling)]
        assert row.n_candidates == len(left)
        for place, name in enumerate(recommend.FEATURES, 6):
            values = [x[place] for x in left if x[place] is not None]
            assert (row[f"min_{name}"], row[f"max_{name}"]) == (min(values, default=None), max(values, default=None))
    # Sets look up summed listings; none is compared with single listings.
    capsys.readouterr()
    stats.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any(">=" in line for line in joins)
