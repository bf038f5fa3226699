"""How the rows that price models learn from are held."""

from __future__ import annotations

from motorlens.plans.pricing import hold_for_training, hold_in_parts


def test_training_rows_lie_in_few_parts(spark):
    rows = spark.range(1000).repartition(60)
    held = hold_for_training(rows)
    assert held.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(row.id for row in held.collect()) == list(range(1000))
    held.unpersist()


def test_rows_of_concurrent_fits_lie_in_fewer_parts_than_there_are_cores(spark):
    held = hold_in_parts(spark.range(1000).repartition(60), 2)
    assert held.rdd.getNumPartitions() == 2
    assert held.count() == 1000
    held.unpersist()
