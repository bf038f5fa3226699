"""Global ordering helpers that never funnel a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.session import cut_lineage


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` without a single-partition window.

    The table is range-partitioned and sorted within partitions; each row
    takes its index inside its partition, and a small table of partition
    sizes gives every partition its starting offset (the DataFrame form of
    ``zipWithIndex``). The sorted table is checkpointed so both passes see
    the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        sorted_df.withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition of the sorted table: a bounded broadcast.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )
