"""One stored row per key, however a stream brings the rows.

The state store remembers each key's earliest row over all batches. A batch
passes on only the keys whose earliest row it changed, so a key seen again costs
no write, and an earlier row that arrives late replaces the stored one. Work per
batch depends on the batch, not on what came before; only late arrivals make a
batch look up where their keys are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.session import cut_lineage

BATCH = "batch_id"
# Marks a row whose key has left the table: its earliest row no longer belongs there.
WITHDRAWN = "withdrawn"


def earliest_rows(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Streamed ``rows`` reduced to the earliest per ``key`` by ``order``, to be
    written in update mode and read by :func:`changed_rows`.

    Spark gives all rows of a batch the same current time and repeats it if the
    batch is run again, so that time tells which batch brought a row.
    """
    arriving = rows.withColumn("_arrived", F.current_timestamp())
    row = F.struct(*[name for name in arriving.columns if name != key])
    return arriving.groupBy(key).agg(
        F.min_by(row, F.struct(*order)).alias("_row"), F.min("_arrived").alias("_first"), F.max("_arrived").alias("_now")
    )


def changed_rows(batch: DataFrame) -> DataFrame:
    """Rows that a batch of :func:`earliest_rows` made the earliest of their
    key, with ``is_late`` where an earlier batch had already brought the key."""
    key = batch.columns[0]
    changed = batch.where(F.col("_row._arrived") == F.col("_now"))
    return changed.select(key, "_row.*", (F.col("_first") < F.col("_now")).alias("is_late")).drop("_arrived")


def write_partitions(rows: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``rows``, replacing exactly the partitions they fall into."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def create_table(spark: SparkSession, path: str) -> None:
    """Make sure the table's folder exists, so that it can be read while empty."""
    spark.createDataFrame([], "_ int").write.mode("append").parquet(path)


def _read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {WITHDRAWN} boolean, {BATCH} long").parquet(path)


def store_changes(
    batch: DataFrame,
    batch_id: int,
    path: str,
    schema: str,
    build: Callable[[DataFrame], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> None:
    """Bring the table at ``path`` up to date with one batch.

    ``build`` turns changed rows into rows of the table; it may leave some out.
    A late row takes the place of its key's stored row, in the partition of that
    row, so a key is never stored twice. Running a batch again, wholly or after
    a failure half-way, gives the same table. ``schema`` names all columns but
    ``batch_id`` and ``withdrawn``; ``partition_by`` those that follow
    ``batch_id`` as partitions.
    """
    spark = batch.sparkSession
    key = batch.columns[0]
    partitions = (BATCH, *partition_by)
    changed = cut_lineage(changed_rows(batch))
    late = changed.where("is_late").drop("is_late")
    known = None
    if not late.isEmpty():
        places = _read_stored(spark, path, schema).where(F.col(BATCH) != batch_id).select(key, *partitions)
        known = cut_lineage(places.join(late.select(key), key))
        touched = known.select(*partitions).distinct()
        stored = _read_stored(spark, path, schema).join(F.broadcast(touched), list(partitions), "left_semi")
        # Keys that ``build`` leaves out keep their place, but are withdrawn.
        moved = build(late).drop(*partition_by).withColumn(WITHDRAWN, F.lit(False)).join(known, key, "right")
        moved = moved.withColumn(WITHDRAWN, F.coalesce(WITHDRAWN, F.lit(True)))
        rest = stored.join(known.select(key), key, "left_anti")
        # Written aside first, as the partitions read here are the ones replaced.
        write_partitions(cut_lineage(rest.unionByName(moved)), path, partitions)
    new = changed.drop("is_late")
    if known is not None:
        new = new.join(known.select(key), key, "left_anti")
    new = build(new).withColumns({WITHDRAWN: F.lit(False), BATCH: F.lit(batch_id).cast("long")})
    write_partitions(new, path, partitions)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table: one row per key."""
    stored = _read_stored(spark, path, schema)
    return stored.where(~F.col(WITHDRAWN)).drop(WITHDRAWN, BATCH)
