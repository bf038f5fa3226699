"""Removal of passages that other documents repeat.

Texts are cut into chunks, each a line. As crawled text often has whole
paragraphs on one line, a chunk also ends after a punctuation mark. A passage is
a run of chunks with at least ``MIN_CHUNK_CHARS`` characters. Its hashes are
looked up at every chunk, so a repeated passage is found whatever surrounds it.
Passages are compared byte by byte across all documents, and only the document
with the smallest id keeps a repeated one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.session import job_dir, shuffle_files_freed
from motorlens.sources.tables import read_table

LINE_MARKS = ".,;:!?\n"
LINE_END = f"(?<=[{LINE_MARKS}])"
# Shorter runs are set phrases rather than repeated passages.
MIN_CHUNK_CHARS = 40
# At each chunk's start, all but the last character of the shortest passage length.
# A match takes its whole chunk, so the search goes from chunk to chunk.
PASSAGE_HEAD = f"(?s)(?<![^{LINE_MARKS}])(?=(.{{{MIN_CHUNK_CHARS - 1}}}).)[^{LINE_MARKS}]*+[{LINE_MARKS}]?"

BUCKET_BITS = 20

LAST_ID = (1 << 63) - 1


def split_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with an array ``chunks`` whose parts join to ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("chunks", F.split(text, LINE_END))


def hash_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with an array ``passages`` of (first, last, hash): the numbers of
    a passage's outer chunks, and a hash of what it says.

    These are the passages that become too short without their first or without
    their last chunk. Together they cover every longer passage to both ends, and
    neither outer chunk of one comes before that of the one sorted before it.
    """
    heads = F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(PASSAGE_HEAD), F.lit(1))
    marks = lambda head: F.regexp_count(head, F.lit(f"[{LINE_MARKS}]"))
    hashed = split_chunks(docs).withColumn("hashes", F.transform("chunks", lambda chunk: F.xxhash64(chunk))).drop("chunks")
    hashed = hashed.withColumn("ends", F.transform(heads, lambda head, first: first + marks(head)))

    def starting_at(end: Column, first: Column) -> Column:
        following = F.coalesce(F.get("ends", first + 1), F.size("hashes"))
        return F.transform(
            F.sequence(end, F.greatest(end, following - 1)),
            lambda last: F.struct(first.alias("first"), last.alias("last"), F.xxhash64(F.slice("hashes", first + 1, last - first + 1)).alias("hash")),
        )

    return hashed.withColumn("passages", F.flatten(F.transform("ends", starting_at))).drop("hashes", "ends")


def likely_among(places: DataFrame, shared: DataFrame) -> DataFrame:
    """``places`` whose hash may be in ``shared``: all that are, few others.

    Hashes fall into a table of 64 bits per bucket. It has ``2 ** BUCKET_BITS``
    rows at most, so every task can hold it; the more hashes there are, the more
    others pass, which costs time but changes no result.
    """
    bucket, bit = F.shiftrightunsigned("hash", 64 - BUCKET_BITS), F.expr("shiftleft(1L, cast(hash & 63 AS int))")
    table = shared.groupBy(bucket.alias("bucket")).agg(F.bit_or(bit).alias("bits"))
    marked = places.withColumn("bucket", bucket).join(F.broadcast(table), "bucket")
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(*places.columns)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    Adds ``removed_chars``. Every row and all other columns are kept; a text
    may become empty, and a null text stays null. Of the documents that share a
    passage, the one with the smallest ``doc_id`` keeps it; rows with equal
    ``doc_id`` count as one document and rows without one as the last. Repeats
    inside one document stay.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "line_dedup")
    others = [name for name in docs.columns if name not in ("text", "removed_chars")]
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("owner")
    row_key = F.xxhash64("doc_id", "text").alias("row_key")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with shuffle_files_freed(spark):
            table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The outer form adds no filter on ``passages``, which would cut texts twice.
    places = hash_passages(docs.select(owner, row_key, "text")).select("owner", "row_key", F.inline_outer("passages"))
    places = stored(places.where("hash IS NOT NULL"), "places")
    shared = places.groupBy("hash").agg(F.min("owner").alias("keeper"), F.max("owner").alias("end")).where("keeper < end")
    shared = stored(shared.select("hash", "keeper"), "shared")
    found = F.struct("first", "last", "hash", (F.col("owner") != F.col("keeper")).alias("again"))
    found = likely_among(places, shared).join(shared, "hash").groupBy("row_key").agg(F.collect_set(found).alias("found"))
    found = stored(found, "found")

    # Only texts with shared hashes are cut again; their chunks stand for them.
    rows = docs.select(F.struct(*others).alias("document"), F.col("text").cast("string").alias("whole"), row_key)
    rows = rows.join(found, "row_key", "left").withColumn("text", F.when(F.col("found").isNotNull(), F.col("whole")))
    chunks = F.when(F.col("found").isNotNull(), F.col("chunks")).alias("chunks")
    untouched = F.when(F.col("found").isNull(), F.col("whole")).alias("whole")
    rows = stored(split_chunks(rows).select("document", untouched, F.length("whole").alias("chars"), chunks, "found"), "rows")

    # Passages with one hash are compared byte by byte. Where they differ, none
    # is removed; 64-bit hashes make that a handful even among 10^10 passages.
    def quote(passage: Column) -> Column:
        chunks = F.slice("chunks", passage["first"] + 1, passage["last"] - passage["first"] + 1)
        return F.struct(passage["hash"].alias("hash"), F.array_join(chunks, "").alias("passage"))

    compared = rows.where("found IS NOT NULL").select(F.inline_outer(F.transform("found", quote)))
    differing = compared.distinct().groupBy("hash").count().where("count > 1").select("hash").collect()
    differing = F.array(*[F.lit(row.hash) for row in differing]).cast("array<long>")
    removed = F.array_sort(F.filter("found", lambda passage: passage["again"] & ~F.array_contains(differing, passage["hash"])))
    rows = rows.withColumn("removed", removed)

    def kept_before(number: Column) -> Column:
        """Chunks between a removed passage and the one before it."""
        start = F.coalesce(F.get("removed", number - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get("removed", number)["first"], F.size("chunks"))
        return F.slice("chunks", start + 1, F.greatest(end - start, F.lit(0)))

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed")), kept_before))
    text = F.when(F.col("found").isNull(), F.col("whole")).otherwise(F.array_join(kept, ""))
    shortened = rows.select("document", "chars", text.alias("text"))
    removed_chars = F.coalesce(F.col("chars") - F.length("text"), F.lit(0)).cast("long").alias("removed_chars")
    by_name = {"text": F.col("text")} | {name: F.col("document")[name].alias(name) for name in others}
    return shortened.select(*[by_name[name] for name in docs.columns if name in by_name], removed_chars)


def repeated_passages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the text it keeps and the characters it loses."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)
