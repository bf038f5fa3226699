"""Token ids of a corpus in compact binary files, and reading them back.

Ids are packed by Simple-8b: the top four bits of a 64-bit word select how many
ids the other 60 bits hold and how wide each is. An id too wide for shared
words escapes to a word of its own. A file row is a block of consecutive
documents; it stores the length of each and its own offset among the ids of its
part, so blocks are read independently and unpacked as whole arrays. The container is Parquet, whose writer only publishes files of
finished tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.library_tokens import encode_all
from motorlens.llm.shipped_files import ship_file
from motorlens.session import job_dir
from motorlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 65_536

# Ids per word for each selector; an id then has 60 // count bits. The last
# selector is the escape for ids of more than 30 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS

BLOCKS = "part int, block int, start_in_part long, doc_ids array<long>, n_tokens array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """Pack 32-bit ids; the last word may have room for more."""
    total = len(ids)
    ids = np.append(ids, np.zeros(COUNTS[0], np.uint32)).astype(np.uint64)
    places = np.arange(total, dtype=np.int32)
    selector = np.full(total, len(COUNTS) - 1, np.int8)
    for option in range(len(COUNTS) - 2, -1, -1):
        too_wide = ids[:total] >> np.uint64(BITS[option]) > 0
        # Distance to the next id that is too wide for this option.
        blocked = np.where(too_wide, places, total + COUNTS[0]).astype(np.int32)
        room = np.minimum.accumulate(blocked[::-1])[::-1] - places
        fits = room >= COUNTS[option]
        if not fits.any():
            break
        selector[fits] = option
    following = (places + COUNTS[selector]).tolist()
    starts, place = [], 0
    while place < total:
        starts.append(place)
        place = following[place]
    starts = np.array(starts, np.int64)
    selected = selector[starts]
    words = np.zeros(len(starts), np.uint64)
    for option in np.unique(selected):
        chosen = np.flatnonzero(selected == option)
        word = np.full(len(chosen), int(option) << 60, np.uint64)
        for place in range(COUNTS[option]):
            word |= ids[starts[chosen] + place] << np.uint64(place * BITS[option])
        words[chosen] = word
    return words


def unpack(words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that were packed into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    starts = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    ids = np.zeros(total + COUNTS[0], np.uint32)
    for option in np.unique(selector):
        chosen = np.flatnonzero(selector == option)
        mask = np.uint64((1 << int(BITS[option])) - 1)
        for place in range(COUNTS[option]):
            ids[starts[chosen] + place] = (words[chosen] >> np.uint64(place * BITS[option])) & mask
    return ids[:total]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids.

    Documents follow each other by ``doc_id``, those without one first and rows
    that share one by the hash of their text. ``end_id`` closes every document;
    null and empty texts consist of it alone. An empty table gives no blocks.
    """
    tokenizer = ship_file(docs.sparkSession, tokenizer_path)
    closing = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, written, pending = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, lengths, encoded = [], [], []

        def finished() -> pa.RecordBatch:
            words = pack(np.frombuffer(b"".join(encoded), "<u4")).astype("<u8").tobytes()
            row = dict(
                part=part, block=block, start_in_part=written, doc_ids=doc_ids, n_tokens=lengths, words=words
            )
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), encode_all(tokenizer, batch.column(1))):
                doc_ids.append(doc_id)
                encoded.append(data + closing)
                lengths.append(len(encoded[-1]) // 4)
                pending += lengths[-1]
                if pending >= BLOCK_IDS:
                    yield finished()
                    block, written, pending = block + 1, written + pending, 0
                    doc_ids, lengths, encoded = [], [], []
        if lengths:
            yield finished()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    ordered = ordered.orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(to_blocks, BLOCKS).write.mode("errorifexists").parquet(path)


BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "n_tokens")]
    + [("words", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers) of every stored document."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written part, so a few thousand at most.
    block_ids = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, length: total + length)
    parts = blocks.groupBy("part").agg(F.sum(block_ids).alias("ids")).orderBy("part").collect()
    before = dict(zip([row.part for row in parts], [0, *accumulate(row.ids for row in parts)]))

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"], dtype=np.int64)
                starts = ends - row["n_tokens"]
                ids = unpack(np.frombuffer(row["words"], "<u8"), ends[-1]).astype("<u4").tobytes()
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + before[row["part"]] + row["start_in_part"]),
                    pa.array([ids[4 * start : 4 * end] for start, end in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(to_documents, "doc_id long, start long, ids binary")


def token_files_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents and describe what reading them returns.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = f"{job_dir(spark, 'token_files')}/ids"
    write_token_files(read_table(spark, base_dir, "documents"), tokenizer_path, path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
