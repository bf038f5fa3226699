"""Phrases that occur together more often than their parts suggest.

Texts are parsed into chunks in the manner of prefix-free parsing: a chunk runs
from one trigger, a short window of words chosen by its content alone, to the
end of the next. Copied text gives the same chunks wherever it lies, so the
corpus shrinks to a dictionary of distinct chunks with their frequencies, and
phrases are counted inside the dictionary, weighted by these. Neighbouring
chunks share one trigger; a phrase counts in the chunk where it starts outside
the shared words, so each occurrence counts once.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.session import job_dir
from motorlens.sources.tables import read_table

# Phrases have at most one word more than a trigger.
LONGEST_PHRASE = 4
TRIGGER_WORDS = LONGEST_PHRASE - 1
# One word in so many starts a trigger.
TRIGGER_EVERY = 16
SEPARATORS = b".,;:!?\n\v\f\r"
AS_LINE_ENDS = bytes.maketrans(SEPARATORS, b"\n" * len(SEPARATORS))

MIN_COUNT = 30
SCORE_SCALE = 2_000_000
# A phrase is part of a longer one that has at least this percentage of its count.
PART_OF_PERCENT = 80

# What a task counts before it passes the counts on, in bytes of memory.
COUNTED_BYTES = 64_000_000
# What a counted text takes besides its own bytes.
ENTRY_BYTES = 200
REMEMBERED_WORDS = 200_000

# Word pairs are remembered as bits of this many, a table of 16 MB.
FILTER_BITS = 27


def split_pieces(text: str) -> list[bytes]:
    """Stretches of text without punctuation or line ends. Only A to Z are
    lower-cased, which is what ``bytes.lower`` does."""
    return text.encode("utf-8", "replace").lower().translate(AS_LINE_ENDS).split(b"\n")


class Parser:
    """Cuts pieces into chunks at triggers."""

    def __init__(self) -> None:
        self.known: dict[bytes, bool] = {}

    def starts_trigger(self, word: bytes) -> bool:
        starts = self.known.get(word)
        if starts is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            starts = self.known[word] = zlib.crc32(word) % TRIGGER_EVERY == 0
        return starts

    def chunks(self, piece: bytes) -> Iterator[tuple[bytes, int]]:
        """Each chunk with the number of its words in which phrases start."""
        words = piece.split()
        start = 0
        if len(words) > TRIGGER_WORDS:
            for place in range(1, len(words) - TRIGGER_WORDS + 1):
                if self.starts_trigger(words[place]):
                    yield b" ".join(words[start : place + TRIGGER_WORDS]), place - start
                    start = place
        if words:
            yield b" ".join(words[start:]), len(words) - start


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang``, ``chunk``, ``starts``, ``times``: the distinct chunks of each
    language, where phrases start in the first ``starts`` words."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, counts, size = Parser(), Counter(), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for piece in split_pieces(text.as_py() or ""):
                    for chunk, starts in parser.chunks(piece):
                        counts[lang, chunk, starts] += 1
                        size += len(chunk) + ENTRY_BYTES
                    if size > COUNTED_BYTES:
                        yield as_batch(counts)
                        counts, size = Counter(), 0
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        langs, chunks, starts = zip(*counts) if counts else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(starts, pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["lang", "chunk", "starts", "times"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    parsed = docs.select(lang, F.col("text").cast("string")).mapInArrow(parse, "lang string, chunk string, starts int, times long")
    return parsed.groupBy("lang", "chunk", "starts").agg(F.sum("times").alias("times"))


def count_phrases(chunks: DataFrame, phrases_in: Callable[[list[bytes], int], Iterable[bytes]], min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``a`` for phrases that occur at least
    ``min_count`` times. ``phrases_in`` lists those of a chunk, given its words
    and the number of words in which phrases start."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = defaultdict(dict), 0
        for batch in batches:
            lang_names, chunk_texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, chunk, starts, times in zip(lang_names, chunk_texts, *(column.to_numpy().tolist() for column in batch.columns[2:])):
                known = counts[lang]
                for phrase in phrases_in(chunk.split(b" "), starts):
                    before = known.get(phrase)
                    if before is None:
                        size += len(phrase) + ENTRY_BYTES
                        before = 0
                    known[phrase] = before + times
            if size > COUNTED_BYTES:
                yield from as_batches(counts)
                counts, size = defaultdict(dict), 0
        yield from as_batches(counts)

    def as_batches(counts: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for lang, known in counts.items():
            phrases = pa.array(known.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(known)), phrases, pa.array(known.values(), pa.int64())], ["lang", "phrase", "a"])

    chunks = chunks.select("lang", F.col("chunk").cast("binary"), "starts", "times")
    counted = chunks.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= min_count).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "a")


def count_words(chunks: DataFrame, min_count: int) -> DataFrame:
    """``count_phrases`` for single words."""
    return count_phrases(chunks, lambda words, starts: words[:starts], min_count)


def hash_pair(word: bytes, following: bytes) -> int:
    return zlib.crc32(word + b" " + following)


def frequent_pair_hashes(chunks: DataFrame, min_count: int) -> DataFrame:
    """``hash`` of all word pairs that occur at least ``min_count`` times, and of
    few others. Most pairs are rare, and numbers cost far less to group than text."""

    def hash_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = [], []
            for chunk, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy().tolist()):
                words, before = chunk.split(b" "), len(hashes)
                # A chunk that ends its piece has no word behind its last one.
                hashes += map(hash_pair, words[:starts], words[1:])
                lengths.append(len(hashes) - before)
            times = np.repeat(batch.column(2).to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(times, pa.int64())], ["hash", "times"])

    pairs = chunks.select(F.col("chunk").cast("binary"), "starts", "times").mapInArrow(hash_pairs, "hash long, times long")
    return pairs.groupBy("hash").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).select("hash")


def filter_bits(hashes: DataFrame) -> bytes:
    """A table of ``2 ** FILTER_BITS`` bits, set where ``hashes`` fall.

    Its size is fixed. The more hashes there are, the more others pass with
    them, which costs time but changes no count.
    """
    place = F.shiftright("hash", 32 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    table = hashes.select(place.alias("place")).groupBy(F.expr("place div 64").alias("number")).agg(F.bit_or(bit).alias("bits"))
    found = table.toArrow()
    bits = np.zeros(2**FILTER_BITS // 64, "<i8")
    bits[found["number"].to_numpy()] = found["bits"].to_numpy()
    return bits.tobytes()


def count_longer_phrases(chunks: DataFrame, min_count: int) -> DataFrame:
    """``count_phrases`` for phrases of two words and more. Only phrases all of
    whose word pairs are frequent can be so themselves."""
    table = chunks.sparkSession.sparkContext.broadcast(filter_bits(frequent_pair_hashes(chunks, min_count)))

    def phrases_in(words: list[bytes], starts: int) -> Iterator[bytes]:
        bits, run = table.value, 1
        # Backwards, so that the length of the frequent run ahead is known.
        for place in range(len(words) - 2, -1, -1):
            hashed = hash_pair(words[place], words[place + 1]) >> 32 - FILTER_BITS
            run = run + 1 if bits[hashed >> 3] >> (hashed & 7) & 1 else 1
            if run > 1 and place < starts:
                for length in range(2, min(run, LONGEST_PHRASE) + 1):
                    yield b" ".join(words[place : place + length])

    return count_phrases(chunks, phrases_in, min_count)


def _words_of(phrase: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """``phrases`` of two words and more with ``l``, ``r`` and ``score`` of the
    cut that scores lowest, the first of equal ones."""
    counts = phrases.select("lang", "phrase", F.col("a").alias("count"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", "a", cut)
    first = _words_of(F.col("phrase"), F.lit(1), F.col("cut"))
    rest = _words_of(F.col("phrase"), F.col("cut") + 1, F.col("words"))
    cuts = cuts.withColumns({"first": first, "rest": rest})
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Decimals, since the product may need more than 64 bits.
    score = F.expr(f"{SCORE_SCALE}BD * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "lowest.*").drop("cut")


def drop_parts(candidates: DataFrame) -> DataFrame:
    """``candidates`` without those that a longer one nearly always contains."""
    def parts(count: Column) -> Column:
        starts = F.sequence(F.lit(1), F.col("words") - count + 1)
        return F.transform(starts, lambda start: _words_of(F.col("phrase"), start, count))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), parts))
    inside = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    is_part = F.expr(f"100BD * CAST(longer AS DECIMAL(19, 0)) >= {PART_OF_PERCENT}BD * CAST(a AS DECIMAL(19, 0))")
    return candidates.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(is_part, F.lit(False))).drop("longer")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of two to four words of every language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, null and empty texts hold no words, and repeated rows count again.
    Words are separated by spaces and tabs, phrases never cross punctuation or
    line ends, and only A to Z are lower-cased. ``a`` is how often a phrase
    occurs, ``l`` and ``r`` how often its two parts do, ``n`` the number of words
    of the language, and ``score`` is 2,000,000 a / (l + r), rounded down, at the
    cut that makes it lowest. Ties in rank go to the larger ``a``, then to the
    phrase that sorts first by bytes. Texts may be of any length.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "collocations")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    chunks = stored(chunk_dictionary(docs), "chunks")
    phrases = stored(count_words(chunks, min_count).unionAll(count_longer_phrases(chunks, min_count)), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    candidates = drop_parts(stored(score_cuts(phrases), "scored"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language in ``documents``."""
    return mine_collocations(read_table(spark, base_dir, "documents"))
