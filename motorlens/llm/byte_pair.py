"""Byte-pair encoding and decoding with an automaton of frequent words.

The words of the corpus are counted; the most frequent are merged once and
compiled, with their ids, into a minimal automaton that every executor maps
into memory. Tasks look words up there and merge only unseen ones. Both ways
apply the merges of the tokenizer file, so the automaton never changes an id.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.library_tokens import WordwiseTokenizer, byte_characters, shipped_tokenizer
from motorlens.llm.shipped_files import ship_file, shipped_path
from motorlens.llm.word_automaton import Lexicon, compile_lexicon
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_BYTES = 64
# Parts a task remembers, some 100 MB of them.
REMEMBERED_PARTS = 500_000


class Decoder:
    """Texts of ids for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte = byte_characters()
        self.texts = defaultdict(bytes)
        for token, number in spec["model"]["vocab"].items():
            self.texts[number] = bytes(as_byte[char] for char in token) if set(token) <= as_byte.keys() else token.encode()
        self.texts.update({token["id"]: token["content"].encode() for token in spec["added_tokens"]})

    def decode(self, ids: list[int]) -> str:
        """Text of ids; unknown ids are skipped, broken UTF-8 is replaced."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _decoder(tokenizer: str) -> Decoder:
    return Decoder(shipped_path(tokenizer))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, lexicon: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(shipped_path(tokenizer), Lexicon(shipped_path(lexicon)), REMEMBERED_PARTS)


def count_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``word`` and ``count`` over the whole texts of ``docs``, except those
    that only the tokenizers library can split."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = shipped_tokenizer(tokenizer), Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                if text and splitter.is_plain(text):
                    counts.update(splitter.parts(text))
                if len(counts) >= REMEMBERED_PARTS:
                    yield as_batch(splitter, counts)
                    counts.clear()
        yield as_batch(splitter, counts)

    def as_batch(splitter: WordwiseTokenizer, parts: Counter) -> pa.RecordBatch:
        words: defaultdict[str, int] = defaultdict(int)
        for part, times in parts.items():
            for word in splitter.words(part):
                words[word] += times
        columns = [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "count"])

    partial = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def compile_frequent_words(docs: DataFrame, tokenizer_path: str, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs``, each with the space before
    it; returns the shipped name.

    At most ``words`` are taken: all that occur at least as often as the
    smallest count for which that holds.
    """
    spark = docs.sparkSession
    counts = count_words(docs, ship_file(spark, tokenizer_path))
    counts = cut_lineage(counts.where((F.col("count") > 1) & (F.octet_length("word") <= MAX_LEXICON_WORD_BYTES)))
    # Few counts are so high that fewer than ``words`` words share them all.
    by_count = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(words).collect()
    totals = accumulate(row.words for row in by_count)
    smallest = min((row["count"] for row, total in zip(by_count, totals) if total <= words), default=None)
    frequent = counts.where(F.col("count") >= smallest).collect() if smallest else []
    tokenizer = WordwiseTokenizer(tokenizer_path)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    path = os.path.join(folder, f"{os.path.basename(folder)}.automaton")
    compile_lexicon({row.word.encode(): list(memoryview(tokenizer.encode(row.word)).cast("I")) for row in frequent}, path)
    return ship_file(spark, path)


def _encode(encoder: WordwiseTokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [encoder.encode(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0] + [len(part) // 4 for part in ids], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))


def _decode(decoder: Decoder, rows: pa.ListArray) -> pa.Array:
    # One row at a time: as Python numbers, ids take ten times their space.
    ids, ends = rows.flatten().to_numpy(), accumulate(rows.value_lengths().fill_null(0).to_pylist(), initial=0)
    return pa.array([decoder.decode(ids[start:end].tolist()) for start, end in pairwise(ends)], pa.string())


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon: str) -> DataFrame:
    """``docs`` with a column ``token_ids`` for its column ``text``.

    Null and empty texts have no ids; texts of any length are encoded whole. A
    column already named ``token_ids`` is replaced; all others and every row,
    repeated ones included, are kept. ``lexicon`` is the result of
    ``compile_frequent_words``.
    """
    tokenizer = ship_file(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encode(_encoder(tokenizer, lexicon), texts)

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col("text").cast("string")))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded`` for its column ``token_ids``;
    null ids decode to an empty text."""
    tokenizer = ship_file(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _decode(_decoder(tokenizer), rows)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, lexicon: str) -> DataFrame:
    """``docs`` with the columns of both ``encode_texts`` and ``decode_ids``.

    Both steps share a Python process, which halves the processes of a task.
    """
    tokenizer = ship_file(docs.sparkSession, tokenizer_path)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = _encode(_encoder(tokenizer, lexicon), texts)
            yield pa.StructArray.from_arrays([ids, _decode(_decoder(tokenizer), ids)], ["token_ids", "decoded"])

    coded = F.arrow_udf(code, "token_ids array<int>, decoded string")(F.col("text").cast("string"))
    others = [name for name in docs.columns if name not in ("token_ids", "decoded")]
    return docs.select(F.struct(*others).alias("document"), coded.alias("coded")).select("document.*", "coded.*")


def encoding_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of their text.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_path, compile_frequent_words(docs, tokenizer_path))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
