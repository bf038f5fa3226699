"""Cleaning a document corpus for training: five stages, each written and read
again before the next one starts.

Every stage takes the session, the documents its predecessor kept and the
folder of the shared tables. All but the last return the columns of
``documents``; the last adds the token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import byte_pair, decontamination, line_dedup, simhash, toxicity
from motorlens.session import job_dir
from motorlens.sources.tables import read_table


def keep_documents(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` that meet ``condition`` on the columns ``judge`` adds."""
    carried = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge(carried).where(condition).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not."""
    finder, weights = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return keep_documents(docs, lambda rows: toxicity.score_toxicity(rows, finder, weights), "score < 0.5")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that another document keeps."""
    shortened = line_dedup.remove_repeated_chunks(docs).select(*docs.columns)
    return shortened.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return keep_documents(docs, lambda rows: decontamination.find_leaks(rows, benchmark), "size(leaks) = 0")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.TOKENIZER_FILE)
    return byte_pair.encode_texts(docs, tokenizer_path, byte_pair.compile_frequent_words(docs, tokenizer_path))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("byte_pair_coding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
