"""How many tokens a corpus has under any context limit.

Documents are aggregated by their exact encoded length. Sums over that small
histogram, taken from the longest length down, then answer every question about
totals, quantiles and truncation without another look at a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.byte_pair import TOKENIZER_FILE
from motorlens.llm.library_tokens import encode_all
from motorlens.llm.shipped_files import ship_file
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` with that encoded length.

    Every row of ``docs`` counts, repeated ones too; null and empty texts have
    length 0. Columns other than ``text`` are ignored.
    """
    tokenizer = ship_file(docs.sparkSession, tokenizer_path)

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len(ids) // 4 for ids in encode_all(tokenizer, texts)], pa.int64())

    n_tokens = F.arrow_udf(lengths, "long")(F.col("text").cast("string"))
    return docs.select(n_tokens.alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length does to the corpus.

    Adds ``documents_longer`` and ``tokens_longer`` (documents above the limit
    and all their tokens), ``share_within`` (documents that fit, which is also
    the length's quantile), ``tokens_total`` and ``tokens_truncated`` (what is
    left if every document is cut at the limit). Between two occurring lengths
    the truncated total grows by ``documents_longer`` per token, so the rows
    answer every other limit as well. An empty histogram gives no rows.
    """
    # The histogram has at most as many rows as the longest document has
    # tokens, so one task sums it.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    sums = histogram.select(
        "n_tokens",
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(everything).alias("documents_total"),
        F.sum(tokens).over(everything).alias("tokens_total"),
    )
    return sums.select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        (1 - F.col("documents_longer") / F.col("documents_total")).alias("share_within"),
        "tokens_total",
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias(
            "tokens_truncated"
        ),
    )


def context_limit_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every limit.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return context_limits(cut_lineage(length_histogram(read_table(spark, base_dir, "documents"), tokenizer_path)))
