"""Near-duplicate documents by SimHash and a covering code.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of either their low or their high half. Each half is compared through the
anchors of a perfect code on 31 of its bits: every value lies within one bit of
exactly one anchor, its home. A value one bit away lies within two bits of that
anchor, so replicating each half to all anchors within two bits (16 at most)
brings every such pair together at a home. Only there are fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from motorlens.llm.components import connected_components
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CODE_BITS = 31
# Shingles whose bits are counted at once.
COUNTED_SHINGLES = 16_384


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the text's shingles have it set.

    Words are separated by ASCII white space and lower-cased for A to Z. Texts
    with fewer words than a shingle are one shingle; without words, the
    fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    hashes = [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends)]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED_SHINGLES):
        part = np.array(hashes[first : first + COUNTED_SHINGLES], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``fingerprint`` (the 64 bits as signed)."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", F.arrow_udf(compute, "long")(F.col("text").cast("string")))


def _syndrome(value):
    """Position (from 1) of the bit in which a 31-bit value differs from its
    home anchor, or 0 if it is an anchor."""
    parities = []
    for place in range(5):
        mask = sum(1 << (bit - 1) for bit in range(1, CODE_BITS + 1) if bit >> place & 1)
        parities.append(F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(mask))) % 2, place))
    return sum(parities[1:], parities[0])


def _flip(value, position):
    """Flip the bit at a position counted from 1; position 0 flips none."""
    return value.bitwiseXOR(F.shiftright(F.call_function("shiftleft", F.lit(1).cast("long"), position), 1))


def _halves(fingerprints: DataFrame) -> DataFrame:
    mask = F.lit((1 << CODE_BITS) - 1)
    half = F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
    split = fingerprints.select("fingerprint", half)
    bits = F.when(F.col("half") == 0, F.col("fingerprint")).otherwise(F.shiftright("fingerprint", 32)).bitwiseAND(mask)
    split = split.select("fingerprint", "half", bits.alias("bits"))
    return split.withColumn("syndrome", _syndrome(F.col("bits")))


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values of ``fingerprint`` that differ in
    at most ``MAX_BITS`` bits."""
    halves = _halves(fingerprints)
    homes = halves.select("half", _flip(F.col("bits"), F.col("syndrome")).alias("anchor"), F.col("fingerprint").alias("a"))
    # Anchors two bits away: pairs of positions whose exclusive or is the
    # syndrome. Position 0 gives the home itself.
    first = F.explode(F.sequence(F.lit(0), F.lit(CODE_BITS))).alias("first")
    visits = (
        halves.select("half", "bits", "syndrome", "fingerprint", first)
        .withColumn("second", F.col("first").bitwiseXOR(F.col("syndrome")))
        .where("first < second OR (syndrome = 0 AND first = 0)")
        .select(
            "half",
            _flip(_flip(F.col("bits"), F.col("first")), F.col("second")).alias("anchor"),
            F.col("fingerprint").alias("b"),
        )
    )
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return homes.join(visits, ["half", "anchor"]).where((F.col("a") != F.col("b")) & (differing <= MAX_BITS)).select("a", "b")


def row_key() -> Column:
    """Tells rows that share a ``doc_id`` apart by their text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``near_duplicates`` with each row's ``row_key`` and the ``root`` of its
    group, which also tells groups apart that have no ``doc_id`` or the same."""
    marked = cut_lineage(add_fingerprint(docs.select("doc_id", row_key(), "text"), shingle_words).drop("text"))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(similar_fingerprints(distinct))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = cut_lineage(rooted)
    components = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(rooted.join(components, "root").drop("first_doc"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that links of at most three differing bits lead to.

    Every row is kept, repeated ones too. Null and empty texts have fingerprint
    zero and are linked like any other. Rows without ``doc_id`` link others but
    name no component; one reached by no id has a null ``component_id``.
    Other columns are ignored.
    """
    return link_documents(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: each group keeps the document
    with its smallest ``doc_id``, once.

    Rows without ``doc_id`` give way to any document of their group. Rows that
    share a ``doc_id`` but are no near-duplicates all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")).alias("first")
    kept = link_documents(docs).groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_key").alias("kept_key"))
    rows = docs.select("doc_id", row_key(), F.struct("*").alias("document"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("row_key") == F.col("kept_key")), "left_semi")
    return rows.dropDuplicates(["doc_id", "row_key"]).select("document.*")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
