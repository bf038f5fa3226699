"""The corpus pipeline's stages on odd rows: none fails, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from motorlens.llm import simhash
from motorlens.session import cut_lineage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row_key int, document string"


def prose(seed: int, count: int) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghij", k=6)) for _ in range(count)) + "."


def row(doc_id: int | None, text: str | None) -> tuple:
    return (doc_id, text, "en", None, None, "f", 1, "d")


def test_stages_keep_clean_documents(spark, odd_dir):
    clean = [row(1, prose(1, 60)), row(2, prose(2, 3000)), row(3, prose(3, 4)), row(3, prose(4, 60))]
    copies = [row(8, prose(2, 3000)), row(1, prose(1, 60))]
    docs = spark.createDataFrame([*clean, *copies, row(5, None), row(6, ""), row(None, None)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, odd_dir))
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")], name
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(k for k in kept if k[1]) == sorted((r[0], r[1]) for r in clean)
    # Null and empty texts are copies of one another.
    assert len(kept) == len(clean) + 1


def test_stages_take_empty_tables(spark, odd_dir):
    empty = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0, name


def test_rows_with_one_id_and_other_texts_stay(spark):
    rows = [(1, prose(1, 50)), (1, prose(2, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (None, prose(3, 50)), (None, prose(3, 50))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], rows[1], rows[4]}, key=str)
