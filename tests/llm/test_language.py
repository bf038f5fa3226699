"""Language identification: phrase counts against a plain greedy parse, and
accuracy on texts kept from training."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlens.llm import language


def plain_phrases(text: str, known: str) -> int:
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            count += 1
            start = end - 1
            if text[start:end] not in known:
                start = end
    return count


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=30), st.text("abcd", min_size=1, max_size=30), st.text("abcdx", max_size=40))
def test_phrases_equal_plain_parse(first, second, text):
    parser = language.CrossParser({"a": first, "b": second})
    if text:
        assert parser.phrases([text, text[::-1]]).tolist() == [
            [plain_phrases(part, first), plain_phrases(part, second)] for part in (text, text[::-1])
        ]


def test_held_out_accuracy(spark, small_dir):
    report = language.language_report(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held_out = report.where("held_out").join(docs, "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    assert report.count() == docs.count()


def test_odd_rows(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("nothing", None), (None, "en"), ("12", "xx")],
        "text string, lang string",
    )
    rows = [(1, "the dog"), (2, None), (3, ""), (4, "12 34 !"), (5, "le chien"), (5, "le chien"), (6, "ж"), (7, "the cat " * 50_000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, score string")
    result = language.identify_language(docs, labelled)
    assert sorted((r.doc_id, r.lang_pred) for r in result.collect()) == [
        (1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "fr"), (5, "fr"), (6, "en"), (7, "en"),
    ]
    assert language.identify_language(docs.limit(0), labelled).count() == 0
    nothing_learned = language.identify_language(docs, labelled.limit(0))
    assert {r.lang_pred for r in nothing_learned.collect()} == {"und"}
